"""Tests for batch job output, idempotency and failure handling."""

import re
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from larder.equivalent_sql import get_equivalent_sql
from larder.jobs import gold, ingest, repair, silver
from larder.jobs.chain import run_pipeline
from larder.jobs.marks import read_watermark
from larder.operators import dimensions, keyed
from larder.plans import crawl, marts
from larder.plans.star import recipes_with_lists
from larder.rehearsals import silver as silver_rehearsals
from larder.reports import audit
from larder.rules import NameRules
from larder.schemas import DIMENSIONS, LINK_TABLES, SILVER_TABLES
from larder.session import task_count
from larder.settings import CleaningSettings
from larder.sources.files import HadoopFileSystem
from larder.sources.landing import LandingZone
from larder.sources.warehouse import Replace, Warehouse
from tests.support import (
    SNAPSHOT_TABLES,
    assert_same_rows,
    snapshot_tables,
    day,
    duck,
    write_landing_file,
    load,
    physical_plan,
    query,
    response,
    rows,
    run_query,
    write_snapshot,
    sorts_a_scan,
    written_plans,
)

INGEST_TABLES = (
    "bronze_recipes",
    "rejected_records",
    "page_attempts",
    "page_yields",
    "completed_axes",
    "crawl_batches",
)
STRIP_SOME_PREFIX_CLEANING = CleaningSettings(
    NameRules.from_phrases(strip_prefix=["some "])
)


def fail(*_):
    raise RuntimeError("made to fail")


def get_stage_statuses(warehouse):
    return [
        row[1:]
        for row in rows(warehouse.reopen()["run_log"], "started_at", "stage", "status")
    ]


@pytest.fixture
def small(spark, tmp_path):
    """Create a warehouse containing only seven bronze rows, the last two of which are invalid."""
    tomato = {"id": 1, "nameClean": "tomato", "amount": 2, "unit": "Cup"}
    recipes = [
        (
            "Pasta",
            "Italian, Greek, European",
            "Vegetarian",
            400.25,
            12.35,
            [tomato, "salt", "some tomato", "basil"],
        ),
        (
            "Salad",
            "greek",
            "vegan, Vegetarian",
            150,
            None,
            ["tomato", "sea salt", {"id": 0, "nameClean": "olive"}],
        ),
        (
            "Curry",
            "Indian, Atlantis",
            "vegan",
            400.2,
            9,
            ["basmati rice-500g", "6 garlic"],
        ),
        ("Bagel", "Jewish", None, 250, -0.04, ["flour"]),
        ("Broth", "French", None, None, 20, []),
        ("   ", "Thai", "paleo", 100, 1, ["lime"]),
        ("Soup", "Thai", "paleo", 100, -0.06, ["lime"]),
    ]
    columns = ("title", "cuisines", "diets", "calories_kcal", "protein_g", "items")
    bronze = [
        load(n, day(n), **dict(zip(columns, row, strict=True)))
        for n, row in enumerate(recipes, start=1)
    ]
    return Warehouse(
        spark,
        write_snapshot(
            tmp_path, **dict.fromkeys(SNAPSHOT_TABLES) | {"bronze_recipes": bronze}
        ),
    )


def test_builds_all_gold_marts_from_bronze(spark, small):
    assert silver.load_silver(spark, small.folder) == {
        "rows_read": 7,
        "rows_skipped": 2,
    }
    gold.refresh_gold(spark, small.folder)
    stored = small.reopen()

    assert read_watermark(stored) == day(7)
    assert rows(
        stored["rejected_loads"],
        "recipe_id",
        "blank_title",
        "negative_nutrients",
        "cuisines",
    ) == [
        (6, True, None, "Thai"),
        (7, False, "protein_g", "Thai"),
    ]
    assert stored["dim_cuisines"].count() == 27
    assert rows(stored["dim_diets"], "diet_name") == [("vegan",), ("vegetarian",)]
    assert rows(spark.table("recipe_region")) == [
        (1, "Europe"),
        (1, "Mediterranean"),
        (2, "Mediterranean"),
        (3, "Asia"),
        (5, "Mediterranean"),
    ]
    assert rows(
        stored["top_ingredients_by_region"],
        "region",
        "rank",
        "ingredient_name",
        "frequency_pct",
    ) == [
        ("Asia", 1, "basmati rice", Decimal("100.00")),
        ("Europe", 1, "basil", Decimal("100.00")),
        ("Europe", 2, "tomato", Decimal("100.00")),
        ("Mediterranean", 1, "tomato", Decimal("66.67")),
        ("Mediterranean", 2, "basil", Decimal("33.33")),
        ("Mediterranean", 3, "sea salt", Decimal("33.33")),
    ]
    assert rows(
        stored["top_recipes_by_nutrient"],
        "nutrient",
        "rank",
        "nutrient_value",
        "ingredients",
    ) == [
        ("calories", 1, Decimal("400.2"), "basil, salt, tomato"),
        ("calories", 2, Decimal("400.2"), "basmati rice"),
        ("calories", 3, Decimal("250.0"), "flour"),
        ("calories", 4, Decimal("150.0"), "sea salt, tomato"),
        ("protein", 1, Decimal("20.0"), None),
        ("protein", 2, Decimal("12.4"), "basil, salt, tomato"),
        ("protein", 3, Decimal("9.0"), "basmati rice"),
        ("protein", 4, Decimal("0.0"), "flour"),
    ]
    assert rows(
        stored["diet_options_by_region"], "diet_name", "rank", "region", "recipe_count"
    ) == [
        ("vegan", 1, "Asia", 1),
        ("vegan", 2, "Mediterranean", 1),
        ("vegetarian", 1, "Mediterranean", 2),
        ("vegetarian", 2, "Europe", 1),
    ]
    assert rows(
        stored["avg_nutrients_by_region"],
        "region",
        "recipe_count",
        "avg_calories_kcal",
        "avg_fat_g",
    ) == [
        ("Asia", 1, Decimal("400.20"), None),
        ("Europe", 1, Decimal("400.20"), None),
        ("Mediterranean", 3, Decimal("275.10"), None),
    ]


def test_ingest_checkpoints_progress_and_is_idempotent(spark, awkward):
    warehouse = Warehouse(spark, awkward).trial()
    landing = f"{awkward}/api_responses.parquet"
    counts = ingest.ingest(spark, landing, warehouse.folder, "parquet")
    stored = warehouse.reopen()
    reference_queries = {
        "completed_axes": "checkpoint_axes",
        "crawl_batches": "close_batch_ledger",
        "page_yields": "page_yield_metrics",
    }
    for table, query_name in reference_queries.items():
        assert_same_rows(
            stored[table],
            duck(awkward).sql(get_equivalent_sql(query_name)).to_arrow_table(),
        )
    totals = (
        stored["page_yields"].agg(F.sum("new_written"), F.sum("without_id")).first()
    )
    assert (counts["bronze_recipes"], stored["rejected_records"].count()) == totals

    assert set(ingest.ingest(spark, landing, warehouse.folder, "parquet").values()) == {
        0
    }
    assert snapshot_tables(warehouse.reopen(), INGEST_TABLES) == snapshot_tables(
        stored, INGEST_TABLES
    )


def test_restarted_ingest_counts_rows_written_by_crashed_run(spark, tmp_path):
    folder = write_snapshot(
        tmp_path, api_responses=[response(1, [1, 2]), response(2, [2, 3])]
    )
    warehouse = Warehouse(spark, folder)
    ingest.append_recipes(
        warehouse,
        LandingZone(
            write_landing_file(tmp_path / "early", "1.json", response(1, [1, 2])),
            "json",
        ),
    )
    assert warehouse.reopen()["completed_axes"].isEmpty()

    ingest.ingest(spark, f"{folder}/api_responses.parquet", folder, "parquet")
    stored = warehouse.reopen()
    assert rows(stored["bronze_recipes"])[:2] == rows(warehouse["bronze_recipes"])
    assert rows(stored["completed_axes"], "cuisine", "rows_written") == [
        ("Cuisine 1", 2),
        ("Cuisine 2", 1),
    ]
    assert rows(stored["crawl_batches"], "status", "rows_written") == [("success", 3)]


@pytest.fixture(params=[0, keyed.MAX_BROADCAST_KEYS])
def any_broadcast_limit(request, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", request.param)


@pytest.mark.usefixtures("any_broadcast_limit")
def test_ingest_processes_only_new_files_responses_and_batches(
    spark, tmp_path, monkeypatch
):
    landing = write_landing_file(tmp_path / "landing", "old.json", response(1, [1]))
    folder = str(tmp_path / "warehouse")
    ingest.ingest(spark, landing, folder)
    write_landing_file(
        tmp_path / "landing",
        "new [1].json",
        response(1, [1]),
        response(2, [2], batch_id=2),
    )
    parsed = []
    summarized = []
    real_sightings = crawl.sightings
    real_summaries = crawl.visit_summaries
    monkeypatch.setattr(ingest, "landed_lines", Mock(wraps=ingest.landed_lines))
    monkeypatch.setattr(
        crawl,
        "sightings",
        lambda *args: parsed.extend(rows(args[0], "axis_seq")) or real_sightings(*args),
    )
    monkeypatch.setattr(
        crawl,
        "visit_summaries",
        lambda *args: summarized.extend(rows(args[0], "batch_id"))
        or real_summaries(*args),
    )
    assert ingest.ingest(spark, landing, folder)["bronze_recipes"] == 1
    assert [path.split("/")[-1] for path in ingest.landed_lines.call_args.args[1]] == [
        "new [1].json"
    ]
    assert (parsed, summarized) == ([(2,)], [(2,)])


@pytest.mark.usefixtures("any_broadcast_limit")
def test_skipped_response_is_ingested_after_axis_is_removed_from_checkpoint(
    spark, tmp_path
):
    landing = write_landing_file(
        tmp_path / "landing", "1.json", response(1, [1]), response(2, [2])
    )
    folder = write_snapshot(
        tmp_path / "warehouse", completed_axes=[("Cuisine 1", "__none__", day(1), 0)]
    )
    ingest.ingest(spark, landing, folder)
    warehouse = Warehouse(spark, folder)
    assert rows(warehouse["bronze_recipes"], "recipe_id") == [(2,)]
    warehouse.publish(
        Replace(
            "completed_axes",
            warehouse["completed_axes"].filter("cuisine != 'Cuisine 1'"),
        )
    )
    ingest.ingest(spark, landing, folder)
    assert rows(warehouse.reopen()["bronze_recipes"], "recipe_id") == [(1,), (2,)]
    assert rows(warehouse.reopen()["page_yields"], "axis_seq", "new_written") == [
        (1, 1),
        (2, 1),
    ]


def test_ingest_quarantines_malformed_lines_with_source_file_and_loads_valid_lines(
    spark, tmp_path
):
    # The first two lines are intentionally malformed.
    landing = write_landing_file(
        tmp_path / "landing",
        "1.json",
        '{"batch_id": 1, "bo',
        '{"batch_id": 1}',
        response(1, [1, 2]),
    )
    counts = ingest.ingest(spark, landing, str(tmp_path / "warehouse"))
    assert (counts["bronze_recipes"], counts["rejected_lines"]) == (2, 2)
    rejected = rows(Warehouse(spark, str(tmp_path / "warehouse"))["rejected_lines"])
    assert [line for file, line in rejected if file.endswith("/1.json")] == [
        '{"batch_id": 1, "bo',
        '{"batch_id":1}',
    ]


def test_loaded_at_increases_despite_clock_skew(spark, tmp_path):
    future_ts = day(100_000)
    folder = write_snapshot(
        tmp_path, api_responses=[response(1, [2])], bronze_recipes=[load(1, future_ts)]
    )
    ingest.ingest(spark, f"{folder}/api_responses.parquet", folder, "parquet")
    assert (
        dict(
            rows(Warehouse(spark, folder)["bronze_recipes"], "recipe_id", "loaded_at")
        )[2]
        > future_ts
    )


def test_failed_ingest_marks_batch_failed_and_stops_pipeline(
    spark, tmp_path, monkeypatch
):
    batches = [(1, day(99), None, "running"), (2, day(99), None, "running")]
    folder = write_snapshot(
        tmp_path, api_responses=[response(1, [1, 2])], crawl_batches=batches
    )
    monkeypatch.setattr(ingest, "checkpoint_change", fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        run_pipeline(spark, f"{folder}/api_responses.parquet", folder, "parquet")
    stored = Warehouse(spark, folder)
    assert rows(stored["crawl_batches"], "batch_id", "status", "rows_written") == [
        (1, "failed", 2),
        (2, "running", None),
    ]
    assert get_stage_statuses(stored) == [("ingest", "failed")]


def test_replayed_silver_load_preserves_ids_and_rerun_is_noop(spark, awkward):
    warehouse = silver_rehearsals.create_trial_with_watermark(spark, awkward, day(0))
    tables = (*SILVER_TABLES, "rejected_loads")
    silver.merge_pending_rows(warehouse.reopen())
    crashed = warehouse.reopen()
    assert read_watermark(crashed) == day(0)
    assert get_stage_statuses(crashed) == [("silver", "merged")]

    silver.load_silver(spark, warehouse.folder)
    replayed = warehouse.reopen()
    assert snapshot_tables(replayed, tables, "updated_at") == snapshot_tables(
        crashed, tables, "updated_at"
    )
    assert silver.load_silver(spark, warehouse.folder) == {
        "rows_read": 0,
        "rows_skipped": 0,
    }
    assert snapshot_tables(
        warehouse.reopen(), (*tables, "load_marks")
    ) == snapshot_tables(replayed, (*tables, "load_marks"))


def test_surrogate_key_collision_aborts_load_before_modifying_tables(
    spark, small, monkeypatch
):
    monkeypatch.setattr(dimensions, "surrogate_id", lambda name: F.lit(1))
    with pytest.raises(ValueError, match="dim_ingredients.ingredient_id"):
        silver.load_silver(spark, small.folder)
    assert not any(name in small.reopen() for name in (*SILVER_TABLES, "load_marks"))
    assert get_stage_statuses(small) == [("silver", "failed")]


def test_invalid_update_keeps_existing_record_and_advances_watermark(spark, tmp_path):
    folder = write_snapshot(
        tmp_path,
        silver_recipes=[(1, "Soup")],
        bronze_recipes=[load(1, day(3), title=" ")],
    )
    silver.load_silver(spark, folder)
    stored = Warehouse(spark, folder)
    assert (rows(stored["silver_recipes"], "title"), read_watermark(stored)) == (
        [("Soup",)],
        day(3),
    )


def test_backfill_is_idempotent(spark, small):
    silver.load_silver(spark, small.folder, backfill=True)
    expected = snapshot_tables(
        small.reopen(), (*SILVER_TABLES, "rejected_loads", "load_marks"), "updated_at"
    )
    silver.load_silver(spark, small.folder, backfill=True)
    assert snapshot_tables(small.reopen(), expected, "updated_at") == expected


def test_failed_gold_refresh_preserves_previous_marts(spark, awkward, monkeypatch):
    warehouse = Warehouse(spark, awkward).trial()
    gold.refresh_gold(spark, warehouse.folder)
    published = snapshot_tables(warehouse.reopen(), marts.MART_NAMES)
    mart = warehouse.reopen()["diet_options_by_region"]
    monkeypatch.setattr(marts, "diet_options_by_region", lambda *_: mart.union(mart))
    with pytest.raises(ValueError, match="diet_options_by_region"):
        gold.refresh_gold(spark, warehouse.folder)
    assert snapshot_tables(warehouse.reopen(), marts.MART_NAMES) == published
    assert get_stage_statuses(warehouse) == [("gold", "success"), ("gold", "failed")]


def test_seed_cuisine_dimension(spark, folder):
    existing_ids = dict(
        query(folder, "SELECT cuisine_name, cuisine_id FROM dim_cuisines")
    )
    result = rows(silver_rehearsals.seed_cuisine_dimension(spark, folder))
    assert [row[::2] for row in result] == query(
        folder, "FROM c ORDER BY 1", c="seeded_cuisines"
    )
    assert {
        name: member_id for name, member_id, _, is_new in result if not is_new
    } == existing_ids
    assert len({row[1] for row in result} - {None}) == len(result)


def test_inserts_new_dimension_members_and_preserves_existing_ids(spark, folder):
    existing_members = query(
        folder,
        """SELECT 'diet', diet_name, diet_id FROM dim_diets
        UNION SELECT 'ingredient', ingredient_name, ingredient_id FROM dim_ingredients ORDER BY 1, 2""",
    )
    incoming_sql = """
        SELECT DISTINCT kind, name FROM links JOIN b USING (recipe_id, loaded_at)
        WHERE is_valid AND kind <> 'cuisine' ORDER BY 1, 2
    """
    result = silver_rehearsals.grow_dimensions(spark, folder)
    assert (
        rows(result.filter("NOT is_new"), "dimension", "member_name", "member_id")
        == existing_members
    )
    incoming_members = query(folder, incoming_sql, links="load_links", b="loads")
    assert (
        rows(result.filter("in_batch"), "dimension", "member_name") == incoming_members
    )
    assert result.filter("is_new AND NOT in_batch OR member_id IS NULL").isEmpty()
    assert result.select("dimension", "member_id").distinct().count() == result.count()


def test_repair_jobs_are_idempotent_except_for_updated_at(spark, awkward):
    warehouse = Warehouse(spark, awkward).trial()
    original_timestamps = dict(
        rows(warehouse["silver_recipes"], "recipe_id", "updated_at")
    )
    snapshots = []
    for _ in range(2):
        silver.seed_cuisines(warehouse)
        repair.grow_dimensions(warehouse, STRIP_SOME_PREFIX_CLEANING)
        repair.reload_core(warehouse)
        repair.reload_tags(warehouse)
        repair.reload_ingredients(warehouse, STRIP_SOME_PREFIX_CLEANING)
        snapshots.append(
            snapshot_tables(warehouse.reopen(), SILVER_TABLES, "updated_at")
        )
    assert snapshots[0] == snapshots[1]

    recipes = warehouse["silver_recipes"]
    assert (
        recipes.filter("source_loaded_at IS NOT NULL")
        .select("updated_at")
        .distinct()
        .count()
        == 1
    )
    assert (
        set(rows(recipes.filter("source_loaded_at IS NULL"), "recipe_id", "updated_at"))
        <= original_timestamps.items()
    )


def test_each_distinct_row_is_either_valid_or_rejected(spark, awkward):
    warehouse = Warehouse(spark, awkward).trial()
    repair.split_bronze(warehouse)
    bronze = warehouse["bronze_recipes"].distinct()
    rejected = warehouse["rejected_loads"]
    assert rows(
        warehouse["valid_loads"].union(rejected.select(*bronze.columns))
    ) == rows(bronze)
    assert warehouse["run_log"].first().counts == {
        "rows_read": bronze.count(),
        "rows_skipped": rejected.count(),
    }


def test_reclean_ingredients_preserves_ids_of_existing_names(spark, tmp_path):
    ingredients = [
        (1, "some rice"),
        (2, "rice"),
        (3, "some some rice"),
        (4, "2 eggs"),
        (5, "some figs"),
    ]
    links = [(1, ingredient_id, float(ingredient_id)) for ingredient_id in range(1, 7)]
    warehouse = Warehouse(
        spark,
        write_snapshot(tmp_path, dim_ingredients=ingredients, recipe_ingredients=links),
    )
    repair.reclean_ingredients(warehouse, STRIP_SOME_PREFIX_CLEANING)
    stored = warehouse.reopen()
    *existing_members, (new_id, new_name) = rows(stored["dim_ingredients"])
    assert (existing_members, new_name) == ([(1, "some rice"), (2, "rice")], "figs")
    assert rows(stored["recipe_ingredients"], "ingredient_id", "amount") == [
        (1, 3.0),
        (2, 1.0),
        (new_id, 5.0),
    ]


def test_recovers_all_late_arriving_rows_without_changing_watermark(spark, awkward):
    warehouse = silver_rehearsals.create_trial_with_watermark(spark, awkward, day(0))
    assert not audit.late_bronze_rows(spark, warehouse.folder).isEmpty()
    repair.recover_late_rows(warehouse, STRIP_SOME_PREFIX_CLEANING)
    assert audit.late_bronze_rows(spark, warehouse.folder).isEmpty()
    assert read_watermark(warehouse.reopen()) == day(0)


def test_pruning_removes_only_orphan_links(spark, awkward):
    warehouse = Warehouse(spark, awkward).trial()
    link_count = sum(warehouse[name].count() for name in LINK_TABLES)
    for _ in range(2):
        repair.prune_orphan_links(warehouse)
        assert (
            sum(warehouse[name].count() for name in (*LINK_TABLES, "rejected_links"))
            == link_count
        )
    for dimension in DIMENSIONS:
        valid_links_sql = f"""
            FROM {dimension.links} SEMI JOIN silver_recipes USING (recipe_id)
            SEMI JOIN {dimension.table} USING ({dimension.id_column})
        """
        assert_same_rows(
            warehouse[dimension.links],
            duck(awkward).sql(valid_links_sql).to_arrow_table(),
        )

    findings = audit.integrity_audit(spark, warehouse.folder).filter(
        F.col("table_name").isin(*LINK_TABLES)
    )
    expected_violations = [
        ("recipe_cuisines", "duplicate_key"),
        ("recipe_diets", "duplicate_key"),
    ]
    assert (
        rows(findings.filter("violations > 0"), "table_name", "check_name")
        == expected_violations
    )


def test_recipe_lists_are_unchanged_when_batch_is_too_large_to_broadcast(
    spark, awkward, monkeypatch
):
    warehouse = silver_rehearsals.create_trial_with_watermark(spark, awkward, day(0))
    silver.load_silver(spark, warehouse.folder)
    expected = rows(recipes_with_lists(warehouse.reopen()))
    monkeypatch.setattr("larder.sources.warehouse._SMALL_LOADS_BYTES", 0)
    result = recipes_with_lists(warehouse.reopen())
    assert physical_plan(result).count("ShuffledHashJoin") == 1 + len(LINK_TABLES)
    assert rows(result) == expected


@pytest.mark.parametrize(
    "name",
    [
        "build_silver",
        "upsert_silver_recipes",
        "replace_recipe_tags",
        "replace_recipe_ingredients",
        "roll_back_runs",
    ],
)
def test_large_bronze_table_is_repartitioned_by_size_before_sort(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr("larder.sources.warehouse._SMALL_LOADS_BYTES", 0)
    monkeypatch.setattr("larder.sources.warehouse._STORED_BYTES_PER_TASK", 700)
    with written_plans() as plans:
        result = run_query(spark, name, awkward)
    dedup_plans = [plan for _, plan in plans if "max_by" in plan]
    assert dedup_plans and not any(map(sorts_a_scan, dedup_plans))
    assert all(
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) >= 9
        for plan in dedup_plans
    )
    assert_same_rows(
        result, duck(awkward).sql(get_equivalent_sql(name)).to_arrow_table()
    )


@pytest.mark.parametrize(
    "mark", [day(0), day(9999)], ids=["after a load", "with nothing to load"]
)
def test_recipe_lists_are_repartitioned_once_by_total_input_size(
    spark, awkward, monkeypatch, mark
):
    expected = rows(silver_rehearsals.build_silver(spark, awkward, assumed_mark=mark))
    stored_bytes = sum(
        HadoopFileSystem(spark, awkward).size(f"{name}.parquet")
        for name in ("silver_recipes", *LINK_TABLES)
    )
    min_partitions = 2 * task_count(spark)
    monkeypatch.setattr("larder.sources.warehouse._SMALL_LOADS_BYTES", 0)
    monkeypatch.setattr(
        "larder.sources.warehouse._STORED_BYTES_PER_TASK",
        stored_bytes // min_partitions,
    )
    result = silver_rehearsals.build_silver(spark, awkward, assumed_mark=mark)
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", plan := physical_plan(result)
    )
    assert len(partition_counts) == 4 + plan.count("ShuffledHashJoin")
    assert (
        len(set(partition_counts)) == 1
        and result.rdd.getNumPartitions() == int(partition_counts[0]) >= min_partitions
    )
    assert rows(result) == expected
