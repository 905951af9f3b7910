"""Tests for warehouse maintenance: backlog processing, compaction, corrections and rebuilds with new settings."""

from pathlib import Path

import pytest

from larder.jobs import backlog, compaction, corrections, gold, ingest, silver
from larder.jobs.marks import read_watermark
from larder.plans.star import recipes_with_lists
from larder.reports import audit
from larder.rules import NameRules
from larder.schemas import LINK_TABLES, SILVER_TABLES
from larder.settings import CleaningSettings
from larder.sources.warehouse import Append, Warehouse, load_date
from tests.support import day, write_landing_file, load, response, rows, write_snapshot


def test_failed_backlog_drain_resumes_from_cursor_and_matches_single_load(
    spark, tmp_path, monkeypatch
):
    bronze_rows = [load(recipe_id, items=["rice"]) for recipe_id in range(5)] + [
        load(1, day(2)),
        load(9, day(3), title=None),
    ]
    warehouse = Warehouse(
        spark,
        write_snapshot(
            tmp_path, bronze_recipes=bronze_rows * 2, silver_recipes=[(0, "Stored")]
        ),
    )
    baseline = warehouse.trial()
    original_merge = silver.merge_recipes
    warehouse.reopen().write(
        Append(
            "bronze_recipes", warehouse["bronze_recipes"].replace(1, 77, "recipe_id")
        )
    )

    def merge_then_fail(target, *changes):
        original_merge(target, *changes)
        if "load_progress" in target.reopen():
            raise RuntimeError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patch.setattr(silver, "merge_recipes", merge_then_fail)
        backlog.drain_backlog(spark, warehouse.folder, batch_size=2, batches_per_step=1)
    assert (
        warehouse.reopen()["load_progress"].count(),
        read_watermark(warehouse.reopen()),
    ) == (1, None)
    resume_metrics = backlog.drain_backlog(
        spark, warehouse.folder, batch_size=2, batches_per_step=3
    )
    assert resume_metrics == {"rows_read": 5, "steps": 1}
    assert backlog.drain_backlog(spark, warehouse.folder)["rows_read"] == 0

    drained = warehouse.reopen()
    assert rows(drained["load_progress"]) == [
        (1, 2, 0, 1, 1, 0, 0, 2, day(1), 1),
        (2, 2, 0, 2, 0, 0, 0, 2, day(1), 3),
        (3, 2, 0, 1, 1, 0, 0, 1, day(2), 1),
        (4, 1, 1, 0, 0, 0, 0, 0, day(3), 9),
    ]
    silver.load_silver(spark, baseline.folder)
    assert rows(recipes_with_lists(drained)) == rows(
        recipes_with_lists(baseline.reopen())
    )
    assert read_watermark(drained) == read_watermark(baseline.reopen()) == day(3)


def test_backlog_matches_rows_read_when_watermark_is_missing(spark, tmp_path):
    folder = write_snapshot(
        tmp_path, bronze_recipes=[load(1, day(-400)), load(2, day(1))]
    )
    assert audit.late_bronze_rows(spark, folder).isEmpty()
    assert (
        audit.load_backlog(spark, folder).first().waiting_rows
        == silver.load_silver(spark, folder)["rows_read"]
        == 2
    )


def test_compaction_rewrites_only_changed_partitions_and_enables_pruning(
    spark, tmp_path
):
    bronze_rows = [load(1, day(0.9)), load(2), load(2), load(3, day(2))]
    warehouse = Warehouse(spark, write_snapshot(tmp_path, bronze_recipes=bronze_rows))
    assert compaction.compact_bronze(spark, warehouse.folder) == {
        "rows_read": 4,
        "rows_written": 3,
    }
    warehouse = warehouse.reopen()
    initial_partitions = warehouse.folders("bronze_recipes")
    assert list(map(load_date, initial_partitions)) == [
        "2025-07-01",
        "2025-07-02",
        "2025-07-03",
    ]
    assert {
        Path(path).parent.name for path in warehouse.bronze_after(day(2)).inputFiles()
    } == {"load_date=2025-07-03"}

    warehouse.publish(Append("bronze_recipes", warehouse.bronze_after(day(1))))
    assert compaction.compact_bronze(spark, warehouse.folder) == {
        "rows_read": 2,
        "rows_written": 1,
    }
    assert warehouse.reopen().folders("bronze_recipes")[:2] == initial_partitions[:2]
    assert compaction.compact_bronze(spark, warehouse.folder) == {
        "rows_read": 0,
        "rows_written": 0,
    }
    assert rows(warehouse.reopen()["bronze_recipes"], "recipe_id") == [(1,), (2,), (3,)]


def test_compaction_splits_large_partition_and_aborts_on_row_loss(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark,
        write_snapshot(
            tmp_path, bronze_recipes=[load(recipe_id) for recipe_id in range(500)]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lose"):
        patch.setattr(
            compaction,
            "distinct_loads",
            lambda bronze_df: bronze_df.filter("recipe_id > 0"),
        )
        compaction.compact_bronze(spark, warehouse.folder)
    assert warehouse.reopen()["bronze_recipes"].count() == 500
    compaction.compact_bronze(spark, warehouse.folder, target_file_bytes=3000)
    assert len(warehouse.reopen()["bronze_recipes"].inputFiles()) > 2


def test_compaction_uses_one_task_per_date_with_concurrent_file_writers(
    spark, tmp_path, monkeypatch
):
    bronze_rows = [load(recipe_id, day(recipe_id % 5)) for recipe_id in range(50)]
    warehouse = Warehouse(
        spark, write_snapshot(tmp_path, bronze_recipes=bronze_rows * 2)
    )
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = Warehouse.write
    writer_limits = []
    original_limit = spark.conf.get(config_key)
    monkeypatch.setattr(
        Warehouse,
        "write",
        lambda *args: writer_limits.append(spark.conf.get(config_key))
        or original_write(*args),
    )
    assert compaction.compact_bronze(spark, warehouse.folder) == {
        "rows_read": 100,
        "rows_written": 50,
    }
    task_ids = [
        Path(path).name.split("-")[1]
        for path in warehouse.reopen()["bronze_recipes"].inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 5
    assert int(writer_limits[0]) > 1 and spark.conf.get(config_key) == original_limit


def test_repair_ledger_reconciles_retries_and_runs_split_across_ingests(
    spark, tmp_path
):
    folder = str(tmp_path / "warehouse")
    early_responses = [
        response(1, http_status=500),
        response(2, range(100, 200), batch_id=2),
    ]
    late_responses = [
        response(1, [1, 2, 3], attempt=2),
        response(2, range(200, 205), batch_id=2, page_offset=100),
    ]
    for filename, responses in (
        ("early.json", early_responses),
        ("late.json", late_responses),
    ):
        ingest.ingest(
            spark,
            write_landing_file(tmp_path / "landing", filename, *responses),
            folder,
        )
    before_repair = Warehouse(spark, folder)
    assert rows(before_repair["crawl_batches"], "status", "rows_written") == [
        ("failed", 0),
        ("failed", 100),
    ]

    for _ in range(2):
        corrections.repair_ledger(before_repair.reopen())
        reconciliation_rows = rows(
            audit.ledger_reconciliation(spark, folder),
            "status",
            "rows_written",
            "verdict",
        )
        assert reconciliation_rows == [
            ("success", 3, "match"),
            ("success", 105, "match"),
        ]
    assert all(
        before_repair.reopen().folders(table) == before_repair.folders(table)
        for table in ("bronze_recipes", "completed_axes")
    )


def test_apply_edits_appends_only_newer_changed_records_and_is_idempotent(
    spark, tmp_path
):
    def make_api_record(recipe_id, **overrides):
        rice = {"unit": "grams", "nameClean": "Rice", "id": 5}
        defaults = {
            "id": recipe_id,
            "title": "Stew",
            "cuisines": ["greek", "THAI"],
            "extendedIngredients": [rice],
        }
        return defaults | overrides

    stored_fields = {
        "title": "Stew",
        "cuisines": "Thai, Greek",
        "items": [{"id": 1, "nameClean": "rice", "unit": "g"}],
    }
    bronze_rows = [load(recipe_id, **stored_fields) for recipe_id in (1, 2, 3, 4)] + [
        load(5, day(200), **stored_fields)
    ]
    records = [
        make_api_record(1, title="An earlier record"),
        make_api_record(1),
        make_api_record(2, title=None, diets=["vegan"], extendedIngredients=None),
        make_api_record(
            3,
            nutrition={"nutrients": [{"name": "Fat", "amount": 0}]},
            cuisines=["Thai"],
        ),
        make_api_record(4, analyzedInstructions=[{"steps": [{"step": "Stir."}]}]),
        make_api_record(5, title="Fetched before its last load"),
        make_api_record(6),
    ]
    folder = write_snapshot(
        tmp_path, bronze_recipes=bronze_rows, api_responses=[response(1, records)] * 2
    )
    for expected_count in (3, 0):
        counts = corrections.apply_edits(
            spark, f"{folder}/api_responses.parquet", folder, "parquet"
        )
        assert counts["bronze_recipes"] == expected_count
    warehouse = Warehouse(spark, folder)
    assert rows(warehouse["applied_edits"], "recipe_id", "changed_parts") == [
        (2, "title, diets, ingredients"),
        (3, "nutrients, cuisines"),
        (4, "instructions"),
    ]
    assert rows(warehouse.bronze_after(day(200)), "recipe_id", "title") == [
        (2, None),
        (3, "Stew"),
        (4, "Stew"),
    ]


def test_rollback_restores_deletes_and_archives_rows_idempotently(spark, tmp_path):
    bad_fields = {
        "batch_id": 2,
        "title": "Bad",
        "cuisines": "thai",
        "diets": "vegan",
        "items": ["lime"],
    }
    bronze_rows = [
        load(1, items=["rice"]),
        load(1, day(2), **bad_fields),
        load(2, day(2), **bad_fields),
        load(3, **bad_fields),
        load(3, day(3)),
    ]
    folder = write_snapshot(tmp_path, bronze_recipes=bronze_rows)
    compaction.compact_bronze(spark, folder)
    silver.load_silver(spark, folder)
    before = Warehouse(spark, folder)
    batch_ids_df = spark.range(2, 3).toDF("batch_id")
    assert corrections.roll_back_runs(before.reopen(), batch_ids_df) == {
        "rows_withdrawn": 3,
        "recipes_affected": 2,
    }

    after = before.reopen()
    assert rows(recipes_with_lists(after), "title", "ingredients") == [
        ("Recipe 1", "rice"),
        ("Recipe 3", None),
    ]
    assert [after[table].count() for table in LINK_TABLES] == [0, 0, 1]
    assert rows(after["silver_recipes"])[-1] == rows(before["silver_recipes"])[-1]
    assert rows(after["bronze_recipes"].union(after["withdrawn_loads"])) == rows(
        before["bronze_recipes"]
    )
    assert before.folders("bronze_recipes")[-1] in after.folders("bronze_recipes")
    assert set(rows(before["dim_ingredients"])) < set(rows(after["dim_ingredients"]))
    assert read_watermark(after) == read_watermark(before)
    corrections.roll_back_runs(after.reopen(), batch_ids_df)
    assert all(
        after.reopen().folders(table) == after.folders(table)
        for table in (*SILVER_TABLES, "withdrawn_loads")
    )


@pytest.fixture
def pantry(tmp_path):
    ingredients = [
        {"id": 1, "nameClean": name, "unit": "gr"}
        for name in ("star anise", "water", "salt")
    ]
    bronze_rows = [
        load(i, cuisines="french, creole", fat_g=i, items=ingredients) for i in range(4)
    ]
    return write_snapshot(
        tmp_path, bronze_recipes=bronze_rows, name_rules=[(1, "cut_from", " an")]
    )


def test_silver_and_gold_rebuild_applies_settings_and_overwrites_results(spark, pantry):
    def rebuild_top_ingredients(cleaning_settings, **gold_settings):
        silver.load_silver(spark, pantry, cleaning_settings, backfill=True)
        gold.refresh_gold(spark, pantry, **gold_settings)
        return rows(
            Warehouse(spark, pantry)["top_ingredients_by_region"],
            "region",
            "ingredient_name",
        )

    custom_settings = CleaningSettings(whole_words=True, regions={"French": "Gaul"})
    assert rebuild_top_ingredients(
        custom_settings, stop_list=[], ingredients_per_region=2
    ) == [("Gaul", "salt"), ("Gaul", "star anise")]
    standard_settings = CleaningSettings(NameRules.from_phrases(cut_from=[" an"]))
    assert rebuild_top_ingredients(standard_settings) == [
        ("Mediterranean", "star"),
        ("Mediterranean", "water"),
    ]
