"""Tests for the warehouse, scratch storage, landing files and the database connection."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from larder.jobs.compaction import compact_tables
from larder.operators.versions import build_replacement_load
from larder.sources.landing import land_as_json, read_landed_responses
from larder.sources.literals import literal_table
from larder.sources.scratch import materialize, scratch_path, get_shared_folder, staged
from larder.sources.warehouse import Append, Replace, Warehouse
from tests.support import (
    as_if_large,
    assert_same_rows,
    physical_plan,
    rows,
    write_snapshot,
)

LINK_TABLE = "recipe_diets"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        write_snapshot(tmp_path / "main store", recipe_diets=[(1, 1), (1, 2), (2, 1)]),
    )


@pytest.fixture
def links(spark):
    return lambda *pairs: literal_table(
        spark, pairs, "recipe_id bigint, diet_id bigint"
    )


def create_recipe_keys_df(spark, *recipe_ids):
    return literal_table(
        spark, [(recipe_id,) for recipe_id in recipe_ids], "recipe_id bigint"
    )


def test_missing_folder_or_table_raises(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "typo"))
    with pytest.raises(KeyError, match="run_log"):
        warehouse["run_log"]


def test_writes_are_visible_only_to_writer_and_readers_opened_after_publish(
    warehouse, links
):
    reader = warehouse.reopen()
    assert warehouse.write(Replace(LINK_TABLE, links((7, 7)))) == {LINK_TABLE: 1}
    assert rows(warehouse[LINK_TABLE]) == [(7, 7)]
    assert warehouse.reopen()[LINK_TABLE].count() == 3
    warehouse.publish()
    assert rows(warehouse.reopen()[LINK_TABLE]) == [(7, 7)]
    assert reader[LINK_TABLE].count() == 3


def test_load_replaces_rows_by_key_and_deletes_keys_without_rows(
    spark, warehouse, links
):
    assert warehouse.publish(
        Append(
            LINK_TABLE,
            build_replacement_load(
                links((3, 1), (4, 1)), create_recipe_keys_df(spark, 1, 3, 4)
            ),
        )
    ) == {LINK_TABLE: 2}
    warehouse.publish(Append(LINK_TABLE, links((3, 9), (5, 5))))
    warehouse.publish(
        Append(
            LINK_TABLE, build_replacement_load(links(), create_recipe_keys_df(spark, 5))
        )
    )
    assert rows(warehouse.reopen()[LINK_TABLE]) == [(2, 1), (3, 9), (4, 1)]


def test_many_loads_are_written_incrementally_and_read_with_one_join(
    spark, warehouse, links
):
    for i in range(50):
        assert warehouse.publish(Append(LINK_TABLE, links((1, i), (i + 10, 1)))) == {
            LINK_TABLE: 2
        }
    assert spark.read.parquet(f"{warehouse.folder}/{LINK_TABLE}").count() == 100
    assert physical_plan(warehouse[LINK_TABLE]).count("Join") == 1
    assert rows(warehouse[LINK_TABLE].filter("recipe_id < 11")) == [
        (1, 49),
        (2, 1),
        (10, 1),
    ]


def test_reading_large_loads_avoids_sort_and_scales_partitions_with_size(
    spark, warehouse, links, monkeypatch
):
    monkeypatch.setattr("larder.sources.warehouse._SMALL_LOADS_BYTES", 0)
    monkeypatch.setattr("larder.sources.warehouse._STORED_BYTES_PER_TASK", 2000)
    warehouse.publish(
        Append(
            LINK_TABLE,
            build_replacement_load(links((3, 1)), create_recipe_keys_df(spark, 1, 3)),
        )
    )
    partition_counts = []
    for num_recipes in (1000, 10_000):
        new_rows = [(recipe_id, num_recipes) for recipe_id in range(10, num_recipes)]
        warehouse.publish(Append(LINK_TABLE, links(*new_rows).coalesce(1)))
        with as_if_large(spark):
            assert "Sort" not in physical_plan(warehouse[LINK_TABLE])
        assert rows(warehouse[LINK_TABLE]) == [(2, 1), (3, 1), *new_rows]
        partition_counts.append(warehouse[LINK_TABLE].rdd.getNumPartitions())
    assert partition_counts[1] > 2 * partition_counts[0]


def test_lookup_filters_rows_before_shuffle(spark, warehouse, links):
    warehouse.publish(Append(LINK_TABLE, links((1, 7), (3, 1))))
    with as_if_large(spark):
        matched_df = warehouse.look_up(LINK_TABLE, create_recipe_keys_df(spark, 1, 2))
        plan = physical_plan(matched_df)
    assert plan.index("LeftOuter") < plan.index("LeftSemi") < plan.index("FileScan")
    assert rows(matched_df) == [(1, 7), (2, 1)]


def test_empty_append_adds_no_folder(warehouse, links):
    warehouse.publish(Append(LINK_TABLE, links()))
    assert len(warehouse.reopen().folders(LINK_TABLE)) == 1


def test_unpublished_load_from_failed_job_is_ignored(warehouse, links):
    warehouse.reopen().write(Append(LINK_TABLE, links((8, 8))))
    warehouse.publish(Append(LINK_TABLE, links((9, 9))))
    assert rows(warehouse.reopen()[LINK_TABLE].filter("recipe_id > 2")) == [(9, 9)]
    assert warehouse.unused_folders() == [f"{warehouse.folder}/{LINK_TABLE}/load=1"]


def test_compaction_leaves_one_active_folder_and_reports_unused_folders(
    spark, warehouse, links
):
    warehouse.publish(
        Append(
            LINK_TABLE,
            build_replacement_load(links((1, 7)), create_recipe_keys_df(spark, 1)),
        )
    )
    assert warehouse.unused_folders() == []
    compact_tables(warehouse)
    (folder,) = warehouse.reopen().folders(LINK_TABLE)
    assert rows(spark.read.parquet(folder), "recipe_id", "diet_id") == [(1, 7), (2, 1)]
    assert [path.split("/")[-2] for path in warehouse.unused_folders()] == [LINK_TABLE]
    assert folder not in warehouse.unused_folders()


def test_trial_does_not_modify_source_warehouse(warehouse, links, tmp_path):
    original_files = sorted(tmp_path.rglob("*"))
    trial = warehouse.trial()
    trial.publish(Append(LINK_TABLE, links((9, 9))))
    assert trial.reopen()[LINK_TABLE].count() == 4
    assert sorted(tmp_path.rglob("*")) == original_files


def test_rejects_concurrent_writer(warehouse, links):
    warehouse.reopen().publish(Append(LINK_TABLE, links((8, 8))))
    with pytest.raises(RuntimeError, match="one writer"):
        warehouse.publish(Append(LINK_TABLE, links((9, 9))))
    assert warehouse.reopen()[LINK_TABLE].count() == 4


def test_failed_write_publishes_no_tables(warehouse, links):
    failing_df = (
        links((1, 1))
        .repartition(2)
        .withColumn("cuisine_id", F.raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish(
            Replace(LINK_TABLE, links((7, 7))), Replace("recipe_cuisines", failing_df)
        )
    assert warehouse.reopen()[LINK_TABLE].count() == 3


def test_scratch_tables_use_shared_folder_and_staged_files_are_deleted(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file://")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_sessions_in_same_application_share_scratch_folder(spark):
    first_path, second_path = (
        Path(scratch_path(session, "table")) for session in (spark, spark.newSession())
    )
    assert first_path.parent == second_path.parent


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"


def test_responses_round_trip_through_json_landing_files(spark, awkward, tmp_path):
    responses_df = Warehouse(spark, awkward)["api_responses"]
    land_as_json(responses_df, str(tmp_path))
    assert_same_rows(
        read_landed_responses(spark, str(tmp_path)), responses_df.toArrow()
    )
