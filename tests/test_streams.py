"""Tests for streaming jobs with late-arriving data, restarts and replayed micro-batches."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from larder.sources.warehouse import Warehouse
from larder.streaming import live_marts, loads, monitors
from larder.streaming.feed import FileStreamSource
from tests.support import (
    day,
    write_landing_file,
    load,
    response,
    rows,
    write_snapshot,
    write_table,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that adds a source file, fails a job between its write and checkpoint, then restarts it."""
    warehouse_path = write_snapshot(
        tmp_path / "warehouse",
        dim_cuisines=[(1, "Thai", "Asia"), (2, "Irish", "Europe")],
    )
    source = FileStreamSource(str(tmp_path / "feed"), bytes_per_batch=1)
    original_run = FileStreamSource.run

    def run_with_failure(self, name, stream, target, apply, **options):
        def apply_then_fail(*args):
            apply(*args)
            raise RuntimeError("made to fail")

        original_run(self, name, stream, target, apply_then_fail, **options)

    def write_and_process(job, table_name, new_rows):
        write_table(
            tmp_path / "feed" / f"{len(list(tmp_path.glob('feed/*')))}.parquet",
            table_name,
            new_rows,
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made to fail"
        ):
            patch.setattr(FileStreamSource, "run", run_with_failure)
            job(spark, source, warehouse_path)
        job(spark, source, warehouse_path)
        with monkeypatch.context() as patch:
            # The job has caught up, so a restart reads no data and never triggers the injected failure.
            patch.setattr(FileStreamSource, "run", run_with_failure)
            job(spark, source, warehouse_path)
        return Warehouse(spark, warehouse_path)

    return write_and_process


def test_bronze_stream_keeps_recipe_from_first_micro_batch(deliver):
    first_response = response(5, [1, 2, {"title": "No id"}])
    deliver(loads.stream_bronze, "api_responses", [response(6, [2]), first_response])
    warehouse = deliver(
        loads.stream_bronze, "api_responses", [response(1, [2, 3]), first_response]
    )
    assert rows(warehouse["bronze_recipes"], "recipe_id", "cuisine_filter") == [
        (1, "Cuisine 5"),
        (2, "Cuisine 5"),
        (3, "Cuisine 1"),
    ]
    assert rows(warehouse["rejected_records"], "axis_seq", "item_index", "title") == [
        (5, 2, "No id")
    ]


def test_bronze_stream_quarantines_malformed_line_and_continues(spark, tmp_path):
    landing_path = write_landing_file(
        tmp_path / "landing", "1.json", '{"batch_id": 1, "bo', response(1, [1])
    )
    loads.stream_bronze(
        spark, FileStreamSource(landing_path, "json"), str(tmp_path / "warehouse")
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert rows(warehouse["bronze_recipes"], "recipe_id") == [(1,)]
    assert rows(warehouse["rejected_lines"], "line") == [('{"batch_id": 1, "bo',)]


def test_stream_rejects_warehouse_bronze_folder_as_source(spark, tmp_path):
    (tmp_path / "bronze_recipes").mkdir()
    with pytest.raises(ValueError, match="drain_backlog"):
        loads.stream_silver(
            spark, FileStreamSource(str(tmp_path / "bronze_recipes")), str(tmp_path)
        )


def test_late_arriving_older_version_does_not_overwrite_silver(deliver):
    invalid_row = load(3, title=None)
    deliver(
        loads.stream_silver,
        "bronze_recipes",
        [load(1, day(5), title="New"), load(2, items=["rice"]), invalid_row],
    )
    second_batch = [
        load(1, day(2), title="Old", items=["figs"]),
        load(2, day(2), title="Bare"),
        invalid_row,
    ]
    warehouse = deliver(loads.stream_silver, "bronze_recipes", second_batch)
    assert rows(warehouse["silver_recipes"], "recipe_id", "title") == [
        (1, "New"),
        (2, "Bare"),
    ]
    assert warehouse["recipe_ingredients"].isEmpty()
    assert rows(warehouse["dim_ingredients"], "ingredient_name") == [("rice",)]
    assert rows(warehouse["rejected_loads"], "recipe_id") == [(3,)]


def test_regional_averages_exclude_superseded_versions(deliver):
    job = live_marts.stream_region_nutrients
    columns = ("region", "recipe_count", "avg_fat_g")
    first_batch = [
        load(1, cuisines="thai", fat_g=10),
        load(2, day(5), cuisines="irish", fat_g=1.25),
    ]
    warehouse = deliver(job, "bronze_recipes", first_batch)
    assert rows(warehouse["live_region_nutrients"], *columns) == [
        ("Asia", 1, 10),
        ("Europe", 1, Decimal("1.2")),
    ]

    second_batch = [
        load(1, day(2), cuisines="irish"),
        load(2, day(2), cuisines="thai", fat_g=99),
        *first_batch,
    ]
    warehouse = deliver(job, "bronze_recipes", second_batch)
    assert rows(warehouse["live_region_nutrients"], *columns) == [
        ("Europe", 2, Decimal("1.2"))
    ]


def test_top_ingredients_exclude_superseded_versions(deliver):
    job = live_marts.stream_top_ingredients
    first_batch = [
        load(1, cuisines="thai", items=["rice", "lime", "salt"]),
        load(2, cuisines="thai", items=["rice"]),
    ]
    deliver(job, "bronze_recipes", first_batch)
    warehouse = deliver(
        job,
        "bronze_recipes",
        [load(1, day(2), cuisines="thai", extended_ingredients=None)],
    )
    assert rows(warehouse["live_top_ingredients"]) == [
        ("Asia", "rice", 1, 2, Decimal(50), 1)
    ]


def test_axis_progress_completes_when_missing_page_arrives(deliver):
    job = monitors.stream_axis_progress
    full_page = range(100)
    warehouse = deliver(
        job,
        "api_responses",
        [response(1, full_page), response(1, [1, 2], page_offset=200, attempt=2)],
    )
    assert rows(warehouse["live_axis_progress"]) == [(1, 1, 100, 100, False)]
    warehouse = deliver(
        job,
        "api_responses",
        [response(1, full_page, page_offset=100), response(1, [1], page_offset=200)],
    )
    assert rows(warehouse["live_axis_progress"]) == [(1, 1, 201, None, True)]


def test_api_health_deduplicates_attempts_and_counts_late_arrivals(deliver):
    job = monitors.stream_api_health
    timeout_response = response(1, http_status=None, fetched_at=day(1))
    deliver(job, "api_responses", [timeout_response, response(2, fetched_at=day(400))])
    warehouse = deliver(
        job,
        "api_responses",
        [
            timeout_response,
            response(1, attempt=2, http_status=429, fetched_at=day(1.04)),
        ],
    )
    assert rows(warehouse["live_api_health"]) == [
        (day(1), 2, 1, 1, 1, 0, 0),
        (day(400), 1, 0, 0, 0, 0, 0),
    ]
