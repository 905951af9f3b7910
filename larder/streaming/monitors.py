"""Streaming jobs that monitor a crawl as its responses arrive. State is held in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.documents import (
    HTTP_MIN_ERROR_STATUS,
    HTTP_QUOTA_EXCEEDED,
    HTTP_RATE_LIMITED,
    pruned_documents_schema,
    response_page,
)
from larder.functions.times import utc_hour
from larder.plans import crawl
from larder.schemas import ATTEMPT_KEY, TABLES, VISIT_KEY
from larder.sources.landing import filter_valid_responses
from larder.sources.warehouse import Append, Warehouse
from larder.streaming.feed import FileStreamSource
from larder.vocabulary import PAGE_SIZE


def stream_axis_progress(
    spark: SparkSession, responses: FileStreamSource, warehouse_folder: str
) -> None:
    """Maintain ``live_axis_progress``: each visit's pagination progress and next expected page.

    A visit's state is the earliest successful attempt for each of its ten pages. Taking the minimum is insensitive
    to ordering and duplicates, so individual rows need not be kept in state.
    """
    page_size = response_page(pruned_documents_schema("id"))["result_count"].alias(
        "size"
    )
    pages = filter_valid_responses(responses.lines(spark)).select(
        *ATTEMPT_KEY, page_size
    )
    valid_attempt = F.when(F.col("size").isNotNull(), F.struct("attempt", "size"))
    visits = pages.groupBy(*VISIT_KEY).agg(
        crawl.aggregate_per_page(F.min, valid_attempt)["size"].alias("page_sizes")
    )
    next_offset = F.when(~F.col("completed"), F.col("full_pages") * PAGE_SIZE)
    progress = crawl.replay_pagination(visits).withColumn("next_offset", next_offset)
    _upsert_streaming_aggregate(
        "live_axis_progress",
        progress,
        responses,
        Warehouse.create(spark, warehouse_folder),
    )


def stream_api_health(
    spark: SparkSession, responses: FileStreamSource, warehouse_folder: str
) -> None:
    """Maintain ``live_api_health``: counts of attempts, retries and failures by type per UTC hour.

    Deduplication state retains every attempt key, since duplicates can arrive at any time. Bodies are never parsed.
    """
    attempts = filter_valid_responses(responses.lines(spark)).select(
        *ATTEMPT_KEY, "http_status", "fetched_at"
    )
    status = F.col("http_status")
    is_other_error = (status >= HTTP_MIN_ERROR_STATUS) & ~status.isin(
        HTTP_QUOTA_EXCEEDED, HTTP_RATE_LIMITED
    )
    hourly_counts = (
        attempts.dropDuplicates(list(ATTEMPT_KEY))
        .groupBy(utc_hour("fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
            F.count_if(status == HTTP_QUOTA_EXCEEDED).alias("quota_stops"),
            F.count_if(is_other_error).alias("other_errors"),
        )
    )
    _upsert_streaming_aggregate(
        "live_api_health",
        hourly_counts,
        responses,
        Warehouse.create(spark, warehouse_folder),
    )


def _upsert_streaming_aggregate(
    table: str, agg_df: DataFrame, source: FileStreamSource, target: Warehouse
) -> None:
    """Upsert the groups updated by each micro-batch."""

    def upsert_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        warehouse.publish(Append(table, batch))

    source.run(
        table,
        agg_df.select(*TABLES[table].columns),
        target,
        upsert_batch,
        output_mode="update",
    )
