"""Transform request attempts into recipe records, page outcomes, axis checkpoints and batch ledger entries."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.documents import (
    pruned_documents_schema,
    flat_recipe,
    response_page,
)
from larder.functions.text import empty_to_null
from larder.operators.keyed import exclude_existing_keys, first_per_key, top_k_per_group
from larder.operators.skew import salted_join
from larder.schemas import (
    ATTEMPT_KEY,
    AXIS_KEY,
    DOCUMENT_FIELDS,
    LOAD_KEY,
    PAGE_KEY,
    RECORD_KEY,
    TABLES,
    VISIT_KEY,
)
from larder.session import ensure_min_partitions
from larder.sources.literals import literal_table
from larder.vocabulary import MAX_ATTEMPTS, NULL_SENTINEL, PAGE_OFFSETS, PAGE_SIZE

ENVELOPE = (*ATTEMPT_KEY, *AXIS_KEY, "fetched_at")

# Page outcomes that stop the crawler for the rest of the day.
_REFUSALS = ("quota", "api_error", "exhausted")


def axis_label() -> Column:
    """Build a readable label for a crawl axis, such as ``Thai+vegan``, ``Thai`` or ``no-filter``."""
    label = F.concat_ws("+", *map(empty_to_null, AXIS_KEY))
    return F.coalesce(empty_to_null(label), F.lit("no-filter")).alias("axis_label")


def build_crawl_plan(
    spark: SparkSession, cuisines: Sequence[str], diets: Sequence[str]
) -> DataFrame:
    """Enumerate the axes of a full crawl: each cuisine, each diet, then each cuisine and diet combination."""
    axes = [
        *product(cuisines, [None]),
        *product([None], diets),
        *product(cuisines, diets),
    ]
    rows = [(axis_seq, *axis) for axis_seq, axis in enumerate(axes, start=1)]
    return literal_table(spark, rows, "axis_seq int, cuisine string, diet string")


def flag_finished(rows: DataFrame, completed_axes: DataFrame) -> DataFrame:
    """Add a ``finished`` flag that is true when the row's cuisine and diet are in the checkpoint."""
    checkpoint = completed_axes.select(
        F.col("cuisine").alias("done_cuisine"), F.col("diet").alias("done_diet")
    )
    join_condition = [
        F.coalesce(key, F.lit(NULL_SENTINEL)) == F.col(f"done_{key}")
        for key in AXIS_KEY
    ]
    finished = F.col("done_cuisine").isNotNull().alias("finished")
    return rows.join(checkpoint, join_condition, "left").select(*rows.columns, finished)


def records(responses: DataFrame, results_type: str) -> DataFrame:
    """Explode successful responses into one row per ``record``, with request metadata and ``item_index``.

    Duplicates are preserved.
    """
    results = response_page(results_type)["results"]
    return ensure_min_partitions(responses).select(
        *ENVELOPE, F.posexplode(results).alias("item_index", "record")
    )


def extract_record_ids(responses: DataFrame) -> DataFrame:
    """Extract each non-null ``recipe_id`` with its request metadata. Duplicates are preserved."""
    record_ids = records(responses, pruned_documents_schema("id")).select(
        *ENVELOPE, F.col("record.id").alias("recipe_id")
    )
    return record_ids.filter("recipe_id IS NOT NULL")


def extract_record_titles(responses: DataFrame) -> DataFrame:
    """Extract the record key, ``axis_label``, recipe id and title of each distinct record."""
    parsed_records = records(responses, pruned_documents_schema("id", "title"))
    recipe_id = F.col("record.id").alias("recipe_id")
    return parsed_records.select(
        *RECORD_KEY, axis_label(), recipe_id, "record.title"
    ).distinct()


def attempts(responses: DataFrame) -> DataFrame:
    """Return one row per request attempt, with its ``verdict`` and ``result_count``."""
    pages = ensure_min_partitions(responses).select(
        *ENVELOPE, response_page(pruned_documents_schema("id")).alias("page")
    )
    return pages.select(*ENVELOPE, "page.verdict", "page.result_count").distinct()


def sightings(
    responses: DataFrame, completed_axes: DataFrame | None, ids_only: bool = False
) -> DataFrame:
    """Extract the records and metadata needed for ingestion, parsing each response body once.

    Returns one row per record, flattened to bronze columns or, with ``ids_only``, to its id. A response that has
    no records or belongs to a ``finished`` axis produces one row with a null ``item_index``. Duplicates are
    preserved, as is the ``file`` column if present.
    """
    responses = ensure_min_partitions(responses)
    if completed_axes is None:
        flagged = responses.withColumn("finished", F.lit(False))
    else:
        flagged = flag_finished(responses, completed_axes)
    page = response_page(
        pruned_documents_schema("id")
        if ids_only
        else pruned_documents_schema(*DOCUMENT_FIELDS)
    )
    exploded_results = F.posexplode_outer(
        F.when(~F.col("finished"), F.col("results"))
    ).alias("item_index", "record")
    # Flatten the page struct before exploding; otherwise its whole results array is copied with each record.
    metadata_columns = [
        column
        for column in (*ENVELOPE, "file", "finished")
        if column in flagged.columns
    ]
    rows = flagged.select(*metadata_columns, F.inline(F.array(page))).select(
        *metadata_columns, "verdict", "result_count", exploded_results
    )
    if ids_only:
        return rows.withColumn("recipe_id", F.col("record.id")).drop("record")
    return (
        rows.select("*", *flat_recipe("record"))
        .select("*", "nutrients.*")
        .drop("record", "nutrients")
    )


def attempts_from_sightings(parsed_records: DataFrame) -> DataFrame:
    """Derive the same result as ``attempts`` from the output of ``sightings``."""
    first_rows = parsed_records.filter("item_index IS NULL OR item_index = 0")
    return first_rows.select(*TABLES["page_attempts"].columns).distinct()


def records_without_id(parsed_records: DataFrame) -> DataFrame:
    """Return the deduplicated records from ``sightings`` that cannot be stored because they have no id."""
    return parsed_records.filter(
        "item_index IS NOT NULL AND recipe_id IS NULL"
    ).dropDuplicates(list(RECORD_KEY))


def new_recipes(parsed_records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the first ``sightings`` row for each recipe id not yet in bronze, with lineage columns."""
    first_records = first_per_key(
        parsed_records.filter("recipe_id IS NOT NULL"), ["recipe_id"], RECORD_KEY
    )
    new_records = exclude_existing_keys(first_records, bronze, ["recipe_id"])
    return new_records.withColumnsRenamed(
        {"cuisine": "cuisine_filter", "fetched_at": "extracted_at"}
    )


def page_yields(parsed_records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count records by ingestion outcome for each successful response of an unfinished axis."""
    occurrences = (
        parsed_records.filter("recipe_id IS NOT NULL")
        .select("recipe_id", *RECORD_KEY)
        .distinct()
    )
    record_key = F.struct(*RECORD_KEY)
    existing_ids = (
        bronze.select("recipe_id").distinct().withColumn("stored", F.lit(True))
    )
    first_occurrences = (
        occurrences.groupBy("recipe_id")
        .agg(F.min(record_key).alias("first_place"))
        .join(existing_ids, "recipe_id", "left")
    )
    is_new = F.col("stored").isNull()
    is_first = record_key == F.col("first_place")
    outcome_counts = (
        salted_join(
            occurrences, first_occurrences, ["recipe_id"], spread_by=ATTEMPT_KEY
        )
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.count("stored").alias("already_stored"),
            F.count_if(is_new & is_first).alias("new_written"),
            F.count_if(is_new & ~is_first).alias("seen_before"),
        )
    )
    pages = attempts_from_sightings(
        parsed_records.filter("verdict = 'ok' AND NOT finished")
    )
    return (
        pages.join(outcome_counts, list(ATTEMPT_KEY), "left")
        .fillna(0, ["already_stored", "new_written", "seen_before"])
        .select(
            *ATTEMPT_KEY,
            F.col("result_count").cast("bigint").alias("page_results"),
            F.expr("result_count - already_stored - new_written - seen_before").alias(
                "without_id"
            ),
            "already_stored",
            "new_written",
            "seen_before",
        )
    )


def page_outcomes(tries: DataFrame) -> DataFrame:
    """Determine each page's outcome from the first non-null verdict in its first three ``attempts``."""
    ranked_attempts = top_k_per_group(tries, PAGE_KEY, ["attempt"], MAX_ATTEMPTS)
    ranked_verdict = F.when(
        F.col("verdict").isNotNull(), F.struct("rank", "verdict", "result_count")
    )
    pages = ranked_attempts.groupBy(*PAGE_KEY).agg(
        F.min(ranked_verdict).alias("decision"), F.count("*").alias("taken")
    )
    fallback_outcome = F.when(F.col("taken") == MAX_ATTEMPTS, "exhausted").otherwise(
        "unfinished"
    )
    return pages.select(
        *PAGE_KEY,
        F.coalesce("decision.verdict", fallback_outcome).alias("outcome"),
        F.coalesce("decision.rank", "taken").cast("int").alias("attempts_used"),
        "decision.result_count",
    )


def aggregate_per_page(agg_func: Callable[[Column], Column], value: Column) -> Column:
    """Aggregate ``value`` for each page of a visit into an array in page order."""
    offset = F.col("page_offset")
    return F.array(
        *(
            agg_func(F.when(offset == page_offset, value))
            for page_offset in PAGE_OFFSETS
        )
    )


def replay_pagination(visits: DataFrame) -> DataFrame:
    """Replay the crawler's pagination over each visit's ``page_sizes``, where null means no results list.

    Adds ``full_pages`` (full pages before pagination stopped), ``pages_read`` and ``records_read`` (both
    including a partial last page), and a ``completed`` flag for the axis.
    """
    sizes = F.col("page_sizes")
    full_pages = F.col("full_pages")
    is_full = F.transform(
        sizes, lambda size: F.coalesce(size >= PAGE_SIZE, F.lit(False))
    )
    stop_position = F.array_position(F.array_append(is_full, False), False).cast("int")
    has_partial_page = F.get(sizes, full_pages).isNotNull()
    pages_read = full_pages + has_partial_page.cast("int")
    records_read = F.aggregate(
        F.slice(sizes, 1, pages_read),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    return visits.withColumn("full_pages", stop_position - 1).withColumns(
        {
            "pages_read": pages_read,
            "records_read": records_read,
            "completed": has_partial_page | (full_pages == len(PAGE_OFFSETS)),
        }
    )


def axis_coverage(tries: DataFrame) -> DataFrame:
    """Return each visit's completion status, page and record counts, and stop reason."""
    visits = page_outcomes(tries).groupBy(*VISIT_KEY)
    pagination = replay_pagination(
        visits.agg(
            aggregate_per_page(F.max, F.col("result_count")).alias("page_sizes"),
            aggregate_per_page(F.max, F.col("outcome")).alias("outcomes"),
        )
    )
    truncated = F.col("full_pages") == len(PAGE_OFFSETS)
    failure_reason = F.coalesce(F.get("outcomes", "full_pages"), F.lit("missing_page"))
    stop_reason = (
        F.when(truncated, "page_limit")
        .when(F.col("completed"), "end_of_results")
        .otherwise(failure_reason)
    )
    return pagination.select(
        *VISIT_KEY,
        "completed",
        truncated.alias("truncated"),
        stop_reason.alias("stop_reason"),
        "pages_read",
        "records_read",
    )


def visit_summaries(tries: DataFrame, yields: DataFrame) -> DataFrame:
    """Summarize each visit with its axis, coverage, first and last fetch times, and new recipe count."""
    axis = F.struct(
        *(F.coalesce(key, F.lit(NULL_SENTINEL)).alias(key) for key in AXIS_KEY)
    )
    visits = tries.groupBy(*VISIT_KEY).agg(
        F.min_by(axis, F.struct("page_offset", "attempt")).alias("axis"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    written_counts = yields.groupBy(*VISIT_KEY).agg(
        F.sum("new_written").alias("rows_written")
    )
    return (
        visits.select(*VISIT_KEY, "axis.*", "first_fetch", "last_fetch")
        .join(axis_coverage(tries), list(VISIT_KEY))
        .join(written_counts, list(VISIT_KEY), "left")
        .fillna(0, ["rows_written"])
    )


def newly_completed_axes(visits: DataFrame, completed_axes: DataFrame) -> DataFrame:
    """Build checkpoint rows from the first completed visit of each axis that is not yet checkpointed."""
    completed_visits = visits.filter("completed").select(
        *AXIS_KEY, *VISIT_KEY, F.col("last_fetch").alias("completed_at"), "rows_written"
    )
    return exclude_existing_keys(
        first_per_key(completed_visits, AXIS_KEY, VISIT_KEY), completed_axes, AXIS_KEY
    )


def close_ledger_entries(visits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Upsert a closed ledger entry for each run in ``visits`` that is still ``running`` or has no entry."""
    should_close = F.expr(
        "ending IS NOT NULL AND (status IS NULL OR status = 'running')"
    )
    return ledger.join(_get_run_statuses(visits), "batch_id", "full").select(
        "batch_id",
        F.coalesce("started_at", "ending.started_at").alias("started_at"),
        *(
            F.when(should_close, F.col("ending")[column])
            .otherwise(F.col(column))
            .alias(column)
            for column in ("finished_at", "status", "rows_written")
        ),
    )


def reconcile_ledger(
    visits: DataFrame, bronze: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Recompute each run's status and end time from its visits and its row count from bronze.

    Recomputed values override those in the ledger. A run found only in bronze is marked as failed, with its
    first and last load times as its start and end.
    """
    load_stats = (
        bronze.select(*LOAD_KEY, "batch_id")
        .distinct()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("loads"),
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
    )
    return (
        ledger.join(_get_run_statuses(visits), "batch_id", "full")
        .join(load_stats, "batch_id", "full")
        .selectExpr(
            "batch_id",
            "coalesce(started_at, ending.started_at, first_load) AS started_at",
            "coalesce(ending.finished_at, if(status IS NULL, last_load, finished_at)) AS finished_at",
            "coalesce(ending.status, status, 'failed') AS status",
            "coalesce(loads, 0) AS rows_written",
        )
    )


def _get_run_statuses(visits: DataFrame) -> DataFrame:
    status = (
        F.when(F.bool_or(F.col("stop_reason").isin(*_REFUSALS)), "quota_stopped")
        .when(F.bool_and("completed"), "success")
        .otherwise("failed")
    )
    run_summary = F.struct(
        F.min("first_fetch").alias("started_at"),
        F.max("last_fetch").alias("finished_at"),
        status.alias("status"),
        F.sum("rows_written").alias("rows_written"),
    )
    return visits.groupBy("batch_id").agg(run_summary.alias("ending"))
