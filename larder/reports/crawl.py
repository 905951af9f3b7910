"""Reports on crawl progress and source data, derived from the landed API responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.documents import (
    pruned_documents_schema,
    json_type,
    nutrient_amounts,
    response_page,
)
from larder.functions.times import utc_day
from larder.operators import baskets
from larder.operators.keyed import last_per_key
from larder.plans import crawl
from larder.schemas import ATTEMPT_KEY, LOAD_KEY, RECORD_KEY
from larder.session import ensure_min_partitions
from larder.sources.landing import land_as_json, read_landed_responses, read_responses
from larder.sources.literals import literal_table
from larder.sources.scratch import materialize, scratch_path
from larder.sources.warehouse import Warehouse
from larder.vocabulary import (
    ALL,
    CRAWL_CUISINES,
    CRAWL_DIETS,
    NULL_SENTINEL,
    NUTRIENT_COLUMNS,
    NUTRIENTS,
)

# A sketch has 2^14 registers, which is at most 16 KB for a standard error of 0.8%.
_SKETCH_BITS = 14


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return every fetched recipe with its axis, page and position, including records without an id.

    Stored responses are first landed as JSON Lines, so the result matches reading a crawler's output files.
    """
    landing_path = scratch_path(spark, "landing")
    land_as_json(
        ensure_min_partitions(read_responses(Warehouse(spark, folder))), landing_path
    )
    return crawl.extract_record_titles(read_landed_responses(spark, landing_path))


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each requested page as ok, quota, api_error, exhausted or unfinished.

    The first non-retryable response determines the outcome. Timeouts, rate limits, other HTTP errors and malformed
    bodies are retryable; a page is exhausted after three attempts with only retryable failures.
    """
    return crawl.page_outcomes(crawl.attempts(read_responses(Warehouse(spark, folder))))


def axis_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pagination status, record count and stop reason for each crawl run and axis.

    Pages are read in order up to the first missing, failed or partial page. An axis that fills all ten pages is
    ``completed`` but ``truncated``: the source may have more results beyond its pagination limit.
    """
    return crawl.axis_coverage(crawl.attempts(read_responses(Warehouse(spark, folder))))


def pending_axes(
    spark: SparkSession,
    folder: str,
    *,
    cuisines: Sequence[str] = CRAWL_CUISINES,
    diets: Sequence[str] = CRAWL_DIETS,
) -> DataFrame:
    """Return the planned axes that are not yet checkpointed and must be fetched by the next run."""
    plan = crawl.build_crawl_plan(spark, cuisines, diets)
    axes = crawl.flag_finished(plan, Warehouse(spark, folder)["completed_axes"])
    return axes.filter("NOT finished").select(*plan.columns, crawl.axis_label())


def page_yield_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and new recipes per page to show how the request quota is spent.

    Each record falls into exactly one category: missing id, already in bronze, first occurrence of a new id, or
    duplicate of a new id. Pages of completed axes are excluded because ingestion skips them.
    """
    tables = Warehouse(spark, folder)
    occurrences = crawl.sightings(
        read_responses(tables), tables["completed_axes"], ids_only=True
    )
    return crawl.page_yields(materialize(occurrences), tables["bronze_recipes"])


def axis_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pairwise Jaccard similarity of search filter results, to find axes that waste quota.

    Recipes with the same set of axes are aggregated together, so an id that appears on every page costs no more
    than any other. Pairs with no shared recipes are omitted.
    """
    axis_sets = materialize(
        baskets.deduplicate_baskets(_collect_axes_per_recipe(spark, folder))
    )
    recipe_counts = baskets.count_items(axis_sets).toDF("item", "recipes")
    return baskets.join_item_attributes(
        baskets.count_pairs(axis_sets), recipe_counts
    ).selectExpr(
        "item_a AS axis_a",
        "item_b AS axis_b",
        "recipes_a",
        "recipes_b",
        "basket_count AS shared_recipes",
        "basket_count / (recipes_a + recipes_b - basket_count) AS jaccard",
    )


def greedy_axis_cover(
    spark: SparkSession, folder: str, *, picks: int = 10
) -> DataFrame:
    """Greedily select the search filters that add the most uncovered recipes, for a quota-limited recrawl."""
    cover = baskets.greedy_cover(_collect_axes_per_recipe(spark, folder), picks)
    return cover.toDF("pick_number", "axis_seq", "new_recipes", "covered_recipes")


def document_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the observed source fields and JSON types with their first-seen and last-seen timestamps.

    Documents are parsed without a fixed schema, so new fields and type changes can be detected before they break
    the declared schema.
    """
    documents = response_page("array<map<string, variant>>")["results"]
    fields = F.flatten(
        F.transform(
            F.array_compact(documents), lambda document: F.map_entries(document)
        )
    )
    field_types = F.transform(
        fields,
        lambda field: F.struct(
            field.key.alias("field_name"), json_type(field.value).alias("json_type")
        ),
    )
    responses = ensure_min_partitions(read_responses(Warehouse(spark, folder)))
    pages = responses.select(
        *ATTEMPT_KEY, "fetched_at", field_types.alias("fields")
    ).distinct()
    return (
        pages.select("fetched_at", F.inline_outer("fields"))
        .filter("field_name IS NOT NULL")
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def source_nutrient_units(spark: SparkSession, folder: str) -> DataFrame:
    """List the source nutrients and their units, with the target bronze column in ``stored_as``.

    Ingestion stores amounts without checking units. If a stored nutrient has more than one unit here, its column
    contains mixed units.
    """
    results_type = "array<struct<nutrition: struct<nutrients: array<struct<name: string, unit: string>>>>>"
    entries = F.flatten(
        F.array_compact(
            response_page(results_type)["results"]["nutrition"]["nutrients"]
        )
    )
    responses = ensure_min_partitions(read_responses(Warehouse(spark, folder)))
    column_mapping = [
        (nutrient.source_name.lower(), nutrient.column) for nutrient in NUTRIENTS
    ]
    return (
        responses.select(*ATTEMPT_KEY, entries.alias("entries"))
        .distinct()
        .select(F.inline_outer("entries"))
        .filter("name IS NOT NULL")
        .groupBy(F.lower("name").alias("nutrient_name"), "unit")
        .agg(F.count("*").alias("entry_count"))
        .join(
            literal_table(
                spark, column_mapping, "nutrient_name string, stored_as string"
            ),
            "nutrient_name",
            "left",
        )
    )


def upstream_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect upstream changes to the title or nutrients of stored recipes, which ingestion never picks up.

    Compares each recipe's most recently fetched record with its latest bronze row. The comparison is null-safe,
    so changes to or from null are included.
    """
    tables = Warehouse(spark, folder)
    tracked_columns = ("title", *NUTRIENT_COLUMNS)
    records = crawl.records(
        read_responses(tables), pruned_documents_schema("id", "title", "nutrition")
    )
    upstream = (
        records.filter("record.id IS NOT NULL")
        .withColumn("nutrients", nutrient_amounts(F.col("record")))
        .selectExpr(
            "record.id AS recipe_id",
            "fetched_at",
            *RECORD_KEY,
            "struct(record.title, nutrients.*) AS sent",
        )
    )
    bronze = tables["bronze_recipes"].select(
        *LOAD_KEY, F.struct(*tracked_columns).alias("stored")
    )
    differences = (
        F.when(F.expr(f"sent.{name} IS DISTINCT FROM stored.{name}"), name)
        for name in tracked_columns
    )
    return (
        last_per_key(upstream, ["recipe_id"], ["fetched_at", *RECORD_KEY])
        .join(last_per_key(bronze, ["recipe_id"], ["loaded_at"]), "recipe_id")
        .select(
            "recipe_id",
            F.concat_ws(", ", *differences).alias("changed_columns"),
            "fetched_at",
            "loaded_at",
        )
        .filter("changed_columns != ''")
    )


def approx_recipes_per_filter(
    spark: SparkSession, folder: str, *, sketch_folder: str | None = None
) -> DataFrame:
    """Estimate distinct recipe counts per cuisine filter and day, per filter, and overall.

    Appends one HyperLogLog sketch per filter and day to ``sketch_folder`` and computes all estimates from the
    stored sketches. Merging sketches is idempotent, so the folder can be reused across runs.
    """
    sketch_folder = sketch_folder or scratch_path(spark, "sketches")
    record_ids = crawl.extract_record_ids(read_responses(Warehouse(spark, folder)))
    daily_sketches = record_ids.groupBy(
        F.coalesce("cuisine", F.lit(NULL_SENTINEL)).alias("cuisine_filter"),
        utc_day("fetched_at").cast("string").alias("fetch_day"),
    ).agg(F.hll_sketch_agg("recipe_id", _SKETCH_BITS).alias("sketch"))
    daily_sketches.write.mode("append").parquet(sketch_folder)

    stored_sketches = spark.read.schema(daily_sketches.schema).parquet(sketch_folder)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_recipes")
    return (
        stored_sketches.rollup("cuisine_filter", "fetch_day").agg(estimate).fillna(ALL)
    )


def _collect_axes_per_recipe(spark: SparkSession, folder: str) -> DataFrame:
    record_ids = crawl.extract_record_ids(read_responses(Warehouse(spark, folder)))
    return baskets.to_baskets(record_ids, "recipe_id", "axis_seq")
