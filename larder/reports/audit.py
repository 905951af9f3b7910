"""Warehouse audit reports: key integrity, lineage, version history and incremental load previews.

``default_watermark`` is used when no silver watermark is stored. If neither is set, all bronze rows are pending.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import recipes
from larder.functions.text import strip
from larder.jobs.marks import read_watermark
from larder.operators.keyed import exclude_existing_keys, union_all
from larder.operators.ordering import collapse_runs
from larder.operators.skew import salted_join
from larder.plans import cleaning
from larder.schemas import DIMENSIONS, LOAD_KEY, Dimension
from larder.session import ensure_min_partitions
from larder.sources.warehouse import Warehouse


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of unique key, not-null and foreign key constraints.

    Returns one row per table and check, with 0 for passing checks. Each duplicate key counts once regardless of
    how many rows share it; the other checks count rows.
    """
    tables = Warehouse(spark, folder)

    def check_keys(table_name: str, key: Sequence[str], *required: str) -> DataFrame:
        has_null = F.expr(
            " OR ".join(f"{column} IS NULL" for column in (*key, *required))
        )
        counts = (
            tables[table_name]
            .groupBy(*key)
            .agg(F.count("*").alias("rows"), F.count_if(has_null).alias("incomplete"))
        )
        return _build_audit_rows(
            table_name,
            counts,
            duplicate_key="count_if(rows > 1)",
            null_required="sum(incomplete)",
        )

    def check_foreign_keys(table_name: str, **parents: tuple[str, str]) -> DataFrame:
        """Count orphan rows, pre-aggregating all foreign keys in one scan before joining to the parent tables."""
        stack_args = ", ".join(
            f"'{check}', {column}" for check, (_, column) in parents.items()
        )
        child_keys = tables[table_name].selectExpr(
            f"stack({len(parents)}, {stack_args}) AS (check_name, id)"
        )
        parent_keys = union_all(
            tables[parent].selectExpr(f"'{check}' AS check_name", f"{column} AS id")
            for check, (parent, column) in parents.items()
        )
        orphans = (
            child_keys.groupBy("check_name", "id")
            .count()
            .join(parent_keys, parent_keys.columns, "left_anti")
        )
        return _build_audit_rows(
            table_name,
            orphans,
            **{
                check: f"sum(if(check_name = '{check}', count, 0))" for check in parents
            },
        )

    checks = [
        check_keys("bronze_recipes", ["recipe_id"], "batch_id"),
        check_foreign_keys(
            "bronze_recipes", orphan_batch=("crawl_batches", "batch_id")
        ),
        check_keys("silver_recipes", ["recipe_id"], "title"),
    ]
    for _, dim_table, link_table, id_column, name_column in DIMENSIONS:
        checks += [
            check_keys(dim_table, [name_column], id_column),
            check_keys(link_table, ["recipe_id", id_column]),
            check_foreign_keys(
                link_table,
                orphan_recipe=("silver_recipes", "recipe_id"),
                orphan_dimension=(dim_table, id_column),
            ),
        ]
    return union_all(checks)


def unused_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return unreferenced cuisines, diets and ingredients, which accumulate because dimensions are append-only."""
    tables = Warehouse(spark, folder)

    def find_unused(dimension: Dimension) -> DataFrame:
        members = exclude_existing_keys(
            tables[dimension.table], tables[dimension.links], [dimension.id_column]
        )
        return members.select(
            F.lit(dimension.kind), dimension.id_column, dimension.name_column
        )

    return union_all(
        find_unused(dimension).toDF("dimension", "member_id", "member_name")
        for dimension in DIMENSIONS
    )


def late_bronze_rows(
    spark: SparkSession, folder: str, *, default_watermark: datetime | None = None
) -> DataFrame:
    """Return recipes that are missing or stale in silver because of late-arriving bronze rows.

    Incremental loads only read rows after the watermark, so rows that arrive with an earlier timestamp are never
    processed. Use ``recover_late_rows`` to merge them.
    """
    tables = Warehouse(spark, folder)
    return cleaning.find_late_loads(
        tables["bronze_recipes"],
        tables["silver_recipes"],
        read_watermark(tables, default_watermark),
    )


def waiting_bronze_rows(
    spark: SparkSession, folder: str, *, default_watermark: datetime | None = None
) -> DataFrame:
    """Return each pending row's outcome (``fate``) in the next load: inserted, updated, superseded or rejected."""
    tables = Warehouse(spark, folder)
    pending = tables.bronze_after(read_watermark(tables, default_watermark))
    existing = tables["silver_recipes"].selectExpr("recipe_id", "'updated' AS merged")
    upserts = (
        cleaning.get_latest_valid_rows(pending, "batch_id")
        .join(existing, "recipe_id", "left")
        .fillna("inserted")
    )
    join_keys = [*LOAD_KEY, "batch_id"]
    drop_reason = (
        F.when(recipes.is_valid(), "superseded").otherwise("rejected").alias("dropped")
    )
    loads = (
        pending.select(*join_keys, drop_reason)
        .distinct()
        .join(upserts, join_keys, "left")
    )
    return loads.select(*join_keys, F.coalesce("merged", "dropped").alias("fate"))


def load_backlog(
    spark: SparkSession, folder: str, *, default_watermark: datetime | None = None
) -> DataFrame:
    """Summarize the bronze-to-silver backlog in one row: current watermark, next watermark and pending counts."""
    tables = Warehouse(spark, folder)
    watermark = read_watermark(tables, default_watermark)
    pending = tables.bronze_after(watermark)
    loads = pending.select(*LOAD_KEY, recipes.is_valid().alias("valid")).distinct()
    watermark_col = F.lit(watermark).cast("timestamp")
    return loads.agg(
        watermark_col.alias("mark"),
        F.coalesce(F.max("loaded_at"), watermark_col).alias("next_mark"),
        F.count("*").alias("waiting_rows"),
        F.count_if(~F.col("valid")).alias("invalid_rows"),
        F.count_distinct(F.when(F.col("valid"), F.col("recipe_id"))).alias(
            "recipes_to_merge"
        ),
    )


def plan_load_batches(
    spark: SparkSession,
    folder: str,
    *,
    batch_size: int = 500,
    default_watermark: datetime | None = None,
) -> DataFrame:
    """Split pending bronze rows into ordered batches and return the first and last cursor of each.

    A cursor combines the load timestamp and recipe id, so resuming from it does not skip rows with tied timestamps.
    """
    tables = Warehouse(spark, folder)
    cursor_columns = ["loaded_at", "recipe_id"]
    pending = tables.bronze_after(read_watermark(tables, default_watermark))
    first_cursor = F.min(F.struct(*cursor_columns))
    last_cursor = F.max(F.struct(*cursor_columns))
    return (
        cleaning.assign_load_batches(pending, batch_size)
        .groupBy("batch_number")
        .agg(
            F.count("*").alias("row_count"),
            *(
                first_cursor[column].alias(f"first_{column}")
                for column in cursor_columns
            ),
            *(last_cursor[column].alias(f"last_{column}") for column in cursor_columns),
        )
    )


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the row count reported by each crawl run with the rows stored in bronze.

    Runs present on only one side are included. Duplicate rows count once, and ``late_rows`` counts rows loaded
    after their run finished.
    """
    tables = Warehouse(spark, folder)
    batches = tables["crawl_batches"]
    loads = tables["bronze_recipes"].select(*LOAD_KEY, "batch_id").distinct()
    bronze_counts = (
        salted_join(loads, batches, ["batch_id"], spread_by=LOAD_KEY, how="left")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.expr("count_if(loaded_at > finished_at)").alias("late_rows"),
        )
    )
    match_status = (
        F.when(F.isnull("status"), "no_ledger")
        .when(F.isnull("rows_written"), "no_claim")
        .when(F.col("rows_written") == F.col("stored_rows"), "match")
        .otherwise("mismatch")
    )
    return (
        batches.join(bronze_counts, "batch_id", "full")
        .fillna(0, ["stored_rows", "late_rows"])
        .select(
            "batch_id",
            "status",
            "rows_written",
            "stored_rows",
            "late_rows",
            match_status.alias("verdict"),
        )
    )


def recipe_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace the current version of each bronze recipe to its load, search filter and crawl run.

    The current version is the latest valid load. Recipes with no valid load are included with null origin
    columns.
    """
    tables = Warehouse(spark, folder)
    origin = F.struct("batch_id", "cuisine_filter", "extracted_at", "loaded_at")
    valid_origin = F.when(recipes.is_valid(), origin).alias("origin")
    loads = tables["bronze_recipes"].select(*LOAD_KEY, valid_origin).distinct()
    lineage = loads.groupBy("recipe_id").agg(
        F.count("*").alias("load_count"),
        F.count_if(F.isnull("origin")).alias("rejected_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max_by("origin", "origin.loaded_at").alias("origin"),
    )
    batches = tables["crawl_batches"].selectExpr("batch_id", "status AS batch_status")
    silver_ids = tables["silver_recipes"].selectExpr("recipe_id", "true AS in_silver")
    return (
        lineage.join(silver_ids, "recipe_id", "left")
        .join(batches, F.col("origin.batch_id") == F.col("batch_id"), "left")
        .select(*lineage.columns[:-1], "origin.*", "batch_status", "in_silver")
        .fillna({"in_silver": False})
    )


def recipe_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each recipe's title and nutrients, with a validity period per version.

    Reads bronze because silver keeps only the latest version. Values are compared after silver's cleaning,
    invalid loads are ignored, and reverting to earlier values starts a new version.
    """
    values = F.struct(strip("title").alias("title"), *recipes.clean_nutrients()).alias(
        "values"
    )
    valid_rows = Warehouse(spark, folder)["bronze_recipes"].filter(recipes.is_valid())
    versions = collapse_runs(
        valid_rows.select(*LOAD_KEY, values).distinct(),
        "recipe_id",
        "loaded_at",
        "values",
    )
    return versions.selectExpr(
        "recipe_id",
        "int(run_number) AS version_number",
        "values.*",
        "starts_at AS valid_from",
        "ends_at AS valid_to",
        "row_count AS load_count",
    )


def bronze_batch_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid rows, incomplete nutrition, malformed JSON and unrecognized ingredients per crawl run."""
    bronze = ensure_min_partitions(Warehouse(spark, folder)["bronze_recipes"])
    items = F.col("items")
    metrics = {
        "invalid_rows": ~recipes.is_valid(),
        "incomplete_nutrition": recipes.has_missing_nutrient(),
        "damaged_json": items.isNull() | recipes.parse_instruction_groups().isNull(),
        "item_count": F.array_size(items),
        "unrecognized_items": F.array_size(
            F.filter(items, lambda item: ~recipes.is_recognized(item))
        ),
    }
    load_metrics = (
        F.coalesce(value.cast("int"), F.lit(0)).alias(name)
        for name, value in metrics.items()
    )
    parsed = bronze.withColumn("items", recipes.ingredient_items("id"))
    loads = parsed.select(*LOAD_KEY, "batch_id", *load_metrics).distinct()
    totals = (F.sum(name).alias(name) for name in metrics)
    return loads.groupBy("batch_id").agg(F.count("*").alias("row_count"), *totals)


def _build_audit_rows(table: str, rows: DataFrame, **checks: str) -> DataFrame:
    """Evaluate each named aggregate over ``rows`` and return one audit row per check."""
    totals = rows.selectExpr(
        *(f"coalesce({aggregate}, 0) AS {check}" for check, aggregate in checks.items())
    )
    return totals.withColumn("table_name", F.lit(table)).unpivot(
        "table_name", list(checks), "check_name", "violations"
    )
