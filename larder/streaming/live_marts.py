"""Regional marts maintained incrementally, directly from bronze.

Each mart stores the contribution of every recipe's current version, along with running totals. A new version adds
its own contribution and retracts that of the version it replaces. Versions, totals and mart are published
atomically, and only strictly newer versions are applied, so replays never double count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import recipes
from larder.jobs.silver import with_stored_rules
from larder.operators.keyed import last_per_key
from larder.plans import marts
from larder.schemas import LOAD_KEY, TABLES
from larder.settings import DEFAULT_CLEANING_SETTINGS, CleaningSettings
from larder.sources.scratch import staged
from larder.sources.warehouse import Append, Replace, Warehouse
from larder.streaming.feed import FileStreamSource, cached
from larder.vocabulary import NUTRIENT_COLUMNS, STAPLES


@dataclass(frozen=True)
class _LiveMart:
    """A mart derived from per-region totals, which are in turn aggregated from recipe versions.

    ``contribution`` derives the mart-specific columns of the versions table from a bronze row. ``to_totals`` maps
    versions, each with one ``region`` and a ``sign`` of 1 or -1, to rows of the totals table.
    """

    table: str
    totals_table: str
    versions_table: str
    contribution: Sequence[Column]
    to_totals: Callable[[DataFrame], DataFrame]
    from_totals: Callable[[DataFrame], DataFrame]

    def keep_current(self, bronze: FileStreamSource, target: Warehouse) -> None:
        """Run the stream, reading only the bronze columns needed for validation and the contribution."""
        valid_df = bronze.bronze_rows(target.spark).filter(recipes.is_valid())
        versions = valid_df.select(
            *LOAD_KEY, recipes.cuisine_tags().alias("cuisines"), *self.contribution
        )
        bronze.run(self.table, versions, target, self._update)

    def _update(self, warehouse: Warehouse, versions: DataFrame) -> None:
        warehouse.create_missing(self.versions_table, self.totals_table)
        with cached(versions), staged(
            self._replacements(warehouse, versions)
        ) as changes:
            warehouse.write(
                Append(self.versions_table, changes.select("new.*")),
                Replace(
                    self.totals_table,
                    self._new_totals(warehouse[self.totals_table], changes),
                ),
            )
        warehouse.publish(
            Replace(self.table, self.from_totals(warehouse[self.totals_table]))
        )

    def _replacements(self, warehouse: Warehouse, versions: DataFrame) -> DataFrame:
        """Pair each recipe's ``new`` version from a micro-batch with the ``old`` version it replaces, if any."""
        existing_df = warehouse.look_up(
            self.versions_table, versions.select("recipe_id")
        )
        # Loads never add to the cuisine dimension, so it fits in a single map value.
        region_map = warehouse["dim_cuisines"].selectExpr(
            "map_from_entries(collect_list(struct(cuisine_name, region)))"
        )
        regions = F.expr(
            "array_distinct(array_compact(transform(cuisines, tag -> region_of[tag])))"
        )
        return (
            last_per_key(versions, ["recipe_id"], ["loaded_at"])
            .join(
                existing_df.selectExpr("recipe_id", "struct(*) AS old"),
                "recipe_id",
                "left",
            )
            .filter("old IS NULL OR loaded_at > old.loaded_at")
            .withColumn("region_of", region_map.scalar())
            .withColumn("regions", regions)
            .select(F.struct(*existing_df.columns).alias("new"), "old")
        )

    def _new_totals(self, totals: DataFrame, changes: DataFrame) -> DataFrame:
        signed = changes.selectExpr("stack(2, 1, new, -1, old) AS (sign, version)")
        deltas = self.to_totals(
            signed.selectExpr("sign", "version.*", "explode(version.regions) AS region")
        )
        key_columns = TABLES[self.totals_table].key
        sums = (
            F.sum(column).alias(column)
            for column in totals.columns
            if column not in key_columns
        )
        return (
            totals.unionByName(deltas)
            .groupBy(*key_columns)
            .agg(*sums)
            .filter("recipe_count > 0")
        )


def stream_region_nutrients(
    spark: SparkSession, bronze: FileStreamSource, warehouse_folder: str
) -> None:
    """Maintain ``live_region_nutrients``: each region's recipe count and mean nutrients."""
    mart = _LiveMart(
        table="live_region_nutrients",
        totals_table="live_nutrient_totals",
        versions_table="live_nutrient_versions",
        contribution=recipes.clean_nutrients(),
        to_totals=_signed_amounts,
        from_totals=marts.region_means,
    )
    mart.keep_current(bronze, Warehouse(spark, warehouse_folder))


def stream_top_ingredients(
    spark: SparkSession,
    bronze: FileStreamSource,
    warehouse_folder: str,
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
) -> None:
    """Maintain ``live_top_ingredients``: each region's five most used ingredients."""
    target = Warehouse(spark, warehouse_folder)
    mart = _LiveMart(
        table="live_top_ingredients",
        totals_table="live_ingredient_totals",
        versions_table="live_ingredient_versions",
        contribution=[
            recipes.clean_ingredient_names(with_stored_rules(target, settings)).alias(
                "ingredients"
            )
        ],
        to_totals=_signed_ingredient_counts,
        from_totals=_top_ingredients,
    )
    mart.keep_current(bronze, target)


def _signed_amounts(signed: DataFrame) -> DataFrame:
    return signed.selectExpr(
        "region",
        "sign AS recipe_count",
        *(f"sign * {column} AS sum_{column}" for column in NUTRIENT_COLUMNS),
        *(
            f"if({column} IS NULL, 0, sign) AS count_{column}"
            for column in NUTRIENT_COLUMNS
        ),
    )


def _signed_ingredient_counts(signed: DataFrame) -> DataFrame:
    """Explode each version into one row per ingredient, plus a null-name row that counts the region's recipes."""
    return signed.selectExpr(
        "region",
        "explode(ingredients || array(NULL)) AS ingredient_name",
        "sign AS recipe_count",
    )


def _top_ingredients(totals: DataFrame) -> DataFrame:
    region_totals = totals.filter("ingredient_name IS NULL").selectExpr(
        "region", "recipe_count AS total_recipes"
    )
    ingredient_counts = totals.filter(
        F.isnotnull("ingredient_name") & ~F.col("ingredient_name").isin(*STAPLES)
    )
    return marts.rank_ingredients(ingredient_counts, region_totals)
