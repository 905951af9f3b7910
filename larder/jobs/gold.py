"""Silver to gold: fully refresh the four marts and publish them atomically."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from larder.jobs.run_log import logged_stage
from larder.operators.keyed import require_unique
from larder.plans import marts
from larder.plans.star import recipe_regions
from larder.schemas import TABLES
from larder.session import run_concurrently
from larder.sources.warehouse import Replace, Warehouse
from larder.vocabulary import STAPLES


def refresh_gold(
    spark: SparkSession,
    warehouse_folder: str,
    *,
    ingredients_per_region: int = marts.TOP_K,
    recipes_per_nutrient: int = marts.TOP_K,
    stop_list: Sequence[str] = STAPLES,
) -> Mapping[str, int]:
    """Create or replace the marts and ``recipe_region``, and return their row counts.

    Ingredients that exactly match a name in ``stop_list`` are excluded from the ranking.

    Nothing is published unless every mart was written and has a unique key, so a failed refresh leaves the
    previous marts intact. ``recipe_region`` is also registered as a temporary view.
    """
    warehouse = Warehouse(spark, warehouse_folder)

    def write_regional_marts() -> dict[str, int]:
        counts = warehouse.write(Replace("recipe_region", recipe_regions(warehouse)))
        regional = marts.build_regional_marts(
            warehouse, warehouse["recipe_region"], ingredients_per_region, stop_list
        )
        return counts | warehouse.write(
            *(Replace(name, mart) for name, mart in regional.items())
        )

    def write_recipe_mart() -> dict[str, int]:
        mart = marts.top_recipes_by_nutrient(warehouse, recipes_per_nutrient)
        return warehouse.write(Replace("top_recipes_by_nutrient", mart))

    with logged_stage(warehouse, "gold") as run:
        for counts in run_concurrently(
            spark, [write_regional_marts, write_recipe_mart]
        ):
            run.counts |= counts
        require_unique(
            {name: (warehouse[name], TABLES[name].key) for name in marts.MART_NAMES}
        )
        run.finish()
    warehouse.register_views("recipe_region")
    return run.counts
