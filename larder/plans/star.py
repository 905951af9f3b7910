"""Common joins over the silver star schema of core, link and dimension tables.

Dimension joins drop links whose id is missing from the dimension. They use no broadcast hints: dimensions can
grow, so Spark picks the join strategy from their actual size and splits skewed partitions if it has to shuffle.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.keyed import with_membership_flag
from larder.schemas import CUISINE, DIMENSIONS, INGREDIENT, Dimension
from larder.vocabulary import NUTRIENT_COLUMNS, NUTRIENTS


class Tables(Protocol):
    """Table lookup by name, such as a ``Warehouse`` or a plain dictionary of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def join_links_to_dimension(tables: Tables, dimension: Dimension) -> DataFrame:
    """Join a link table to its dimension table."""
    return tables[dimension.links].join(tables[dimension.table], dimension.id_column)


def orphan_links(tables: Tables, dimension: Dimension) -> DataFrame:
    """Return links that violate referential integrity, with ``recipe_missing`` and ``member_missing`` flags."""
    links = with_membership_flag(
        tables[dimension.links],
        tables[dimension.table].select(dimension.id_column),
        "has_member",
    )
    links = with_membership_flag(
        links, tables["silver_recipes"].select("recipe_id"), "has_recipe"
    )
    return links.filter("NOT (has_recipe AND has_member)").selectExpr(
        f"'{dimension.kind}' AS dimension",
        "recipe_id",
        f"{dimension.id_column} AS member_id",
        "NOT has_recipe AS recipe_missing",
        "NOT has_member AS member_missing",
    )


def ingredient_links(tables: Tables, without: Sequence[str] = ()) -> DataFrame:
    """Return (``recipe_id``, ``ingredient_id``) pairs for known ingredients not named in ``without``."""
    links = join_links_to_dimension(tables, INGREDIENT).filter(
        ~F.col("ingredient_name").isin(list(without))
    )
    return links.select("recipe_id", "ingredient_id")


def recipe_tags(
    tables: Tables, dimension: Dimension, column: str | None = None
) -> DataFrame:
    """Return distinct pairs of ``recipe_id`` and a non-null dimension ``column`` (the name column by default).

    Each recipe's set is bounded by the small dimension. ``collect_set`` deduplicates before the shuffle and leaves
    the pairs partitioned by recipe, so the join that usually follows needs no second shuffle.
    """
    column = column or dimension.name_column
    # A downstream join would infer this filter on its own branch only, preventing shuffle reuse by other consumers.
    links = join_links_to_dimension(tables, dimension).filter("recipe_id IS NOT NULL")
    return links.groupBy("recipe_id").agg(
        F.explode(F.collect_set(column)).alias(column)
    )


def recipe_regions(tables: Tables) -> DataFrame:
    """Return distinct (``recipe_id``, ``region``) pairs, so an Italian and Greek recipe has one Mediterranean row."""
    return recipe_tags(tables, CUISINE, "region")


def concat_distinct_names(name: Column | str) -> Column:
    """Aggregate distinct non-null names into a comma-separated string in code-point order, or null if none."""
    names = F.sort_array(F.collect_set(name))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def count_links(tables: Tables, dimension: Dimension, name: str) -> DataFrame:
    """Count link table rows per recipe as column ``name``. Recipes without links are omitted."""
    return tables[dimension.links].groupBy("recipe_id").agg(F.count("*").alias(name))


def recipes_with_lists(tables: Tables) -> DataFrame:
    """Denormalize the core recipe table with comma-separated ``cuisines``, ``diets`` and ``ingredients``."""
    recipes = tables["silver_recipes"].select(
        "recipe_id", "title", "instructions_text", *NUTRIENT_COLUMNS
    )
    for dimension in DIMENSIONS:
        names = concat_distinct_names(dimension.name_column).alias(f"{dimension.kind}s")
        names_by_recipe = (
            join_links_to_dimension(tables, dimension).groupBy("recipe_id").agg(names)
        )
        recipes = recipes.join(names_by_recipe, "recipe_id", "left")
    return recipes


def unpivot_nutrients(recipes: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per non-null ``nutrient_value``, with its ``nutrient`` label and ``id_columns``."""
    value_columns = [
        F.col(nutrient.column).alias(nutrient.label) for nutrient in NUTRIENTS
    ]
    unpivoted = recipes.unpivot(
        list(id_columns), value_columns, "nutrient", "nutrient_value"
    )
    return unpivoted.filter("nutrient_value IS NOT NULL")


def explode_nutrients(**field_builders: Callable[[str], Column]) -> Column:
    """Generate one row per ``nutrient`` label, building each field from the nutrient's column name."""
    structs = [
        F.struct(
            F.lit(label).alias("nutrient"),
            *(
                build_field(column).alias(name)
                for name, build_field in field_builders.items()
            ),
        )
        for column, label, _ in NUTRIENTS
    ]
    return F.inline(F.array(*structs))
