"""Jobs that rebuild part of silver from the full bronze history or from silver itself.

None of them advances the watermark. Jobs that clean names use the warehouse's stored rules unless overridden.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import recipes
from larder.functions.binding import explode_non_null
from larder.functions.names import clean_name
from larder.jobs import silver
from larder.jobs.marks import read_watermark
from larder.jobs.run_log import logged_stage
from larder.operators.dimensions import with_member_ids
from larder.operators.keyed import union_all
from larder.operators.versions import build_replacement_load
from larder.plans import cleaning
from larder.plans.star import orphan_links
from larder.schemas import DIET, DIMENSIONS, INGREDIENT, LOAD_KEY, Dimension
from larder.settings import DEFAULT_CLEANING_SETTINGS, CleaningSettings
from larder.sources.scratch import materialize, staged
from larder.sources.warehouse import Append, Replace, Warehouse
from larder.vocabulary import NUTRIENT_COLUMNS


def split_bronze(warehouse: Warehouse) -> None:
    """Split deduplicated bronze rows into ``valid_loads`` and ``rejected_loads``, recording rejection reasons."""
    bronze = warehouse["bronze_recipes"]
    with logged_stage(warehouse, "split_bronze") as run:
        row_counts = warehouse.write(
            Replace(
                "valid_loads",
                cleaning.distinct_loads(bronze.filter(recipes.is_valid())),
            ),
            Replace("rejected_loads", cleaning.rejected_loads(bronze)),
        )
        run.counts = {
            "rows_read": sum(row_counts.values()),
            "rows_skipped": row_counts["rejected_loads"],
        }
        run.finish()


def reload_core(warehouse: Warehouse) -> None:
    """Upsert the core row of every recipe in bronze from its latest valid version."""
    latest = _read_latest_valid(
        warehouse, "title", "instructions_raw", *NUTRIENT_COLUMNS
    )
    warehouse.publish(silver.build_core_change(latest.select(cleaning.core_columns())))


def reload_tags(warehouse: Warehouse) -> None:
    """Rebuild the cuisine and diet links of every recipe in bronze from its latest valid version."""
    latest = _read_latest_valid(warehouse, "cuisines", "diets")
    tags = latest.withColumns(
        {"cuisines": recipes.cuisine_tags(), "diets": recipes.diet_tags()}
    )
    with staged(tags) as rows:
        silver.write_and_validate(
            warehouse,
            *silver.build_tag_changes(warehouse, rows, rows.select("recipe_id"))
        )
    warehouse.publish()


def reload_ingredients(
    warehouse: Warehouse, settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS
) -> None:
    """Rebuild the ingredient links of every recipe in bronze from its latest valid version."""
    latest = _read_latest_valid(warehouse, "extended_ingredients")
    ingredients = recipes.clean_ingredients(
        silver.with_stored_rules(warehouse, settings)
    )
    with staged(latest.select("recipe_id", ingredients.alias("ingredients"))) as rows:
        silver.write_and_validate(
            warehouse,
            *silver.build_ingredient_changes(warehouse, rows, rows.select("recipe_id"))
        )
    warehouse.publish()


def get_ids_to_reload(bronze: DataFrame) -> DataFrame:
    """Return the IDs of recipes with a valid bronze row, which the reload jobs replace."""
    return bronze.filter(recipes.is_valid()).select("recipe_id").distinct()


def grow_dimensions(
    warehouse: Warehouse, settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS
) -> DataFrame:
    """Backfill the diet and ingredient dimensions from all valid bronze rows, including older versions.

    Returns the distinct incoming names, with columns ``dimension`` and ``member_name``.
    """
    settings = silver.with_stored_rules(warehouse, settings)
    valid = warehouse["bronze_recipes"].filter(recipes.is_valid())
    diets = valid.select(F.lit(DIET.kind), F.explode(recipes.diet_tags()))
    ingredients = cleaning.extract_ingredient_names(valid, settings).select(
        F.lit(INGREDIENT.kind), "ingredient_name"
    )
    incoming = materialize(
        diets.union(ingredients).toDF("dimension", "member_name").distinct()
    )
    changes = []
    for dimension in (DIET, INGREDIENT):
        names = incoming.filter(F.col("dimension") == dimension.kind).toDF(
            "dimension", dimension.name_column
        )
        changes.append(silver.build_dimension_change(warehouse, dimension, names))
    silver.write_and_validate(warehouse, *changes)
    warehouse.publish()
    return incoming


def reclean_ingredients(
    warehouse: Warehouse, settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS
) -> DataFrame:
    """Reapply the cleaning rules to stored ingredient names, merge resulting duplicates, and remap the links.

    A cleaned name that already exists keeps its ID. When a recipe's links merge, amount and unit come from the link
    with the lowest old ID. Returns the new links, with the number of source links for each in ``merged_links``.
    """
    stored = warehouse[INGREDIENT.table]
    new_name = clean_name(
        "ingredient_name",
        silver.with_stored_rules(warehouse, settings).rules,
        settings.whole_words,
    )
    cleaned = stored.select(
        F.col("ingredient_id").alias("old_id"), explode_non_null(new_name).alias("name")
    )
    id_mapping = materialize(
        with_member_ids(
            cleaned.withColumn("ingredient_name", F.col("name")), stored, INGREDIENT
        )
    )
    links = materialize(
        warehouse[INGREDIENT.links]
        .withColumnRenamed("ingredient_id", "old_id")
        .join(id_mapping, "old_id")
        .groupBy("recipe_id", "ingredient_id")
        .agg(
            F.min_by("amount", "old_id").alias("amount"),
            F.min_by("unit", "old_id").alias("unit"),
            F.count("*").alias("merged_links"),
        )
    )
    members = id_mapping.select(
        "ingredient_id", F.col("name").alias("ingredient_name")
    ).distinct()
    silver.write_and_validate(
        warehouse, Replace(INGREDIENT.table, members), Replace(INGREDIENT.links, links)
    )
    warehouse.publish()
    return links


def recover_late_rows(
    warehouse: Warehouse, settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS
) -> None:
    """Merge late-arriving bronze rows that incremental loads miss because they are behind the watermark.

    Late rows are identified without scanning the JSON columns, and only those rows are then read in full.
    """
    bronze = warehouse["bronze_recipes"]
    late_keys = materialize(
        cleaning.find_late_loads(
            bronze, warehouse["silver_recipes"], read_watermark(warehouse)
        )
    )
    late_rows = cleaning.distinct_loads(
        bronze.join(late_keys, list(LOAD_KEY), "left_semi")
    )
    silver.seed_cuisines(warehouse, settings)
    with staged(
        late_rows.select(
            cleaning.silver_columns(silver.with_stored_rules(warehouse, settings))
        )
    ) as cleaned:
        silver.merge_recipes(warehouse, cleaned)
    warehouse.publish()


def prune_orphan_links(warehouse: Warehouse) -> None:
    """Delete links whose recipe or dimension row is missing, and record them in ``rejected_links``.

    This emulates a foreign key with ``ON DELETE CASCADE``. Only the affected recipes' links are rewritten.
    """
    orphans = materialize(
        union_all(orphan_links(warehouse, dimension) for dimension in DIMENSIONS)
    )

    def build_prune_change(dimension: Dimension) -> Append:
        orphan_keys = orphans.filter(F.col("dimension") == dimension.kind)
        orphan_keys = orphan_keys.select(
            "recipe_id", F.col("member_id").alias(dimension.id_column)
        )
        affected_ids = orphan_keys.select("recipe_id").distinct()
        links = warehouse[dimension.links].join(affected_ids, "recipe_id", "left_semi")
        return Append(
            dimension.links,
            build_replacement_load(
                links.join(orphan_keys, orphan_keys.columns, "left_anti"), affected_ids
            ),
        )

    warehouse.publish(
        *map(build_prune_change, DIMENSIONS),
        warehouse.append_absent("rejected_links", orphans)
    )


def _read_latest_valid(warehouse: Warehouse, *columns: str) -> DataFrame:
    return cleaning.get_latest_valid_rows(
        warehouse["bronze_recipes"], *columns, partitions=warehouse.bronze_partitions()
    )
