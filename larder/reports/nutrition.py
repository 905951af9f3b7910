"""Statistics and rankings of the eight nutrients."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import percentage, ratio
from larder.operators.keyed import top_k_per_group
from larder.operators.ordering import (
    cumulative_histogram,
    order_statistics,
    percentile_position,
    with_max_before,
)
from larder.plans import marts
from larder.plans.star import (
    join_links_to_dimension,
    unpivot_nutrients,
    explode_nutrients,
    recipe_regions,
    recipe_tags,
)
from larder.schemas import CUISINE, DIET
from larder.sources.scratch import materialize
from larder.sources.warehouse import Warehouse
from larder.vocabulary import ALL, NUTRIENT_COLUMNS, NUTRIENTS

KCAL_PER_GRAM = {"protein": 4, "fat": 9, "carbs": 4}

_VALUE_KEY = ["nutrient", "nutrient_value"]


def nutrient_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return nutrient values above Q3 + 3 * IQR. These outliers distort means and rankings."""
    values = unpivot_nutrients(Warehouse(spark, folder)["silver_recipes"], "recipe_id")
    histogram = cumulative_histogram(values, ["nutrient"], "nutrient_value")
    positions = {"q1": percentile_position(25), "q3": percentile_position(75)}
    quartiles = order_statistics(histogram, ["nutrient"], "nutrient_value", positions)
    upper_fences = quartiles.selectExpr(
        "nutrient", "CAST(q3 + 3 * (q3 - q1) AS decimal(16,1)) AS upper_fence"
    )
    # Safe to broadcast: there is only one row per nutrient.
    outliers = values.join(F.broadcast(upper_fences), "nutrient").filter(
        "nutrient_value > upper_fence"
    )
    return outliers.select("recipe_id", *_VALUE_KEY, "upper_fence")


def nutrient_percentiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles and 95th percentile of each nutrient per region, without interpolation."""
    warehouse = Warehouse(spark, folder)
    group_columns = ["region", "nutrient"]
    values = unpivot_nutrients(
        warehouse["silver_recipes"].join(recipe_regions(warehouse), "recipe_id"),
        "region",
    )
    positions = {
        f"p{percent}": percentile_position(percent) for percent in (25, 50, 75, 95)
    }
    histogram = cumulative_histogram(values, group_columns, "nutrient_value")
    percentiles = order_statistics(
        histogram, group_columns, "nutrient_value", positions
    )
    return percentiles.withColumnRenamed("total", "value_count")


def approx_nutrient_quantiles(
    spark: SparkSession, folder: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each nutrient per diet, for use as search bounds.

    Each estimate is an observed value, with a relative rank error of at most ``rank_error``.
    """
    warehouse = Warehouse(spark, folder)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    probabilities = F.lit(list(quantiles.values()))
    accuracy = round(1 / rank_error)
    diet_stats = (
        warehouse["silver_recipes"]
        .join(recipe_tags(warehouse, DIET), "recipe_id")
        .groupBy("diet_name")
        .agg(
            *(F.count(column).alias(f"count_{column}") for column in NUTRIENT_COLUMNS),
            *(
                F.percentile_approx(column, probabilities, accuracy).alias(column)
                for column in NUTRIENT_COLUMNS
            ),
        )
    )
    nutrients = explode_nutrients(
        value_count=lambda column: F.col(f"count_{column}"), estimates=F.col
    )
    estimates = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return (
        diet_stats.select("diet_name", nutrients)
        .filter("value_count > 0")
        .select("diet_name", "nutrient", "value_count", *estimates)
    )


def nutrient_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of recipes with a lower value, for each recipe and nutrient.

    Counts are exact, and ties get the same rank. Only distinct values are sorted.
    """
    values = unpivot_nutrients(Warehouse(spark, folder)["silver_recipes"], "recipe_id")
    histogram = cumulative_histogram(values, ["nutrient"], "nutrient_value")
    percentile_ranks = histogram.select(
        *_VALUE_KEY,
        F.col("below").alias("recipes_below"),
        percentage("below", "total").alias("pct_below"),
    )
    return values.join(materialize(percentile_ranks), _VALUE_KEY).select(
        "recipe_id", *percentile_ranks.columns
    )


def nutrient_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Spearman's rank correlation for each nutrient pair, using recipes that have all eight nutrients.

    Ranking makes the result robust to outliers. Ties get their mean rank, and the correlation is null if either
    nutrient is constant.
    """
    labels = [nutrient.label for nutrient in NUTRIENTS]
    complete_recipes = Warehouse(spark, folder)["silver_recipes"].dropna(
        subset=NUTRIENT_COLUMNS
    )
    values = unpivot_nutrients(complete_recipes, "recipe_id")
    # Equals 2 * (the value's mean rank - the overall mean rank), so the sums of products need no further centring.
    centred_rank = F.expr("double(2 * below + frequency - total)").alias("rank")
    ranks = materialize(
        cumulative_histogram(values, ["nutrient"], "nutrient_value").select(
            *_VALUE_KEY, centred_rank
        )
    )
    pivot_columns = (
        F.max(F.when(F.col("nutrient") == label, F.col("rank"))).alias(label)
        for label in labels
    )
    pivoted_ranks = (
        values.join(ranks, _VALUE_KEY).groupBy("recipe_id").agg(*pivot_columns)
    )
    pair_structs_sql = ", ".join(
        f"struct('{a}' AS nutrient_a, '{b}' AS nutrient_b, count(*) AS recipe_count, "
        f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b}))) AS correlation)"
        for a, b in combinations(labels, 2)
    )
    return pivoted_ranks.selectExpr(f"array({pair_structs_sql}) AS pairs").select(
        F.inline("pairs")
    )


def nutrient_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean nutrients by region and diet, with subtotals that do not double-count recipes.

    Recipes are pre-aggregated by their full sets of regions and diets, so only those few partial aggregates
    are exploded into the cube cells they contribute to.
    """
    warehouse = Warehouse(spark, folder)
    recipes = warehouse["silver_recipes"]
    for dimension, name in ((CUISINE, "region"), (DIET, "diet_name")):
        members = F.sort_array(F.collect_set(name)).alias(name)
        recipes = recipes.join(
            join_links_to_dimension(warehouse, dimension)
            .groupBy("recipe_id")
            .agg(members),
            "recipe_id",
            "left",
        )
    partial_totals = recipes.groupBy("region", "diet_name").agg(
        *marts.nutrient_totals()
    )
    for name in ("region", "diet_name"):
        partial_totals = partial_totals.withColumn(
            name, F.explode(F.concat(F.coalesce(name, F.array()), F.array(F.lit(None))))
        )
    sums = (F.sum(column).alias(column) for column in partial_totals.columns[2:])

    grain = F.concat_ws(
        "_",
        F.when(F.isnotnull("region"), "region"),
        F.when(F.isnotnull("diet_name"), "diet"),
    )
    nutrients = explode_nutrients(
        recipe_count=lambda _: F.col("recipe_count"),
        value_count=lambda column: F.col(f"count_{column}"),
        mean_value=marts.mean_from_totals,
    )
    return (
        partial_totals.groupBy("region", "diet_name")
        .agg(*sums)
        .select(
            F.when(grain != "", grain).otherwise("total").alias("grain"),
            "region",
            "diet_name",
            nutrients,
        )
        .fillna(ALL, ["region", "diet_name"])
    )


def top_protein_by_diet_and_region(
    spark: SparkSession, folder: str, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` recipes by protein per 100 kcal for each diet and region."""
    warehouse = Warehouse(spark, folder)
    protein_density = ratio(
        F.col("protein_g") * 100, F.col("calories_kcal"), "decimal(18,2)"
    )
    candidates = (
        warehouse["silver_recipes"]
        .filter("protein_g IS NOT NULL AND calories_kcal > 0")
        .select("recipe_id", protein_density.alias("protein_per_100_kcal"))
        .join(recipe_regions(warehouse), "recipe_id")
        .join(recipe_tags(warehouse, DIET), "recipe_id")
    )
    top_recipes = top_k_per_group(
        candidates,
        ["diet_name", "region"],
        [F.desc("protein_per_100_kcal"), "recipe_id"],
        k,
    )
    return top_recipes.join(warehouse["silver_recipes"], "recipe_id").select(
        "diet_name", "region", "rank", "recipe_id", "title", "protein_per_100_kcal"
    )


def protein_calorie_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each diet's Pareto frontier of recipes for high protein and low calories.

    In ascending calorie order, a recipe is on the frontier if it sets a new running maximum for protein. Recipes
    with identical values are either all included or all excluded.
    """
    warehouse = Warehouse(spark, folder)
    metric_columns = ["protein_g", "calories_kcal"]
    recipe_metrics = (
        warehouse["silver_recipes"].select("recipe_id", *metric_columns).dropna()
    )
    recipes = recipe_metrics.join(recipe_tags(warehouse, DIET), "recipe_id")
    max_protein = recipes.groupBy("diet_name", "calories_kcal").agg(
        F.max("protein_g").alias("protein_g")
    )
    frontier = with_max_before(max_protein, ["diet_name"], "calories_kcal", "protein_g")
    frontier = frontier.filter("max_before IS NULL OR protein_g > max_before")
    return recipes.join(materialize(frontier), ["diet_name", *metric_columns]).select(
        "diet_name", "recipe_id", *metric_columns
    )


def energy_split_by_cuisine(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean share of recipe energy from protein, fat and carbohydrates for each cuisine.

    Total energy is derived from the three macronutrients rather than the stated calories, so the shares sum to 1.
    """
    warehouse = Warehouse(spark, folder)
    kcal_by_nutrient = {
        nutrient: F.col(f"{nutrient}_g") * kcal
        for nutrient, kcal in KCAL_PER_GRAM.items()
    }
    total_kcal = sum(kcal_by_nutrient.values()).cast("double")
    shares = {
        f"{nutrient}_share": kcal.cast("double") / total_kcal
        for nutrient, kcal in kcal_by_nutrient.items()
    }
    return (
        warehouse["silver_recipes"]
        .filter(total_kcal > 0)
        .withColumns(shares)
        .join(recipe_tags(warehouse, CUISINE), "recipe_id")
        .groupBy("cuisine_name")
        .agg(
            F.count("*").alias("recipe_count"),
            *(F.avg(share).alias(share) for share in shares),
        )
    )
