"""Ingredient recommendation and community detection based on co-occurrence in recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.models.evaluation import HOLDOUT_EVERY, is_held_out, save_metrics
from larder.operators import baskets
from larder.operators.graphs import modularity_communities
from larder.operators.skew import salted_join
from larder.operators.suggestions import ItemRecommender
from larder.plans.pairings import build_ingredient_graph, count_ingredient_uses
from larder.plans.star import ingredient_links
from larder.sources.scratch import materialize, scratch_path
from larder.sources.warehouse import Warehouse
from larder.vocabulary import STAPLES

_MIN_INGREDIENTS_TO_HIDE = 4


def suggest_ingredients(
    spark: SparkSession,
    folder: str,
    *,
    k: int = 10,
    min_support: int = 3,
    min_gain: float = 0.02,
    shrinkage: float = 50,
    model_folder: str | None = None,
) -> DataFrame:
    """Recommend ``k`` additional ingredients per recipe, best first, e.g. to recover one dropped during cleaning.

    Evaluation is leave-one-out: one ingredient is masked in each held-out recipe. The metrics report the hit rate
    on that ingredient alongside a most-popular baseline. ``min_support``, ``min_gain`` and ``shrinkage``
    regularize the association rules; see ``ItemRecommender.train``.
    """
    model_folder = model_folder or scratch_path(spark, "suggestion-model")
    links = ingredient_links(Warehouse(spark, folder), without=STAPLES)
    mask_index = F.expr(f"int(abs(recipe_id div {HOLDOUT_EVERY}) % size(items))")
    masked_item = F.when(
        is_held_out() & (F.size("items") >= _MIN_INGREDIENTS_TO_HIDE),
        F.get("items", mask_index),
    )
    recipes = baskets.to_baskets(links, "recipe_id", "ingredient_id").withColumn(
        "hidden", masked_item
    )
    masked_recipes = materialize(
        recipes.withColumn("items", F.array_except("items", F.array("hidden")))
    )
    model = ItemRecommender.train(
        masked_recipes, model_folder, min_support, min_gain, shrinkage
    )
    recommendations = materialize(model.suggest(masked_recipes, k))

    hits = recommendations.filter("item = hidden").agg(F.count("*")).scalar()
    metrics = model.with_most_popular(
        masked_recipes.filter("hidden IS NOT NULL"), k
    ).agg(
        F.count("*").alias("test_recipes"),
        F.try_divide(hits, F.count("*")).alias("hit_rate"),
        F.expr("avg(int(array_contains(most_popular.item, hidden)))").alias(
            "baseline_hit_rate"
        ),
    )
    save_metrics(metrics, model_folder)
    return recommendations.selectExpr(
        "recipe_id", "rank", "item AS ingredient_id", "hidden AS hidden_ingredient_id"
    )


def ingredient_communities(
    spark: SparkSession,
    folder: str,
    *,
    resolution: float = 1.2,
    min_share: float = 0.02,
    tolerance: float = 0.002,
) -> DataFrame:
    """Detect communities of ingredients that co-occur with each other far more than with the rest.

    Returns one row per used ingredient, excluding staples. An ingredient with no co-occurrences forms a singleton
    community. Each community takes the id and name of its most used member. ``inside_share`` is the fraction of an
    ingredient's pairings within its community, ``expected_share`` is the fraction expected by chance, and
    ``modularity`` is their difference over all pairings. See ``modularity_communities`` for the parameters.
    """
    warehouse = Warehouse(spark, folder)
    use_counts = materialize(count_ingredient_uses(warehouse, STAPLES, 1))
    graph = build_ingredient_graph(warehouse["recipe_ingredients"], use_counts)
    labels = modularity_communities(graph, resolution, min_share, tolerance)
    members = use_counts.join(
        labels.withColumnRenamed("node", "ingredient_id"), "ingredient_id", "left"
    )
    members = materialize(
        members.withColumn(
            "community", F.coalesce("community", "ingredient_id")
        ).fillna(0)
    )
    communities = members.groupBy("community").agg(
        F.min(F.struct(-F.col("use_count"), "ingredient_name", "ingredient_id")).alias(
            "leader"
        ),
        F.count("*").alias("community_size"),
        F.sum("strength").alias("volume"),
        F.sum("inside").alias("all_inside"),
    )
    modularity = "try_divide(sum(all_inside) - try_divide(sum(double(volume) * volume), sum(volume)), sum(volume))"
    total_volume, modularity = communities.selectExpr("sum(volume)", modularity).first()
    return salted_join(
        members, communities, ["community"], spread_by=["ingredient_id"]
    ).select(
        "ingredient_id",
        "ingredient_name",
        F.col("leader.ingredient_id").alias("community_id"),
        F.col("leader.ingredient_name").alias("community_name"),
        "community_size",
        "use_count",
        F.expr("inside / greatest(strength, 1)").alias("inside_share"),
        (F.col("volume") / (total_volume or 1)).alias("expected_share"),
        F.lit(modularity or 0.0).alias("modularity"),
    )
