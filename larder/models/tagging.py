"""Classifiers that predict a recipe's region and diet tags from its ingredients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.vectors import total
from larder.models.evaluation import area_under_curve, save_metrics, split_column
from larder.operators.baskets import to_baskets
from larder.operators.naive_bayes import NaiveBayes
from larder.plans.star import join_links_to_dimension
from larder.schemas import CUISINE
from larder.sources.scratch import materialize, scratch_path
from larder.sources.warehouse import Warehouse


def predict_recipe_region(
    spark: SparkSession, folder: str, *, model_folder: str | None = None
) -> DataFrame:
    """Predict the most likely region of every recipe, including those the marts exclude for having no cuisine.

    The metrics report test accuracy against a majority-class baseline.
    """
    tables = Warehouse(spark, folder)
    model_folder = model_folder or scratch_path(spark, "region-model")
    examples = _build_examples(
        tables,
        join_links_to_dimension(tables, CUISINE).filter("region IS NOT NULL"),
        "region",
    )
    train_examples = examples.filter("split = 'train'")
    # Regions come from the fixed cuisine dimension, so there are few enough to collect.
    regions = sorted(
        row[0]
        for row in train_examples.select(F.explode("labels")).distinct().collect()
    )
    model = NaiveBayes.train(train_examples, regions, model_folder)

    scores = F.col("probabilities")
    best_index = F.array_position(scores, F.array_max(scores)).cast("int") - 1
    confidence = F.coalesce(
        F.try_divide(F.array_max(scores), total(scores)), F.array_max(scores)
    )
    predictions = materialize(
        model.predict(examples).select(
            "recipe_id",
            "split",
            F.get(F.lit(model.labels).cast("array<string>"), best_index).alias(
                "predicted_region"
            ),
            confidence.alias("confidence"),
            "labels",
        )
    )

    _, majority_region = max(
        zip(model.example_counts, model.labels, strict=True), default=(0, "")
    )
    metrics = predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_recipes"),
        F.avg(F.array_contains("labels", F.col("predicted_region")).cast("int")).alias(
            "accuracy"
        ),
        F.avg(F.array_contains("labels", majority_region).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    save_metrics(metrics, model_folder)
    return predictions.drop("labels")


def predict_diet_tags(
    spark: SparkSession,
    folder: str,
    *,
    diets: Sequence[str] = ("vegetarian", "vegan", "gluten free"),
    model_folder: str | None = None,
) -> DataFrame:
    """Predict the probability of each diet for each recipe, to suggest missing tags and flag suspect ones.

    The metrics report each diet's area under the ROC curve on the test split.
    """
    tables = Warehouse(spark, folder)
    model_folder = model_folder or scratch_path(spark, "diet-model")
    examples = _build_examples(
        tables,
        tables["recipe_diets"].join(tables["dim_diets"], "diet_id", "left"),
        "diet_name",
    )
    model = NaiveBayes.train(examples.filter("split = 'train'"), diets, model_folder)

    diet_probabilities = F.explode(
        F.map_from_arrays(F.lit(model.labels), "probabilities")
    )
    scored = model.predict(examples).select(
        "*", diet_probabilities.alias("diet_name", "probability")
    )
    is_tagged = F.coalesce(
        F.array_contains("labels", F.col("diet_name")), F.lit(False)
    ).alias("tagged")
    predictions = materialize(
        scored.select("recipe_id", "diet_name", "split", is_tagged, "probability")
    )

    test_predictions = predictions.filter("split = 'test'")
    save_metrics(
        area_under_curve(test_predictions, "diet_name", "tagged", "probability"),
        model_folder,
    )
    return predictions


def _build_examples(tables: Warehouse, tags: DataFrame, label_col: str) -> DataFrame:
    """Build one example per recipe with its ingredient ``features``, ``labels`` (null if untagged) and ``split``."""
    features = to_baskets(
        tables["recipe_ingredients"], "recipe_id", "ingredient_id"
    ).toDF("recipe_id", "features")
    labels = to_baskets(tags, "recipe_id", label_col).toDF("recipe_id", "labels")
    split = split_column(F.isnotnull("labels"), otherwise="unlabelled")
    return materialize(features.join(labels, "recipe_id", "left").select("*", split))
