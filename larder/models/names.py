"""Detect noisy ingredient names with a model that generalizes beyond the phrases in the cleaning rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.names import clean_name
from larder.functions.text import fold
from larder.jobs.silver import load_stored_rules
from larder.models.evaluation import area_under_curve, is_held_out, save_metrics
from larder.plans import cleaning
from larder.sources.scratch import materialize, scratch_path
from larder.sources.warehouse import Warehouse

# Match a word or any other single non-space character. Words keep their leading hyphen, so that the "-fat" of
# "low-fat" and the "-peeled" of "half-peeled" are distinct tokens.
_TOKEN_PATTERN = r"(?U)-?\p{L}+|\S"


def detect_noisy_names(
    spark: SparkSession,
    folder: str,
    *,
    threshold: float = 0.7,
    model_folder: str | None = None,
) -> DataFrame:
    """Compute a ``noise_probability`` for every stored ingredient name, to find noise in the silver layer.

    The model learns from the raw bronze names how often the cleaning rules remove each feature: a word, symbol,
    first token or word shape. Rules match whole words here, so a substring match inside "asparagus" does not affect
    training. One bad feature makes a name noisy, so each name is scored by its highest-scoring feature, reported as
    ``telltale``. A ``flagged`` name whose ``rule_verdict`` is ``accepted`` indicates a missing rule. The metrics
    report ROC AUC on held-out raw names, using removal rates from the training split only.
    """
    warehouse = Warehouse(spark, folder)
    model_folder = model_folder or scratch_path(spark, "noise-model")
    cleaned_name = clean_name("name", load_stored_rules(warehouse), whole_words=True)
    rule_verdict = F.expr(
        "CASE WHEN kept IS NULL THEN 'rejected' WHEN kept = name THEN 'accepted' ELSE 'shortened' END"
    )
    held_out = is_held_out(F.xxhash64("name"))

    raw_name_counts = cleaning.count_item_values(
        warehouse["bronze_recipes"], "nameClean", "raw_name"
    )
    name_counts = raw_name_counts.groupBy(fold("raw_name").alias("name")).agg(
        F.sum("item_count").alias("uses")
    )
    examples = materialize(name_counts.withColumn("kept", cleaned_name))
    model = materialize(_fit_noise_model(examples, held_out), f"{model_folder}/signs")

    test_predictions = _score_names(examples.filter(held_out), model, "training_share")
    test_predictions = test_predictions.withColumns(
        {"label": F.lit("noisy"), "noisy": rule_verdict != "accepted"}
    )
    save_metrics(
        area_under_curve(test_predictions, "label", "noisy", "noise_probability"),
        model_folder,
    )

    ingredients = (
        warehouse["dim_ingredients"]
        .withColumn("name", fold("ingredient_name"))
        .withColumn("kept", cleaned_name)
    )
    return _score_names(ingredients, model, "share").select(
        "ingredient_id",
        "ingredient_name",
        "noise_probability",
        (F.col("noise_probability") >= threshold).alias("flagged"),
        "telltale",
        rule_verdict.alias("rule_verdict"),
    )


def _fit_noise_model(examples: DataFrame, held_out: Column) -> DataFrame:
    """Compute each feature's removal rate over all names (``share``) and training names (``training_share``)."""
    is_removed = F.isnull("kept") | ~F.array_contains("kept_signs", F.col("sign"))

    def compute_removal_rate(condition: Column) -> Column:
        # Shrink towards zero: removal from only a few distinct names is weak evidence, however frequent they are.
        support = F.count_if(condition & is_removed)
        removals = F.sum(F.when(condition & is_removed, F.col("uses")))
        return (
            removals / F.sum(F.when(condition, F.col("uses"))) * support / (support + 1)
        )

    features = examples.withColumn(
        "kept_signs", _extract_name_features("kept")
    ).withColumn("sign", F.explode(_extract_name_features("name")))
    return features.groupBy("sign").agg(
        compute_removal_rate(F.lit(True)).alias("share"),
        compute_removal_rate(~held_out).alias("training_share"),
    )


def _extract_name_features(name_col: str) -> Column:
    """The distinct signs of a name. The shape of basmati rice-500g is ``aa aa-0a``."""
    numbers_as_zero = F.regexp_replace(name_col, r"(?U)\d+", "0")
    tokens = F.regexp_extract_all(numbers_as_zero, F.lit(_TOKEN_PATTERN), 0)
    shape = F.regexp_replace(
        F.regexp_replace(numbers_as_zero, r"-?\p{L}", "a"), "aa+", "aa"
    )
    structural_features = F.array(
        F.concat(F.lit("shape: "), shape),
        F.concat_ws(" ", F.lit("start:"), F.get(tokens, 0)),
    )
    return F.array_union(structural_features, tokens)


def _score_names(names: DataFrame, model: DataFrame, rate_col: str) -> DataFrame:
    features = names.withColumn("sign", F.explode(_extract_name_features("name"))).join(
        model, "sign", "left"
    )
    top_feature = F.max(F.when(F.col(rate_col) > 0, F.struct(rate_col, "sign")))
    return features.groupBy(*names.columns).agg(
        F.coalesce(top_feature[rate_col], F.lit(0.0)).alias("noise_probability"),
        top_feature["sign"].alias("telltale"),
    )
