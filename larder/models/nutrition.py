"""Models over the eight nutrients: calorie imputation, clustering and nearest-neighbour recipe search."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.models.evaluation import save_metrics, split_column
from larder.operators.neighbours import nearest_neighbours
from larder.operators.regression import RobustRegression
from larder.session import ensure_min_partitions
from larder.sources.literals import literal_table
from larder.sources.scratch import materialize, scratch_path
from larder.sources.warehouse import Warehouse
from larder.vocabulary import NUTRIENT_COLUMNS


def impute_calories(
    spark: SparkSession, folder: str, *, model_folder: str | None = None
) -> DataFrame:
    """Predict every recipe's calories from its other nutrients, for imputing missing values.

    The metrics report the median absolute test error alongside a baseline that always predicts the median.
    """
    model_folder = model_folder or scratch_path(spark, "calorie-model")
    target, *features = NUTRIENT_COLUMNS
    split = split_column(F.isnotnull(target), otherwise="missing")
    recipes = Warehouse(spark, folder)["silver_recipes"].select(
        "recipe_id", split, *NUTRIENT_COLUMNS
    )
    training = recipes.filter("split = 'train'")
    RobustRegression.train(training, target, features).save(spark, model_folder)

    estimates = recipes.withColumn(
        "estimate", RobustRegression.load(spark, model_folder).prediction()
    )
    predictions = estimates.selectExpr(
        "recipe_id", "split", target, "if(estimate < 0, 0, estimate) AS predicted_kcal"
    )
    training_median = training.agg(F.percentile_approx(target, 0.5)).scalar()
    test_predictions = predictions.filter("split = 'test'").withColumn(
        "median", training_median.cast("double")
    )
    metrics = test_predictions.selectExpr(
        "count(*) AS test_recipes",
        f"percentile_approx(abs({target} - predicted_kcal), 0.5) AS median_error",
        f"percentile_approx(abs({target} - median), 0.5) AS baseline_median_error",
    )
    save_metrics(metrics, model_folder)
    return predictions


def nutrition_clusters(
    spark: SparkSession,
    folder: str,
    *,
    clusters: int = 6,
    model_folder: str | None = None,
) -> DataFrame:
    """Run k-means on recipes with complete nutrition data, returning each one's cluster and centroid distance.

    Writes two tables to the model folder: ``scaling``, with the standardization parameters of each log-transformed
    nutrient, and ``centres``, with the centroids and cluster sizes.
    """
    model_folder = model_folder or scratch_path(spark, "cluster-model")
    points = ensure_min_partitions(_build_nutrition_vectors(spark, folder))
    axes = range(len(NUTRIENT_COLUMNS))
    mean_vector = F.array(*(F.avg(F.col("point")[axis]) for axis in axes))
    stddev_vector = F.array(*(F.stddev_pop(F.col("point")[axis]) for axis in axes))
    num_points, means, stddevs = points.agg(
        F.count("*"), mean_vector, stddev_vector
    ).first()

    standardized = (
        (
            (F.col("point")[axis] - means[axis]) / stddevs[axis]
            if stddevs[axis]
            else F.lit(0.0)
        )
        for axis in axes
    )
    points = points.withColumn("point", F.array(*standardized))
    if num_points:
        vectors = points.withColumn("features", array_to_vector("point"))
        kmeans = KMeans(
            k=clusters, seed=1, maxIter=40, tol=0.005, predictionCol="cluster_id"
        )
        assignments = kmeans.fit(vectors).transform(vectors)
    else:
        assignments = points.withColumn("cluster_id", F.lit(0))

    centroids = assignments.groupBy("cluster_id").agg(
        mean_vector.alias("centre"), F.count("*").alias("recipe_count")
    )
    scaling = zip(NUTRIENT_COLUMNS, means, stddevs, strict=True)
    scaling = literal_table(
        spark, scaling, "nutrient string, mean double, deviation double"
    ).coalesce(1)
    scaling.write.parquet(f"{model_folder}/scaling")
    saved_centroids = materialize(centroids, f"{model_folder}/centres")
    distance = F.sqrt(
        sum(F.expr(f"pow(point[{axis}] - centre[{axis}], 2)") for axis in axes)
    )
    return assignments.join(saved_centroids, "cluster_id").select(
        "recipe_id", "cluster_id", distance.alias("distance")
    )


def approx_nutrition_neighbours(
    spark: SparkSession, folder: str, *, k: int = 5, reach: float = 0.6
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per recipe with complete nutrition data, to offer as substitutes.

    The default ``reach`` gives about 99% recall, and a reach of 1 makes the search exact.
    """
    points = _build_nutrition_vectors(spark, folder).withColumn(
        "space", F.lit(0).cast("bigint")
    )
    matches = nearest_neighbours(
        points, points.withColumnRenamed("recipe_id", "site_id"), k + 1, reach
    )
    top_k = F.slice(
        F.filter(
            "neighbours", lambda neighbour: neighbour["site_id"] != F.col("recipe_id")
        ),
        1,
        k,
    )
    return matches.select(
        "recipe_id", F.posexplode(top_k).alias("index", "other")
    ).selectExpr(
        "recipe_id",
        "index + 1L AS rank",
        "other.site_id AS neighbour_id",
        "other.distance",
    )


def _build_nutrition_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build a ``point`` feature vector for each recipe whose eight nutrients are all present and non-negative.

    Values are log-transformed to bring the nutrients onto comparable scales.
    """
    recipes = Warehouse(spark, folder)["silver_recipes"]
    complete_recipes = recipes.filter(
        " AND ".join(f"{column} >= 0" for column in NUTRIENT_COLUMNS)
    )
    return complete_recipes.select(
        "recipe_id", F.array(*map(F.log1p, NUTRIENT_COLUMNS)).alias("point")
    )
