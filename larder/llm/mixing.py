"""Mix sources to target weights by upsampling and downsampling their documents. Runs entirely in the JVM."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.runtime import spare_name
from larder.llm.words import WORD_PATTERN
from larder.operators.ordering import with_row_numbers
from larder.sources.scratch import materialize, staging

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def compute_repetition_rates(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    *,
    budget: float = 1.5,
    max_rate: float = 2.0,
    num_seeds: int = 16,
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` size, repetition ``rate`` and ``seed`` for each ``source``.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence assigned round-robin to the sources
    in code point order. Null is treated as a source and sorts last. A total of ``budget`` times the summed ``size`` is
    allocated by weight. Each source is capped at ``max_rate`` times its own size, and the excess is redistributed to
    the others. A source of size 0 gets a rate of 0.

    A few long documents can skew a small source far from its target, so ``num_seeds`` hash seeds are tried and each
    source uses the one whose sampled size is closest. With ``num_seeds=1``, documents are sampled independently.
    """
    with staging(docs.sparkSession) as stage:
        doc_sizes = stage(
            docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).alias("size"))
        )
        sources = stage(
            _with_weights(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                weights,
            )
        )
        max_size = F.col("source_size") * float(max_rate)
        target = F.least(
            max_size,
            F.col("weight") * _solve_share_per_weight(sources, max_size, budget),
        )
        rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
        rates = sources.withColumns({"target": target, "rate": rate})
        sampled_sizes = [
            F.sum(F.col("size") * _sample_copy_count(F.col("plan.rate"), F.lit(seed)))
            for seed in range(num_seeds)
        ]
        trials = (
            attach_rates(doc_sizes, rates, "plan")
            .groupBy("plan")
            .agg(F.array(*sampled_sizes).alias("taken"))
        )
        abs_errors = F.transform(
            "taken", lambda total: F.abs(total - F.col("plan.target"))
        )
        best_seed = F.array_position(abs_errors, F.array_min(abs_errors)) - 1
        return materialize(trials.select("plan.*", best_seed.cast("int").alias("seed")))


def mix_sources(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of ``doc_id``, ``source`` and the source's seed, so it is deterministic across reruns and task
    retries. Rows with the same values, including null ids, get the same number of copies. All columns pass through
    unchanged, regardless of the text.
    """
    plan_col = spare_name("plan")
    copy_col = spare_name("copy")
    num_copies = _sample_copy_count(
        F.col(plan_col)["rate"], F.col(plan_col)["seed"]
    ).cast("int")
    resampled = attach_rates(docs, rates, plan_col).withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), num_copies))
    )
    return resampled.drop(plan_col, copy_col)


def attach_rates(docs: DataFrame, rates: DataFrame, output_col: str) -> DataFrame:
    """Join each document to its source's row in ``rates``, added as the struct column ``output_col``.

    ``rates`` is materialized, so Spark broadcasts it only if its files are small. Otherwise adaptive query
    execution splits the skewed join partitions.
    """
    rate_structs = rates.select(F.struct(*rates.columns).alias(output_col))
    return docs.join(
        rate_structs, F.col("source").eqNullSafe(F.col(output_col)["source"])
    )


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64(seed, "source", "doc_id"), 11) / float(
        1 << 53
    )
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("bigint")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked_sources = with_row_numbers(
        sources.withColumn("unnamed", F.isnull("source")), ["unnamed", "source"]
    )
    weight_index = ((F.col("row_number") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "source",
        "source_size",
        F.get(F.lit(list(map(float, weights))), weight_index).alias("weight"),
    )


def _solve_share_per_weight(
    sources: DataFrame, max_size: Column, budget: float
) -> float:
    """Solve for the allocation per unit of weight by water-filling.

    The share increases until no additional source reaches ``max_size``. Each iteration runs one aggregation over
    the sources.
    """
    share = 0.0
    while True:
        is_capped = max_size <= F.col("weight") * share
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_share := (budget * total_size - capped_size) / uncapped_weight)
            <= share
        ):
            return share
        share = next_share
