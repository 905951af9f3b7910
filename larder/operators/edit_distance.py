"""An exact edit-distance similarity join that avoids a cross join."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.skew import bucket_join
from larder.session import task_count


def edit_distance_join(
    probes: DataFrame,
    probe_col: str,
    reference: DataFrame,
    reference_col: str,
    max_distance: int,
) -> DataFrame:
    """Return the distinct pairs of probe and reference rows within ``max_distance`` edits, with their ``distance``.

    Each reference string is split into ``max_distance + 2`` segments. An edit changes at most one, so two segments
    appear unchanged in a matching probe, near their original positions. Those two segments and the length form the
    join key. This follows Pass-Join (Li, Deng, Wang and Feng, 2011), but a single segment would pair up all
    names that end in the same word. The two DataFrames must have no column names in common, and ``probes``
    should be cheap to read twice.
    """
    spark = probes.sparkSession
    num_segments = max_distance + 2
    alignments = _enumerate_alignments(max_distance)

    def build_join_key(
        text_col: str, length: Column, shifts: tuple[Column | int, Column | int]
    ) -> Column:
        key_parts = []
        for segment, shift in zip(
            (F.col("first"), F.col("second")), shifts, strict=True
        ):
            start = F.floor(length * segment / num_segments)
            end = F.floor(length * (segment + 1) / num_segments)
            key_parts += [
                segment,
                F.substr(
                    text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
                ),
            ]
        return F.xxhash64(length, *key_parts).alias("key")

    segment_pairs = _explode_literal_rows(
        sorted({alignment[:2] for alignment in alignments}), ("first", "second")
    )
    indexed = reference.select("*", segment_pairs).select(
        *reference.columns,
        build_join_key(reference_col, F.length(reference_col), (0, 0)),
    )

    alignment_rows = _explode_literal_rows(
        alignments, ("first", "second", "first_shift", "second_shift", "growth")
    )
    shifts = F.col("first_shift"), F.col("second_shift")
    keyed = probes.repartition(task_count(spark)).select("*", alignment_rows)
    keyed = keyed.select(
        *probes.columns,
        build_join_key(probe_col, F.length(probe_col) - F.col("growth"), shifts),
    )

    distance = F.levenshtein(probe_col, reference_col, max_distance)
    candidates = bucket_join(keyed, indexed, "key", spread_by=[probe_col]).drop("key")
    return (
        candidates.withColumn("distance", distance).filter("distance >= 0").distinct()
    )


def _enumerate_alignments(max_distance: int) -> list[tuple[int, int, int, int, int]]:
    """List alignments of the first two unedited segments in a probe: their indices, shifts and the length difference.

    Each segment before or between them costs one edit, as does each position of a shift.
    """
    shifts = range(-max_distance, max_distance + 1)
    return [
        (first, second, first_shift, second_shift, length_diff)
        for first, second in combinations(range(max_distance + 2), 2)
        for first_shift, second_shift, length_diff in product(shifts, repeat=3)
        if max(first, abs(first_shift))
        + max(second - first - 1, abs(second_shift - first_shift))
        + abs(length_diff - second_shift)
        <= max_distance
    ]


def _explode_literal_rows(
    rows: list[tuple[int, ...]], column_names: tuple[str, ...]
) -> Column:
    """Build a generator expression that emits the given rows of integer literals."""
    return F.inline(
        F.expr(f"array({', '.join(f'struct{row}' for row in rows)})")
    ).alias(*column_names)
