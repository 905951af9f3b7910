"""Item recommendations for baskets, based on association rules and popularity."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.baskets import (
    symmetrize_pairs,
    join_item_attributes,
    count_items,
    count_pairs,
)
from larder.operators.keyed import top_k_per_group
from larder.session import task_count
from larder.sources.scratch import materialize


@dataclass(frozen=True)
class ItemRecommender:
    """A model of each item's ``share`` of baskets, and rules from antecedent (``cause``) to consequents (``effects``)."""

    shares: DataFrame
    rules: DataFrame

    @classmethod
    def train(
        cls,
        baskets: DataFrame,
        folder: str,
        min_support: int,
        min_gain: float,
        shrinkage: float,
    ) -> Self:
        """Train on a materialized table of baskets, and save the model to a new folder.

        A rule must occur in at least ``min_support`` baskets and raise its consequent's probability by ``min_gain``.
        With 1 and 0, every rule that raises it at all is kept. ``shrinkage`` is a pseudo-count of zero-gain baskets,
        which down-weights the rules of rare items.
        """
        num_baskets = max(baskets.count(), 1)
        shares = count_items(baskets).select(
            "item", (F.col("basket_count") / num_baskets).alias("share")
        )
        shares = materialize(shares, f"{folder}/shares")

        expected_count = F.col("share_a") * F.col("share_b") * num_baskets
        gain = (F.col("basket_count") - expected_count) / (
            F.col("share_a") * num_baskets + shrinkage
        )
        consequent = F.struct(
            F.col("item_b").alias("item"),
            F.col("share_b").alias("share"),
            gain.alias("gain"),
        )
        pairs = symmetrize_pairs(
            count_pairs(baskets).filter(F.col("basket_count") >= min_support)
        )
        strong_pairs = join_item_attributes(pairs, shares).filter(gain >= min_gain)
        rules = strong_pairs.groupBy(F.col("item_a").alias("cause")).agg(
            F.collect_list(consequent).alias("effects")
        )
        return cls(shares, materialize(rules, f"{folder}/rules"))

    def with_most_popular(self, baskets: DataFrame, k: int) -> DataFrame:
        """Add ``most_popular``: the ``k`` most popular items not in the basket, as consequents with zero gain."""
        max_basket_size = baskets.agg(F.max(F.size("items"))).first()[0] or 0
        top_items = self.shares.orderBy(F.desc("share"), "item").limit(
            k + max_basket_size
        )
        consequent = F.struct("item", "share", F.lit(0.0).alias("gain")).alias("effect")
        ranking = top_items.agg(
            F.sort_array(F.collect_list(F.struct(-F.col("share"), consequent)))[
                "effect"
            ]
        )
        with_candidates = baskets.withColumn(
            "most_popular", F.slice(ranking.scalar(), 1, F.size("items") + k)
        )
        not_in_basket = F.filter(
            "most_popular", lambda entry: ~F.array_contains("items", entry["item"])
        )
        return with_candidates.withColumn("most_popular", F.slice(not_in_basket, 1, k))

    def suggest(self, baskets: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` items not already in each basket, as rows with ``item`` and ``rank``.

        An item's score is its share plus the gain of every rule from an item in the basket. The result is the exact
        top k over all items, since an item with no matching rule can only qualify as one of the ``k`` most popular.
        The columns other than ``items`` must uniquely identify a basket.
        """
        key_cols = [column for column in baskets.columns if column != "items"]
        partitioned = baskets.repartition(task_count(baskets.sparkSession), *key_cols)
        # The k-th most popular item's share is a lower bound on the top k scores, so prune below it before sorting.
        min_score = F.coalesce(F.get("most_popular", k - 1)["share"], F.lit(0.0))
        with_popular = self.with_most_popular(partitioned, k).withColumn(
            "to_beat", min_score
        )
        matched_rules = with_popular.withColumn("cause", F.explode("items")).join(
            self.rules, "cause"
        )
        scored = (
            matched_rules.select(*key_cols, "items", "to_beat", F.inline("effects"))
            .union(
                with_popular.select(
                    *key_cols, "items", "to_beat", F.inline("most_popular")
                )
            )
            .filter("NOT array_contains(items, item)")
            .groupBy(*key_cols, "item")
            .agg(
                (F.max("share") + F.sum("gain")).alias("score"),
                F.max("to_beat").alias("to_beat"),
            )
            .filter("score >= to_beat")
        )
        # Round the scores so that floating-point summation order does not decide ties.
        order_cols = [F.rint(F.col("score") * 1e12).desc(), "item"]
        return top_k_per_group(scored, key_cols, order_cols, k).drop("score", "to_beat")
