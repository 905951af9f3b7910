"""Exact Jaccard self-join and clustering on word shingles, using multiple global orderings (Rong et al., 2013).

Prefix filtering: two sets that meet the threshold share a prefix token under *every* global ordering. The first
ordering keys an inverted index, whose buckets generate candidate pairs. Texts are fetched and verified only for pairs
whose prefixes also overlap under all the other orderings.

Clustering needs only connectivity, so each bucket's members are first compared with a pivot, which connects a large
cluster of near-duplicates in linear time. After that, only pairs still in different components are compared.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.runtime import spare_name, text_key, workspace
from larder.llm.shingles import LINK_SCHEMA, MIN_BITMAP_LONGS, Shingling
from larder.operators.graphs import connected_components
from larder.operators.skew import bucket_join
from larder.sources.literals import literal_table
from larder.sources.scratch import Materializer, materialize

_LARGE_BUCKET_SIZE = 64
_SHINGLES_PER_BLOCK = 1 << 19
# Minimum set size used in load estimates, which bounds a block's pair count as well as its memory use.
_MIN_BUCKET_LOAD = 1 << 12


class SimilarityJoin(NamedTuple):
    """Pairs of similar distinct texts, and the mapping from input rows to those texts.

    ``members`` has each row's ``doc_id``, ``text_key`` and ``representative_id`` (the smallest id with that text).
    ``links`` has the last two for each side, suffixed ``_a`` and ``_b``, plus ``n_shared``, ``n_union`` and
    ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def similarity_join(
    docs: DataFrame, *, shingle: int = 5, threshold: float = 0.8, orders: int = 3
) -> SimilarityJoin:
    """Find all pairs of distinct texts that are linked, as defined in ``similarity_groups``.

    Each pair appears once, with the smaller representative on the ``_a`` side. Near-duplicates are expanded into pairs
    but exact duplicates are not. If only the groups are needed, ``similarity_groups`` is far cheaper.

    A row with null or blank text has a null key, is its own representative and has no links. Duplicate rows and ids are
    allowed. A null id is the representative only if the text has no non-null id. Other columns are ignored, and empty
    input gives empty output.
    """
    with _self_join(docs, shingle, threshold, orders) as join:
        non_blank_texts = join.texts.join(
            join.sketches.filter("size > 0"), "node", "left_semi"
        )
        representatives = join.stage(
            non_blank_texts.selectExpr(
                "node", "key AS text_key", "first_id AS representative_id"
            )
        )
        joined = docs.select("doc_id", text_key().alias("key")).join(
            representatives, F.expr("key = text_key"), "left"
        )
        members = joined.selectExpr(
            "doc_id",
            "text_key",
            "coalesce(representative_id, doc_id) AS representative_id",
        )

        endpoint_cols = ("representative_id", "text_key")
        endpoints = representatives.select(
            "node", F.struct(*endpoint_cols).alias("end")
        )
        enriched_links = (
            join.links()
            .join(_add_side_suffix(endpoints, "a"), "node_a")
            .join(_add_side_suffix(endpoints, "b"), "node_b")
        )
        ordered_endpoints = {
            "a": F.least("end_a", "end_b"),
            "b": F.greatest("end_a", "end_b"),
        }
        links = enriched_links.select(
            *(
                endpoint[name].alias(f"{name}_{side}")
                for name in endpoint_cols
                for side, endpoint in ordered_endpoints.items()
            ),
            "n_shared",
            "n_union",
            F.expr("n_shared / n_union AS similarity"),
        )
        return SimilarityJoin(materialize(members), materialize(links))


def similarity_groups(
    docs: DataFrame, *, shingle: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Two texts are linked if their sets of ``shingle``-word shingles, with ASCII letters lowercased, have a Jaccard
    similarity of at least ``threshold``. Texts are compared in full, and one with fewer than ``shingle`` words is a
    single shingle. Null and blank texts are never linked. Links depend only on the text, so duplicate rows and ids are
    allowed. A null id labels a component only if it has no non-null id. Other columns are ignored, and empty input
    gives empty output.
    """
    groups = _group_texts(docs, shingle, threshold, orders)
    joined = docs.select("doc_id", text_key().alias("key")).join(groups, "key")
    component_id = F.when(F.col("size") > 0, F.col("leader.first_id")).otherwise(
        F.col("doc_id")
    )
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``similarity_groups``, preserving all columns.

    Ties are broken by a hash of the other columns. Rows with null or blank text are deduplicated only on id and text.
    """
    groups = _group_texts(docs, shingle, threshold, orders)
    row_key_col, row_number_col, is_leader_col = map(
        spare_name, ("identity", "place", "leads")
    )

    def build_row_key(key, id_col):
        return F.concat(
            key, F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")
        ).alias(row_key_col)

    leaders = groups.filter("key = leader.key").select(
        build_row_key("key", "leader.first_id"), F.lit(True).alias(is_leader_col)
    )
    tiebreak_cols = [
        F.col(f"`{name.replace('`', '``')}`").cast("string")
        for name in docs.columns
        if name != "text"
    ]
    ranked = docs.select("*", build_row_key(text_key(), "doc_id")).withColumn(
        row_number_col,
        F.row_number().over(
            Window.partitionBy(row_key_col).orderBy(F.xxhash64(*tiebreak_cols))
        ),
    )
    flagged = ranked.filter(F.col(row_number_col) == 1).join(
        leaders, row_key_col, "left"
    )
    return flagged.filter(
        F.coalesce(is_leader_col, ~F.col("text").rlike(r"\S"), F.lit(True))
    ).drop(row_key_col, row_number_col, is_leader_col)


@contextmanager
def _self_join(
    docs: DataFrame, shingle: int, threshold: float, orders: int
) -> Iterator["_SelfJoin"]:
    """Yield a self-join over the distinct texts (``key``, ``first_id``, ``node``). Drop its staged tables on exit."""
    if not (0 < threshold <= 1 and shingle >= 1 and orders >= 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and shingle and orders at least 1"
        )
    with workspace(docs.sparkSession) as stage:
        grouped_by_text = docs.select("doc_id", "text").groupBy(text_key().alias("key"))
        texts = grouped_by_text.agg(
            F.min("doc_id").alias("first_id"), F.first("text").alias("text")
        )
        texts = stage(texts.withColumn("node", F.monotonically_increasing_id()))
        shingling = Shingling.of(
            texts, shingle, Fraction(threshold).limit_denominator(), orders
        )
        yield _SelfJoin(texts, stage(shingling.sketches(texts)), shingling, stage)


def _group_texts(
    docs: DataFrame, shingle: int, threshold: float, orders: int
) -> DataFrame:
    """Return each distinct text's ``key`` and ``size``, with the ``first_id`` and ``key`` of its group's ``leader``."""
    with _self_join(docs, shingle, threshold, orders) as join:
        text_sizes = join.texts.drop("text").join(
            join.sketches.select("node", "size"), "node"
        )
        nodes, stage = _with_component(text_sizes, join.components()), join.stage
        nodes = stage(
            nodes.withColumn(
                "own",
                F.struct(F.isnull("first_id").alias("nameless"), "first_id", "key"),
            )
        )
        groups = nodes.groupBy("component").agg(
            F.min("own").alias("leader"), F.count("*").alias("texts")
        )
        with_leader = nodes.join(stage(groups.filter("texts > 1")), "component", "left")
        return materialize(
            with_leader.select(
                "key", "size", F.coalesce("leader", "own").alias("leader")
            )
        )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _add_side_suffix(df: DataFrame, side: str, join_key: str = "") -> DataFrame:
    return df.toDF(
        *(name if name == join_key else f"{name}_{side}" for name in df.columns)
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs, keeping the smallest ``token`` and its bucket's approximate ``load`` in shingles."""
    grouped = pairs.groupBy(
        F.expr("least(node_a, node_b) AS node_a"),
        F.expr("greatest(node_a, node_b) AS node_b"),
    )
    load = F.col("members_a") * F.greatest("size_a", F.lit(_MIN_BUCKET_LOAD))
    return grouped.agg(F.min("token_a").alias("token"), F.min(load).alias("load"))


def _fold_bitmap_sql(bitmap: str, num_longs: str | int) -> str:
    """Build a SQL expression that XOR-folds a bitmap down to ``num_longs`` longs."""
    xor_sql = f"aggregate(sequence(place, size({bitmap}) - 1, {num_longs}), 0L, (bits, other) -> bits ^ {bitmap}[other])"
    return f"transform(sequence(0, {num_longs} - 1), place -> {xor_sql})"


@dataclass(frozen=True)
class _SelfJoin:
    texts: DataFrame
    sketches: DataFrame
    shingling: Shingling
    stage: Materializer

    def links(self) -> DataFrame:
        """Return all node pairs that meet the similarity threshold."""
        return self._verified(
            self._open_pairs(
                self._shared_postings().withColumn("component", F.col("node"))
            )
        )

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one link."""
        postings = self.stage(self._shared_postings())
        pivot_pairs = self.stage(self._pivot_pairs(postings))
        links = self._verified(pivot_pairs)
        components = connected_components(links)
        unresolved_postings = _with_component(
            postings.filter("members > 2"), components
        )
        remaining_pairs = self._open_pairs(unresolved_postings).join(
            pivot_pairs, ["node_a", "node_b"], "left_anti"
        )
        new_links = self._verified(remaining_pairs)
        return (
            components
            if new_links.isEmpty()
            else connected_components(links.unionByName(new_links))
        )

    def _shared_postings(self) -> DataFrame:
        """Return postings for prefix tokens shared by multiple sets. ``rest`` is the suffix length from that token."""
        postings = self.sketches.select(
            "node", "size", F.posexplode("prefix").alias("position", "token")
        )
        shared_tokens = (
            postings.groupBy("token")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        joined = postings.join(self.stage(shared_tokens).hint("shuffle_hash"), "token")
        return joined.selectExpr(
            "token", "members", "node", "size", "size - position AS rest"
        )

    def _pivot_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each bucket member with the bucket's pivot, the set with the longest suffix from the shared token.

        In case that pivot is an outlier, large buckets also use a random set and the set with the fewest tokens before
        the shared one.
        """
        pivot_criteria = [
            ("rest", "-size"),
            ("rest - size", "size"),
            ("xxhash64(node)",),
        ]
        pivot_exprs = [
            F.expr(
                f"max_by(struct(node, size, rest), struct({', '.join(sort_keys)}, node))"
            )
            for sort_keys in pivot_criteria
        ]
        num_pivots = F.when(
            F.count("*") > _LARGE_BUCKET_SIZE, len(pivot_exprs)
        ).otherwise(1)
        pivots = postings.groupBy("token").agg(
            F.array_distinct(F.slice(F.array(*pivot_exprs), 1, num_pivots)).alias(
                "pivots"
            )
        )
        pivots = self.stage(pivots.select("token", F.inline("pivots")))
        pairs = _add_side_suffix(postings, "a").join(
            _add_side_suffix(pivots, "b"),
            F.expr("token_a = token_b AND node_a != node_b"),
        )
        return _deduplicate_pairs(pairs.filter(self._enough("least(rest_a, rest_b)")))

    def _open_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate each bucket's cross-component candidate pairs without self-joining its largest component."""
        postings = self.stage(postings)
        component_sizes = (
            postings.groupBy("token", "component").count().groupBy("token")
        )
        largest_component = F.max(F.struct("count", "component"))["component"].alias(
            "largest"
        )
        multi_component_buckets = self.stage(
            component_sizes.agg(largest_component, F.count("*").alias("parts")).filter(
                "parts > 1"
            )
        )
        folded_bitmaps = self.sketches.selectExpr(
            "node", f"{_fold_bitmap_sql('bitmap', MIN_BITMAP_LONGS)} AS bitmap"
        )
        members = postings.join(multi_component_buckets, "token").join(
            folded_bitmaps, "node"
        )
        # In a matching pair, the token occurs early enough in the smaller set to match a set of equal size. Pairs where
        # it occurs late in both sets, such as documents that share only boilerplate, can therefore skip the join.
        is_early = F.expr(self._enough("rest", "2 * size"))
        members = self.stage(
            members.withColumns(
                {"outside": F.expr("component != largest"), "early": is_early}
            )
        )
        join_keys = F.array_distinct(
            F.array(
                F.xxhash64("token", F.lit(True)), F.xxhash64("token", ~F.col("early"))
            )
        )
        left = members.filter("outside").withColumn("lane", F.explode(join_keys))
        right = members.withColumn("lane", F.xxhash64("token", "early"))
        pairs = bucket_join(
            _add_side_suffix(left, "a", "lane"),
            _add_side_suffix(right, "b", "lane"),
            "lane",
            ["node_a"],
        )
        pairs = pairs.filter(
            "component_a != component_b AND (node_a < node_b OR NOT outside_b)"
        )
        hamming_distance = " + ".join(
            f"bit_count(bitmap_a[{i}] ^ bitmap_b[{i}])" for i in range(MIN_BITMAP_LONGS)
        )
        return _deduplicate_pairs(
            pairs.filter(self._enough("least(rest_a, rest_b)")).filter(
                self._few_enough(hamming_distance)
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs and return those that meet the similarity threshold.

        A bucket's pairs are verified together, so each text is shuffled once for all its comparisons in that bucket.
        Members of a large bucket are hashed into shards, and each pair of shards forms a separate block.
        """
        pairs = self.stage(self._candidates(pairs))
        if pairs.isEmpty():
            return literal_table(pairs.sparkSession, [], LINK_SCHEMA)
        num_shards = F.expr(
            f"shiftleft(1L, int(ceil(log2(load div {_SHINGLES_PER_BLOCK} + 1))))"
        )
        shard_ids = F.array(
            *(F.pmod(F.xxhash64(node), num_shards) for node in ("node_a", "node_b"))
        )
        block_id = F.xxhash64("token", F.sort_array(shard_ids))
        endpoints = pairs.select(
            block_id.alias("block"),
            F.expr("stack(2, node_a, NULL, node_b, node_a) AS (node, partner)"),
        )
        members = self.stage(
            endpoints.groupBy("block", "node").agg(
                F.collect_list("partner").alias("partners")
            )
        )
        blocks = self.texts.select("node", "text").join(
            members.hint("shuffle_hash"), "node"
        )
        return self.stage(self.shingling.links(blocks))

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs that pass the prefix filter under all other orderings, as well as the full-width bitmap filter."""
        sketches = self.sketches.drop("prefix")
        pair_sketches = pairs.join(_add_side_suffix(sketches, "a"), "node_a").join(
            _add_side_suffix(sketches, "b"), "node_b"
        )
        for prefix in self.shingling.other_prefixes:
            pair_sketches = pair_sketches.filter(
                F.arrays_overlap(f"{prefix}_a", f"{prefix}_b")
            )
        # XOR-folding the concatenated bitmaps yields the bits in which they differ.
        fold_sql = _fold_bitmap_sql("joined", "least(size(bitmap_a), size(bitmap_b))")
        xor_sql = f"transform(array(bitmap_a || bitmap_b), joined -> {fold_sql})[0]"
        hamming_distance = (
            f"aggregate({xor_sql}, 0, (total, flipped) -> total + bit_count(flipped))"
        )
        return pair_sketches.filter(self._few_enough(hamming_distance)).select(
            pairs.columns
        )

    def _few_enough(self, hamming_distance: str) -> str:
        """Build the bitmap filter's SQL predicate. Each differing bit implies a shingle that is in only one set."""
        return self._enough(f"(size_a + size_b - ({hamming_distance})) div 2")

    def _enough(self, overlap: str, total_size: str = "size_a + size_b") -> str:
        """Build an integer-only SQL predicate for whether sets with this overlap and total size meet the threshold."""
        numerator, denominator = self.shingling.threshold.as_integer_ratio()
        return (
            f"({overlap}) * {numerator + denominator}L >= ({total_size}) * {numerator}L"
        )
