"""Test the generic operators against brute-force results on inputs with hot keys, ties and long chains."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.operators import baskets, keyed, ordering, skew
from larder.operators.edit_distance import edit_distance_join
from larder.operators.frequent_items import find_heavy_hitters
from larder.operators.graphs import connected_components, contract_partition
from larder.operators.neighbours import nearest_neighbours
from larder.operators.regression import RobustRegression
from larder.operators.set_similarity import find_jaccard_pairs
from larder.sources.literals import literal_table
from tests import brute_force
from tests.support import as_if_large, physical_plan, rows, sorts_a_scan


def create_link_table(spark, itemsets):
    links = [(owner, item) for owner, items in enumerate(itemsets) for item in items]
    return literal_table(spark, links, "owner bigint, item bigint")


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    with as_if_large(spark):
        joined_df = skew.salted_join(
            df, df.groupBy("key").count(), ["key"], spread_by=["id"]
        )
        result = rows(
            joined_df.select("id", "count", F.spark_partition_id().alias("task"))
        )
    assert [row[:2] for row in result] == [
        (row_id, 1 if row_id % 2 else 15_000) for row_id in range(30_000)
    ]
    assert max(Counter(row[2] for row in result).values()) < 7_500


def test_bucket_join_distributes_hot_bucket_across_partitions(spark):
    df = spark.range(6_000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    pairs_df = skew.bucket_join(
        df.toDF("a", "key"), df.filter("id < 200").toDF("b", "key"), "key", ["a"]
    )
    result = rows(pairs_df.select("a", "b", F.spark_partition_id().alias("task")))
    expected = [
        *product(range(0, 6_000, 2), range(0, 200, 2)),
        *((odd, odd) for odd in range(1, 200, 2)),
    ]
    assert [row[:2] for row in result] == sorted(expected)
    assert max(Counter(row[2] for row in result).values()) < len(result) / 2


def test_key_filter_is_skipped_above_broadcast_limit(spark, monkeypatch):
    stored_df = spark.range(10)
    keys_df = spark.range(3)
    assert keyed.build_key_filter(keys_df)(stored_df).count() == 3
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 2)
    assert keyed.build_key_filter(keys_df)(stored_df) is stored_df


def test_cumulative_histogram_across_signs_and_magnitudes(spark):
    rng = Random(0)
    values = [
        rng.choice([-1, 0, 1, 1]) * round(10 ** rng.uniform(-2, 9), 1)
        for _ in range(2000)
    ]
    df = literal_table(
        spark, [("a", value) for value in [*values, None]], "group string, value double"
    )
    assert rows(
        ordering.cumulative_histogram(df, ["group"], "value"),
        "below",
        "value",
        "frequency",
        "total",
    ) == [
        (sum(other < value for other in values), value, values.count(value), 2000)
        for value in sorted(set(values))
    ]


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_row_numbers(spark, size):
    df = spark.range(size).selectExpr(
        "id", "if(id % 3 = 0, 50, hash(id) % 100) AS time"
    )
    numbered = rows(
        ordering.with_row_numbers(df, ["time", "id"]), "time", "id", "row_number"
    )
    assert [row[2] for row in numbered] == list(range(1, size + 1))


def test_collapse_runs_merges_hot_key_runs_across_partitions(spark):
    rng = Random(0)
    states = {key: rng.choices("ab", k=3) for key in range(40)}
    states[20] = [*rng.choices("aaab", k=300), *"c" * 700, *rng.choices("ac", k=300)]
    expected = []
    for key, history in states.items():
        runs = [
            list(run)
            for _, run in groupby(enumerate(history), key=lambda entry: entry[1])
        ]
        for run_number, (run, next_run) in enumerate(
            pairwise([*runs, [(None,)]]), start=1
        ):
            expected.append(
                (key, run_number, run[0][1], run[0][0], next_run[0][0], len(run))
            )
    records = [
        (key, *entry) for key, history in states.items() for entry in enumerate(history)
    ]
    df = literal_table(spark, records, "key int, time int, state string")
    assert rows(ordering.collapse_runs(df, "key", "time", "state")) == expected


def test_pair_counts_with_large_and_duplicate_baskets(spark):
    rng = Random(0)
    itemsets = [
        sorted(rng.sample(range(150), size))
        for size in (1, 2, 5, 32, 33, 34, 64, 65, 150)
    ] * 2
    deduped_df = baskets.deduplicate_baskets(
        baskets.to_baskets(create_link_table(spark, itemsets), "owner", "item")
    )
    expected = Counter(pair for items in itemsets for pair in combinations(items, 2))
    assert rows(baskets.count_pairs(deduped_df)) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_find_frequent_itemsets(spark):
    rng = Random(0)
    itemsets = [sorted(rng.sample(range(16), rng.randrange(9))) for _ in range(150)] + [
        range(30)
    ] * 2
    counts = Counter(
        subset
        for items in itemsets
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    result = rows(
        baskets.find_frequent_itemsets(
            create_link_table(spark, itemsets), "owner", "item", min_count=5, max_size=4
        )
    )
    assert sorted((tuple(items), n) for items, n in result) == sorted(
        c for c in counts.items() if c[1] >= 5
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(4, 5), 5), (Fraction(1, 2), 1), (Fraction(1), 2)],
)
def test_jaccard_pairs_match_brute_force(spark, threshold, min_size):
    rng = Random(0)
    itemsets = [set(range(6))] * 300
    for size in (1, 2, 4, 5, 8, 9, 10, 14, 19, 20, 27, 45, 100, 180, 300):
        base = rng.sample(range(600), size)
        for _ in range(25):
            subset = rng.sample(base, size - rng.randint(0, size // 5))
            itemsets.append(
                {*subset, *rng.sample(range(600), rng.randint(0, size // 6 + 1))}
            )
    expected = [
        (a, b, len(first & second), len(first & second) / len(first | second))
        for (a, first), (b, second) in combinations(enumerate(itemsets), 2)
        if min(len(first), len(second)) >= min_size
        and len(first & second) >= threshold * len(first | second)
    ]
    assert (
        rows(
            find_jaccard_pairs(
                create_link_table(spark, itemsets), "owner", "item", threshold, min_size
            )
        )
        == expected
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = Random(limit)
    texts = set()
    for length in (0, 1, 2, 3, 5, 6, 9, 14, 23):
        base = rng.choices("abcé\U0001f345", k=length)
        for _ in range(40):
            chars = list(base)
            for _ in range(rng.randrange(3)):
                position = rng.randint(0, len(chars))
                chars[position : position + rng.randrange(2)] = rng.choice(
                    ["", "a", "z"]
                )
            texts.add("".join(chars))
    df = literal_table(spark, [(text,) for text in texts], "probe string")
    pairs = ((a, b) for a in texts for b in texts if abs(len(a) - len(b)) <= limit)
    expected = sorted(
        row
        for a, b in pairs
        if (row := (a, b, brute_force.edit_distance(a, b)))[2] <= limit
    )
    assert (
        rows(edit_distance_join(df, "probe", df.toDF("known"), "known", limit))
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [
        *pairwise(range(-1500, 1500)),
        *((9999, leaf) for leaf in range(5000, 8000)),
        *(
            (rng.randrange(10_000, 13_000), rng.randrange(10_000, 13_000))
            for _ in range(2000)
        ),
        (2**63 - 1, 2**63 - 1),
    ]
    with as_if_large(spark):
        labels = rows(
            connected_components(
                literal_table(spark, edges, "node_a bigint, node_b bigint")
            )
        )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert [node for node, _ in labels] == sorted(expected)
    assert all(label in expected[node] for node, label in labels)
    assert len({label for _, label in labels}) == len(
        {id(component) for component in expected.values()}
    )


def test_contract_partition_is_deterministic_regardless_of_edge_order():
    rng = Random(0)
    edges = [
        {"hub": rng.randrange(400), "node": rng.randrange(400)} for _ in range(300)
    ]

    def label_permuted_edges():
        (batch,) = contract_partition(
            iter([pa.RecordBatch.from_pylist(rng.sample(edges, len(edges)))])
        )
        return rows(pa.table(batch))

    assert label_permuted_edges() == label_permuted_edges()


def test_unbounded_search_finds_exact_nearest_neighbours_per_space(spark):
    rng = np.random.default_rng(0)
    spaces = {
        0: np.r_[rng.normal(size=(9000, 4)), np.ones((4000, 4))],
        1: rng.normal(size=(2, 4)),
    }
    candidates = [
        (space, point, site_id)
        for space in spaces
        for site_id, point in enumerate(spaces[space].tolist())
    ]
    query_points = [
        *rng.normal(size=(150, 4)).tolist(),
        [1.0] * 4,
        [1.0] * 4,
        [50.0] * 4,
    ]
    queries = [(space, point) for space in (0, 1, 2) for point in query_points]
    result = nearest_neighbours(
        literal_table(spark, queries, "space bigint, point array<double>"),
        literal_table(
            spark, candidates, "space bigint, point array<double>, site_id bigint"
        ),
        k=3,
    ).collect()
    assert Counter(row.space for row in result) == {
        0: len(query_points),
        1: len(query_points),
    }
    for space, point, neighbours in result:
        distances = np.linalg.norm(spaces[space] - point, axis=1)
        assert [neighbour.site_id for neighbour in neighbours] == np.argsort(
            distances, kind="stable"
        )[:3].tolist()


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 = 1 THEN 'warm' WHEN id % 400 = 2 THEN 'cool' END"
    df = spark.range(300_000).selectExpr(f"coalesce({name_expr}, string(id)) AS name")
    estimates = dict(rows(find_heavy_hitters(df, "name", min_share=0.005, error=0.001)))
    assert estimates == pytest.approx({"hot": 100_000, "warm": 2_000}, abs=300)


def test_regression_is_robust_to_outliers_and_nulls(spark, tmp_path):
    rng = np.random.default_rng(0)
    features = rng.uniform(0, 50, size=(2000, 2))
    values = np.c_[features @ [4, 9] + 10 + rng.normal(size=2000), features]
    values *= rng.choice([1, 4, 100], size=values.shape, p=[0.94, 0.03, 0.03])
    df = literal_table(
        spark,
        [(*row, None) for row in values.tolist()],
        "y double, a double, b double, c double",
    )
    RobustRegression.train(df, "y", ["a", "b", "c"]).save(spark, str(tmp_path))
    _, *slopes = RobustRegression.load(spark, str(tmp_path)).weights
    assert slopes == pytest.approx([4, 9, 0], abs=0.05)


def test_last_wide_row_per_key_handles_nulls_duplicates_and_hot_key(spark, tmp_path):
    hot_key_versions = [(1, version) for version in range(500)]
    versions = [
        *hot_key_versions,
        (1, 499),
        (2, None),
        (2, 0),
        (3, None),
        (3, None),
        (None, 1),
        (None, 2),
    ]
    records = [(key, version, f"{key} at {version}") for key, version in versions]
    literal_table(spark, records, "key int, version int, text string").write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    latest_df = keyed.last_wide_row_per_key(df, ["key"], "version", 11)
    assert rows(latest_df, "text") == [
        ("1 at 499",),
        ("2 at 0",),
        ("3 at None",),
        ("None at 2",),
    ]
    assert rows(latest_df) == rows(keyed.last_per_key(df, ["key"], ["version"]))
    assert not sorts_a_scan(physical_plan(latest_df))
    assert latest_df.rdd.getNumPartitions() == 11
