"""Test reports with no SQL equivalent against brute force, and approximate reports against their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from larder.jobs.silver import load_stored_rules
from larder.reports import audit, cleaning, crawl, ingredients, nutrition, recipes
from larder.sources.literals import literal_table
from larder.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import day, load, query, response, rows, write_snapshot

NAME_COUNTS_SQL = (
    "SELECT raw_name, count(*) FROM i WHERE raw_name IS NOT NULL GROUP BY 1"
)


def brute_force_similar_pairs(spark, left_texts, right_texts, max_distance):
    """Cross join the texts and return the pairs with a Levenshtein distance of at most `max_distance`."""
    left_df = literal_table(
        spark, [(text,) for text in left_texts], "a string"
    ).repartition(8)
    pairs_df = left_df.join(
        F.broadcast(literal_table(spark, [(text,) for text in right_texts], "b string"))
    )
    return rows(
        pairs_df.withColumn("distance", F.levenshtein("a", "b", max_distance)).filter(
            "distance >= 0"
        )
    )


def test_name_rule_hits(spark, folder):
    rules = load_stored_rules(Warehouse(spark, folder))
    item_counts, name_counts = Counter(), Counter()
    for raw, count in query(folder, NAME_COUNTS_SQL, i="items"):
        for rule_id in brute_force.clean(raw, rules).fired:
            item_counts[rule_id] += count
            name_counts[rule_id] += 1
    expected = [
        (*rule, item_counts[rule.rule_id], name_counts[rule.rule_id])
        for rule in rules.rules
    ]
    assert rows(cleaning.name_rule_hits(spark, folder)) == expected


def test_every_rejected_name_has_one_reason(spark, folder):
    rules = load_stored_rules(Warehouse(spark, folder))
    counts = query(folder, NAME_COUNTS_SQL, i="items")
    rejected = {
        raw: count
        for raw, count in counts
        if brute_force.clean(raw, rules).name is None
    }
    reasons = cleaning.name_reject_reasons(spark, folder).collect()
    assert sum(row.item_count for row in reasons) == sum(rejected.values())
    assert sum(row.name_count for row in reasons) == len(rejected)
    assert all(row.example_name in rejected for row in reasons)


def test_name_reject_reasons_reports_first_matching_reason(spark, tmp_path):
    # The malformed names are synthetic test data.
    names = [
        "rice",
        "6 figs",
        "2 = 3",
        "6 figs",
        "the a=b",
        "ham / egg",
        "juice of 2 g",
        "juice of lime",
        "xx",
    ]
    rules = [
        (1, "reject_start", "the "),
        (2, "reject_phrase", "of lime"),
        (3, "reject_phrase", "of 2"),
    ]
    folder = write_snapshot(
        tmp_path, name_rules=rules, bronze_recipes=[load(1, items=names)] * 2
    )
    assert rows(cleaning.name_reject_reasons(spark, folder)) == [
        ("alternative", 1, 1, "ham / egg"),
        ("inner_quantity", 1, 1, "juice of 2 g"),
        ("leading_digit", 3, 2, "6 figs"),
        ("length", 1, 1, "xx"),
        ("reject_phrase", 1, 1, "juice of lime"),
        ("reject_start", 1, 1, "the a=b"),
    ]


def test_word_boundary_rule_diff(spark, folder):
    rules = load_stored_rules(Warehouse(spark, folder))
    results = [
        (
            raw,
            brute_force.clean(raw, rules).name,
            brute_force.clean(raw, rules, whole_words=True).name,
            count,
        )
        for raw, count in query(folder, NAME_COUNTS_SQL, i="items")
    ]
    assert rows(cleaning.word_boundary_rule_diff(spark, folder)) == sorted(
        r for r in results if r[1] != r[2]
    )


def test_match_unknown_names(spark, folder):
    known_ids = dict(
        query(folder, "SELECT ingredient_name, ingredient_id FROM dim_ingredients")
    )
    counts = Counter()
    for raw, count in query(folder, NAME_COUNTS_SQL, i="items"):
        counts[raw.lower().strip()] += count
    unknown_names = [
        name for name in counts if len(name) >= 5 and name not in known_ids
    ]
    candidates = defaultdict(list)
    for name, known, distance in brute_force_similar_pairs(
        spark, unknown_names, known_ids, 2
    ):
        candidates[name].append((distance, known))
    nearest = {name: min(matches) for name, matches in candidates.items()}
    expected = [
        (name, known_ids[known], known, edits, counts[name])
        for name, (edits, known) in nearest.items()
    ]
    assert rows(cleaning.match_unknown_names(spark, folder)) == sorted(expected)


def test_ingredient_spelling_groups(spark, folder):
    ids = dict(
        query(folder, "SELECT ingredient_name, ingredient_id FROM dim_ingredients")
    )
    use_counts = Counter(
        name
        for (name,) in query(
            folder, "SELECT ingredient_name FROM l", l="named_ingredients"
        )
    )
    long_names = [name for name in ids if len(name) >= 5]
    groups = brute_force.components(
        ids,
        (
            pair[:2]
            for pair in brute_force_similar_pairs(spark, long_names, long_names, 1)
        ),
    )
    expected = [
        (
            ids[name],
            name,
            use_counts[name],
            min(group, key=lambda member: (-use_counts[member], member)),
            len(group),
        )
        for name, group in groups.items()
    ]
    assert rows(ingredients.ingredient_spelling_groups(spark, folder)) == sorted(
        expected
    )


def test_recipe_families(spark, folder):
    baskets = query(
        folder,
        "SELECT recipe_id, list(ingredient_id) FROM recipe_ingredients GROUP BY 1",
    )
    recipes_by_itemset = defaultdict(list)
    for recipe_id, items in baskets:
        if len(items) >= 5:
            recipes_by_itemset[frozenset(items)].append(recipe_id)
    edges = [
        (recipe_id, other_id)
        for recipe_id, items in baskets
        for excluded_item in (None, *items)
        for other_id in recipes_by_itemset.get(frozenset(items) - {excluded_item}, [])
    ]
    families = brute_force.components(dict(baskets), edges)
    expected = [
        (recipe_id, min(family), len(family)) for recipe_id, family in families.items()
    ]
    assert rows(recipes.recipe_families(spark, folder)) == sorted(expected)


def test_greedy_axis_cover(spark, folder):
    statement = "SELECT axis_seq, list(recipe_id) FROM r WHERE recipe_id IS NOT NULL GROUP BY 1 ORDER BY 1"
    recipes_by_axis = {
        axis: set(ids) for axis, ids in query(folder, statement, r="records")
    }
    expected, covered = [], set()
    while len(expected) < 10 and any(ids - covered for ids in recipes_by_axis.values()):
        axis = max(
            recipes_by_axis,
            key=lambda candidate: len(recipes_by_axis[candidate] - covered),
        )
        added = recipes_by_axis[axis] - covered
        covered |= added
        expected.append((len(expected) + 1, axis, len(added), len(covered)))
    assert rows(crawl.greedy_axis_cover(spark, folder)) == expected


def test_approx_recipes_per_filter_does_not_double_count_on_rerun(
    spark, folder, tmp_path
):
    statement = """
        SELECT coalesce(cuisine, '__all__'), coalesce(date, '__all__'), count(DISTINCT recipe_id)
        FROM (
            SELECT coalesce(cuisine, '__none__') AS cuisine, recipe_id,
                strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d') AS date
            FROM r WHERE recipe_id IS NOT NULL
        )
        GROUP BY ROLLUP (cuisine, date) HAVING count(*) > 0 ORDER BY 1, 2
    """
    expected = query(folder, statement, r="records")
    for _ in range(2):
        estimates = rows(
            crawl.approx_recipes_per_filter(spark, folder, sketch_folder=str(tmp_path))
        )
        assert [row[:2] for row in estimates] == [row[:2] for row in expected]
        for (*_, estimate), (*_, count) in zip(estimates, expected, strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_nutrient_quantiles(spark, folder):
    statement = """
        SELECT diet_name, nutrient, list(nutrient_value ORDER BY nutrient_value)
        FROM c JOIN d USING (recipe_id) WHERE nutrient_value IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
    """
    expected = query(folder, statement, c="nutrient_cells", d="named_diets")
    estimates = rows(nutrition.approx_nutrient_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == [
        (diet, nutrient, len(values)) for diet, nutrient, values in expected
    ]
    for row, (*_, values) in zip(estimates, expected, strict=True):
        tolerance = 0.005 * len(values) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_approx_frequent_raw_names(spark, folder):
    statement = (
        "SELECT raw_name FROM i JOIN bronze_recipes USING (recipe_id, loaded_at)"
    )
    counts = Counter(
        (raw or "").lower().strip() for (raw,) in query(folder, statement, i="items")
    )
    del counts[""]
    total = counts.total()
    estimates = dict(rows(cleaning.approx_frequent_raw_names(spark, folder)))
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for name, estimate in estimates.items():
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_axis_coverage_for_typical_crawl_outcomes(spark, tmp_path):
    full_page = list(range(100))
    error_kwargs = {"body": "busy"}
    responses = [
        *(response(1, full_page), response(1, range(37), page_offset=100)),
        *(
            response(2, full_page),
            response(2, [], page_offset=100),
            response(2, full_page, page_offset=200),
        ),
        *(response(3, full_page, page_offset=offset) for offset in range(0, 1100, 100)),
        *(
            response(4, full_page),
            response(4, full_page, page_offset=100, http_status=402),
        ),
        response(5, http_status=429),
        *(response(5, attempt=2, http_status=None), response(5, range(5), attempt=3)),
        *(
            response(6, attempt=attempt, http_status=500, **error_kwargs)
            for attempt in (1, 2, 3)
        ),
        response(6, attempt=4),
        response(7, body='{"code": 401}'),
        *(response(8, full_page), response(8, [1], page_offset=200)),
        response(9, **error_kwargs),
    ]
    coverage_df = crawl.axis_coverage(
        spark, write_snapshot(tmp_path, api_responses=responses)
    )
    assert rows(
        coverage_df, "axis_seq", "completed", "stop_reason", "records_read"
    ) == [
        (1, True, "end_of_results", 137),
        (2, True, "end_of_results", 100),
        (3, True, "page_limit", 1000),
        (4, False, "quota", 100),
        (5, True, "end_of_results", 5),
        (6, False, "exhausted", 0),
        (7, False, "api_error", 0),
        (8, False, "missing_page", 100),
        (9, False, "unfinished", 0),
    ]


def test_load_batches_split_tied_timestamps_without_dropping_rows(spark, tmp_path):
    folder = write_snapshot(
        tmp_path, bronze_recipes=[load(recipe_id, day(1)) for recipe_id in range(1001)]
    )
    batches = rows(
        audit.plan_load_batches(spark, folder),
        "first_recipe_id",
        "last_recipe_id",
        "row_count",
    )
    assert batches == [(0, 499, 500), (500, 999, 500), (1000, 1000, 1)]


def test_integrity_audit_detects_all_violation_types(spark, tmp_path):
    folder = write_snapshot(
        tmp_path,
        bronze_recipes=[load(1), load(1), load(2, batch_id=None)],
        silver_recipes=[(1, "Soup"), (1, None)],
        dim_diets=[(1, "vegan"), (2, "vegan"), (None, "paleo")],
        recipe_diets=[(1, 1), (1, 1), (5, 1), (1, 9), (None, 2)],
    )
    assert rows(audit.integrity_audit(spark, folder).filter("violations > 0")) == [
        ("bronze_recipes", "duplicate_key", 1),
        ("bronze_recipes", "null_required", 1),
        ("bronze_recipes", "orphan_batch", 3),
        ("dim_diets", "duplicate_key", 1),
        ("dim_diets", "null_required", 1),
        ("recipe_diets", "duplicate_key", 1),
        ("recipe_diets", "null_required", 1),
        ("recipe_diets", "orphan_dimension", 1),
        ("recipe_diets", "orphan_recipe", 2),
        ("silver_recipes", "duplicate_key", 1),
        ("silver_recipes", "null_required", 1),
    ]


def test_recipe_finder_accepts_custom_diets_and_bounds(spark, sample):
    result = recipes.recipe_finder(
        spark, sample, diets=["vegan"], at_least={}, at_most={"sodium_mg": 200}
    )
    statement = """
        SELECT recipe_id, title, calories_kcal, sodium_mg FROM silver_recipes JOIN d USING (recipe_id)
        WHERE diet_name = 'vegan' AND sodium_mg <= 200 ORDER BY 1
    """
    assert rows(result) == query(sample, statement, d="named_diets")
