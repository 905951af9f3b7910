"""Test that models beat their baselines on held-out recipes and score every recipe, even with incomplete data."""

from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest

from larder.models import flavours, names, nutrition, substitutes, tagging
from larder.vocabulary import NUTRIENT_COLUMNS
from tests.support import load, query, rows, write_snapshot


def expected_split(recipe_id, has_label, default="unlabelled"):
    return default if not has_label else "test" if recipe_id % 5 == 0 else "train"


def read_metrics(spark, model_folder):
    return spark.read.parquet(f"{model_folder}/metrics").collect()


def load_nutrition_features(folder):
    valid_condition = " AND ".join(f"{column} >= 0" for column in NUTRIENT_COLUMNS)
    statement = f"SELECT recipe_id, {', '.join(NUTRIENT_COLUMNS)} FROM silver_recipes WHERE {valid_condition}"
    records = sorted(query(folder, statement))
    return [row[0] for row in records], np.log1p(
        np.array([row[1:] for row in records], float).reshape(-1, 8)
    )


def kitchen(tmp_path, recipes, **tables):
    """Write a snapshot from recipes given as lists of ingredient names. Recipe IDs start at 0."""
    ids = {
        name: index
        for index, name in enumerate(
            sorted({name for recipe in recipes for name in recipe})
        )
    }
    links = [
        (recipe_id, ids[name])
        for recipe_id, recipe in enumerate(recipes)
        for name in set(recipe)
    ]
    return write_snapshot(
        tmp_path,
        dim_ingredients=[(i, n) for n, i in ids.items()],
        recipe_ingredients=links,
        **tables,
    )


def test_predict_recipe_region(spark, folder, tmp_path):
    regions = dict(
        query(
            folder,
            "SELECT recipe_id, list(region) FROM r GROUP BY 1",
            r="recipe_region",
        )
    )
    recipe_ids = [
        row[0]
        for row in query(
            folder, "SELECT DISTINCT recipe_id FROM recipe_ingredients ORDER BY 1"
        )
    ]
    predictions = rows(
        tagging.predict_recipe_region(spark, folder, model_folder=str(tmp_path))
    )
    assert [row[:2] for row in predictions] == [
        (r, expected_split(r, r in regions)) for r in recipe_ids
    ]

    train_counts = Counter(
        region for row in predictions if row[1] == "train" for region in regions[row[0]]
    )
    assert all(
        region in train_counts and 0 <= confidence <= 1
        for *_, region, confidence in predictions
    )
    test_pairs = [
        (region, regions[r]) for r, split, region, _ in predictions if split == "test"
    ]
    if len(test_pairs) >= 300:
        accuracy = mean(region in labels for region, labels in test_pairs)
        baseline = mean(
            train_counts.most_common(1)[0][0] in labels for _, labels in test_pairs
        )
        assert accuracy >= baseline + 0.25
        assert read_metrics(spark, tmp_path)[0] == pytest.approx(
            (len(test_pairs), accuracy, baseline)
        )


def test_tag_models_return_defaults_without_training_data(spark, tmp_path):
    folder = kitchen(tmp_path, [["rice"]])
    assert rows(tagging.predict_recipe_region(spark, folder)) == [
        (0, "unlabelled", None, None)
    ]
    assert rows(tagging.predict_diet_tags(spark, folder), "probability") == [(0.5,)] * 3


def test_predict_diet_tags(spark, folder, tmp_path):
    tags = set(query(folder, "FROM d", d="named_diets"))
    statement = "SELECT DISTINCT recipe_id, recipe_id IN (SELECT recipe_id FROM recipe_diets) FROM recipe_ingredients"
    predictions = rows(
        tagging.predict_diet_tags(spark, folder, model_folder=str(tmp_path))
    )
    assert [row[:4] for row in predictions] == [
        (
            recipe_id,
            diet,
            expected_split(recipe_id, has_label),
            (recipe_id, diet) in tags,
        )
        for recipe_id, has_label in sorted(query(folder, statement))
        for diet in ("gluten free", "vegan", "vegetarian")
    ]
    assert all(0 <= row[4] <= 1 for row in predictions)

    for diet, positives, negatives, reported_auc in read_metrics(spark, tmp_path):
        pos, neg = (
            np.array([r[4] for r in predictions if r[1:4] == (diet, "test", t)])
            for t in (True, False)
        )
        assert (positives, negatives) == (len(pos), len(neg))
        if min(positives, negatives) >= 80:
            auc = (np.sign(pos[:, None] - neg).mean() + 1) / 2
            assert auc >= 0.8
            assert reported_auc == pytest.approx(auc, abs=0.002)


def test_impute_calories(spark, folder, tmp_path):
    calories = query(
        folder, "SELECT recipe_id, calories_kcal FROM silver_recipes ORDER BY 1"
    )
    predictions = rows(
        nutrition.impute_calories(spark, folder, model_folder=str(tmp_path))
    )
    assert [row[:3] for row in predictions] == [
        (recipe_id, expected_split(recipe_id, value is not None, "missing"), value)
        for recipe_id, value in calories
    ]
    assert all(0 <= row[3] < np.inf for row in predictions)

    test_pairs = [
        (float(value), predicted)
        for _, split, value, predicted in predictions
        if split == "test"
    ]
    if len(test_pairs) >= 300:
        train_median = float(median(row[2] for row in predictions if row[1] == "train"))
        error = median(abs(value - predicted) for value, predicted in test_pairs)
        baseline = median(abs(value - train_median) for value, _ in test_pairs)
        assert error <= baseline / 4
        assert read_metrics(spark, tmp_path)[0] == pytest.approx(
            (len(test_pairs), error, baseline), rel=0.02
        )


@pytest.mark.parametrize(
    ("known", "prediction"), [([], None), ([(1, "Soup", None, 250)], 250)]
)
def test_impute_calories_with_zero_or_one_training_row(
    spark, tmp_path, known, prediction
):
    predictions = nutrition.impute_calories(
        spark, write_snapshot(tmp_path, silver_recipes=[*known, (2, "Stew")])
    )
    assert predictions.filter("recipe_id = 2").first().predicted_kcal == pytest.approx(
        prediction
    )


def test_nutrition_clusters(spark, folder, tmp_path):
    recipe_ids, points = load_nutrition_features(folder)
    result = rows(
        nutrition.nutrition_clusters(spark, folder, model_folder=str(tmp_path))
    )
    assert [row[0] for row in result] == recipe_ids
    assert spark.read.parquet(f"{tmp_path}/scaling").count() == 8
    sizes = rows(
        spark.read.parquet(f"{tmp_path}/centres"), "cluster_id", "recipe_count"
    )
    assert sizes == sorted(Counter(row[1] for row in result).items())
    if not result:
        return

    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids, labels = np.unique([row[1] for row in result], return_inverse=True)
    centres = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row[2] for row in result] == pytest.approx(assigned_distances)
    if len(points) >= 1000:
        assert cluster_ids.tolist() == list(range(6))
        assert (distances.argmin(axis=1) == labels).mean() >= 0.98
        assert (assigned_distances**2).sum() <= 0.45 * (points**2).sum()


def test_identical_recipes_form_one_cluster(spark, tmp_path):
    folder = write_snapshot(
        tmp_path,
        silver_recipes=[
            (recipe_id, "Soup", None, *[0.7] * 8) for recipe_id in range(30)
        ],
    )
    assert set(
        rows(nutrition.nutrition_clusters(spark, folder), "cluster_id", "distance")
    ) == {(0, 0.0)}


def test_approx_nutrition_neighbours(spark, folder):
    recipe_ids, points = load_nutrition_features(folder)
    index_by_id = {recipe_id: index for index, recipe_id in enumerate(recipe_ids)}
    result = rows(nutrition.approx_nutrition_neighbours(spark, folder))
    assert [row[:2] for row in result] == [
        (r, rank) for r in recipe_ids for rank in range(1, 6)
    ]

    hits = 0
    for index, recipe_id in enumerate(recipe_ids):
        true_distances = np.linalg.norm(points - points[index], axis=1)
        neighbours = [
            (distance, other)
            for *_, other, distance in result[5 * index : 5 * index + 5]
        ]
        assert neighbours == sorted(set(neighbours))
        assert all(
            other != recipe_id and abs(d - true_distances[index_by_id[other]]) < 1e-12
            for d, other in neighbours
        )
        hits += sum(
            distance <= np.partition(true_distances, 5)[5] + 1e-12
            for distance, _ in neighbours
        )
    assert hits >= 0.97 * len(result)


def test_suggest_ingredients(spark, folder, tmp_path):
    statement = """
        SELECT recipe_id, list(ingredient_id ORDER BY ingredient_id) FROM l
        WHERE ingredient_name <> 'salt' GROUP BY 1
    """
    observed = dict(query(folder, statement, l="named_ingredients"))
    held_out = {
        r: v.pop(abs(r) // 5 % len(v))
        for r, v in observed.items()
        if r % 5 == 0 and len(v) >= 4
    }
    use_counts = Counter(item for items in observed.values() for item in items)
    popular = sorted(use_counts, key=lambda item: (-use_counts[item], item))

    suggested = defaultdict(list)
    for recipe_id, rank, item, target in rows(
        flavours.suggest_ingredients(spark, folder, model_folder=str(tmp_path))
    ):
        assert (
            item in use_counts
            and item not in observed[recipe_id]
            and item not in suggested[recipe_id]
        )
        suggested[recipe_id].append(item)
        assert (rank, target) == (len(suggested[recipe_id]), held_out.get(recipe_id))
    assert all(
        len(suggested[r]) == min(10, len(use_counts) - len(items))
        for r, items in observed.items()
    )

    if len(held_out) >= 500:
        hit_rate = mean(item in suggested[r] for r, item in held_out.items())
        baseline = mean(
            item in [p for p in popular[:200] if p not in observed[r]][:10]
            for r, item in held_out.items()
        )
        assert hit_rate >= 1.3 * baseline
        assert read_metrics(spark, tmp_path)[0] == pytest.approx(
            (len(held_out), hit_rate, baseline)
        )


def test_communities_recover_synthetic_ingredient_groups(spark, tmp_path):
    rng = np.random.default_rng(0)
    groups = [
        [f"{flavour} {index}" for index in range(12)]
        for flavour in ("sweet", "green", "smoky", "sour")
    ]
    recipes = [
        [
            "salt",
            *rng.choice(groups[index % 4], 5).tolist(),
            str(rng.choice(np.ravel(groups))),
        ]
        for index in range(600)
    ]
    result = flavours.ingredient_communities(spark, kitchen(tmp_path, recipes))
    communities = defaultdict(set)
    for community, name in rows(result, "community_name", "ingredient_name"):
        communities[community].add(name)
    assert sorted(map(sorted, communities.values())) == sorted(map(sorted, groups))


@pytest.fixture(params=["sf0.1", "sample", "awkward", "empty"])
def any_folder(request):
    """Parametrize over the standard snapshot folders and the largest sample."""
    if request.param.startswith("sf"):
        return str(request.getfixturevalue("samples") / request.param)
    return request.getfixturevalue(request.param)


def test_communities_cover_all_used_ingredients_and_are_denser_than_chance(
    spark, any_folder
):
    result = flavours.ingredient_communities(spark, any_folder).collect()
    sql = "FROM dim_ingredients SEMI JOIN recipe_ingredients USING (ingredient_id) WHERE ingredient_name <> 'salt'"
    assert {row[:2] for row in result} == set(query(any_folder, sql))
    sizes = Counter(row.community_id for row in result)
    assert all(row.community_size == sizes[row.community_id] for row in result)
    assert len({row.ingredient_id for row in result}) == len(result)
    if len(result) >= 100:
        assert mean(row.inside_share for row in result) > 2 * mean(
            row.expected_share for row in result
        )
        frequent = [row for row in result if row.use_count >= 5]
        assert mean(row.inside_share for row in frequent) > 2 * mean(
            row.expected_share for row in frequent
        )
        assert result[0].modularity > 0.05


def test_substitutes_match_role_despite_500_more_frequent_ingredients_and_100_units(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    swaps = {"duck": "tofu", "lard": "olive oil", "gelatin": "agar"}
    recipes = []
    for recipe_id in range(900):
        original = list(swaps)[recipe_id % 3]
        context = [f"with {swaps[original]} {index}" for index in rng.choice(10, 4)]
        recipes.append([swaps[original] if recipe_id % 2 == 0 else original, *context])
    recipes += [
        [f"common {index}" for index in rng.choice(500, 10)] for _ in range(12_000)
    ]
    ids = {
        name: index
        for index, name in enumerate(
            sorted({name for recipe in recipes for name in recipe})
        )
    }
    links = [
        (
            recipe_id,
            ids[name],
            1.0,
            f"unit {ids[name] % 100}" if name.startswith("common") else "g",
        )
        for recipe_id, recipe in enumerate(recipes)
        for name in set(recipe)
    ]
    folder = write_snapshot(
        tmp_path / "kitchen",
        dim_ingredients=[(ingredient_id, name) for name, ingredient_id in ids.items()],
        recipe_ingredients=links,
        dim_diets=[(0, "vegan"), (1, "paleo")],
        recipe_diets=[(recipe_id, recipe_id % 2) for recipe_id in range(len(recipes))],
    )
    top_df = substitutes.ingredient_substitutes(
        spark, folder, model_folder=str(tmp_path)
    ).filter("rank = 1")
    assert rows(top_df, "diet_name", "ingredient_name", "substitute_name") == sorted(
        ("vegan", *swap) for swap in swaps.items()
    )
    (metrics,) = read_metrics(spark, tmp_path)
    assert (
        metrics.test_swaps > 20
        and metrics.hit_rate > 0.9
        and metrics.baseline_hit_rate < 0.1
    )


def test_substitutes_prefer_same_unit_given_equal_context(spark, tmp_path):
    rng = np.random.default_rng(0)
    main_ingredients = [("butter", "tbsp"), ("olive oil", "tbsp"), ("nutmeg", "pinch")]
    ingredient_names = [name for name, _ in main_ingredients] + [
        f"vegetable {index}" for index in range(10)
    ]
    links = [(r, r % 3, 1.0, main_ingredients[r % 3][1]) for r in range(600)]
    links += [
        (r, 3 + int(offset), 1.0, "g")
        for r in range(600)
        for offset in rng.choice(10, 3, replace=False)
    ]
    folder = write_snapshot(
        tmp_path,
        dim_ingredients=list(enumerate(ingredient_names)),
        recipe_ingredients=links,
        dim_diets=[(1, "vegan"), (2, "paleo")],
        recipe_diets=[(r, 1 if r % 3 else 2) for r in range(600)],
    )
    top_df = substitutes.ingredient_substitutes(spark, folder).filter("rank = 1")
    assert rows(top_df, "ingredient_name", "substitute_name") == [
        ("butter", "olive oil")
    ]


def test_substitutes_prefer_same_ingredient_type_given_equal_context_and_unit(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    ingredient_names = [
        "milk",
        "millet",
        "oat milk",
        *(f"fruit {index}" for index in range(10)),
    ]
    links = [(r, r % 3, 1.0, "cups") for r in range(600)]
    links += [
        (r, 3 + int(offset), 1.0, "g")
        for r in range(600)
        for offset in rng.choice(10, 3, replace=False)
    ]
    folder = write_snapshot(
        tmp_path,
        dim_ingredients=list(enumerate(ingredient_names)),
        recipe_ingredients=links,
        dim_diets=[(1, "vegan"), (2, "paleo")],
        recipe_diets=[(r, 1 if r % 3 else 2) for r in range(600)],
    )
    top_df = substitutes.ingredient_substitutes(spark, folder).filter("rank <= 2")
    assert rows(top_df, "ingredient_name", "rank", "substitute_name") == [
        ("milk", 1, "oat milk"),
        ("milk", 2, "millet"),
    ]


def test_substitutes_are_pruned_to_top_k_per_task_and_independent_of_block_size(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    ingredient_names = [
        f"sort {index} {'abcdefghijklm'[index % 13]}" for index in range(60)
    ]
    recipes = [rng.choice(60 if r % 2 else 40, 6, replace=False) for r in range(900)]
    folder = write_snapshot(
        tmp_path,
        dim_ingredients=list(enumerate(ingredient_names)),
        recipe_ingredients=[
            (r, int(item), 1.0, "g")
            for r, recipe in enumerate(recipes)
            for item in recipe
        ],
        dim_diets=[(0, "vegan"), (1, "paleo")],
        recipe_diets=[(r, r % 2) for r in range(900)],
    )
    score_fn = substitutes._role_similarities
    scored = []
    monkeypatch.setattr(
        substitutes,
        "_role_similarities",
        lambda *args: scored.append(score_fn(*args)) or scored[-1],
    )

    def get_top_two(k):
        return rows(
            substitutes.ingredient_substitutes(
                spark, folder, k=k, min_evidence=0
            ).filter("rank <= 2")
        )

    top_two = get_top_two(k=2)
    assert scored[0].count() == len(top_two) == 20 * 2
    monkeypatch.setattr(substitutes, "_BLOCK_SIZE", 3)
    assert get_top_two(k=40) == top_two


def test_substitutes_are_ranked_and_never_need_a_substitute_themselves(spark, folder):
    result = substitutes.ingredient_substitutes(spark, folder).toArrow()
    ranked_scores = defaultdict(list)
    for diet, name, rank, similarity in rows(
        result, "diet_name", "ingredient_name", "rank", "similarity"
    ):
        ranked_scores[diet, name].append(similarity)
        assert rank == len(ranked_scores[diet, name]) <= 5
    assert all(
        scores == sorted(scores, reverse=True) for scores in ranked_scores.values()
    )
    assert not set(rows(result, "diet_name", "substitute_name")) & set(ranked_scores)


def test_detect_noisy_names(spark, folder, tmp_path):
    result = names.detect_noisy_names(
        spark, folder, model_folder=str(tmp_path)
    ).toArrow()
    assert rows(result, "ingredient_id") == query(
        folder, "SELECT ingredient_id FROM dim_ingredients ORDER BY 1"
    )
    if len(result) >= 1000:
        assert read_metrics(spark, tmp_path)[0].auc >= 0.95
        verdicts = rows(result, "rule_verdict", "flagged")
        assert (
            mean(flagged for verdict, flagged in verdicts if verdict != "accepted")
            >= 0.85
        )
        assert (
            mean(flagged for verdict, flagged in verdicts if verdict == "accepted")
            <= 0.05
        )


def test_flags_noisy_names_not_matched_by_any_rule(spark, tmp_path):
    # The malformed names are synthetic test data.
    foods = [
        f"{colour} {food}"
        for colour in ("red", "green", "wild", "sweet")
        for food in ("rice", "pea", "fig")
    ]
    folder = write_snapshot(
        tmp_path,
        name_rules=[(1, "reject_phrase", "and stir")],
        bronze_recipes=[
            load(1, items=[*foods, *(f"{food} and stir well" for food in foods)])
        ],
        dim_ingredients=[(1, "red fig"), (2, "red fig then stir well")],
    )
    result = names.detect_noisy_names(spark, folder)
    assert rows(result, "ingredient_id", "rule_verdict", "flagged") == [
        (1, "accepted", False),
        (2, "accepted", True),
    ]


def test_does_not_flag_clean_words_that_occur_in_noisy_names(spark, tmp_path):
    # The malformed names are synthetic test data.
    suffixes = (" to taste", " to serve", " to finish", "-peeled")
    folder = write_snapshot(
        tmp_path,
        name_rules=[
            (rule_id, "cut_from", suffix) for rule_id, suffix in enumerate(suffixes)
        ],
        bronze_recipes=[
            load(
                1,
                items=[
                    food + suffix
                    for food in ("celery", "red fig", "pea")
                    for suffix in suffixes
                ],
            )
        ],
        dim_ingredients=[(1, "celery"), (2, "low-fat"), (3, "plum-peeled twice")],
    )
    assert rows(
        names.detect_noisy_names(spark, folder).filter("flagged"), "ingredient_id"
    ) == [(3,)]
