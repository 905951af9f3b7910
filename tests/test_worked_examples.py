"""Tests for reports against hand-calculated results on small tables, covering ties, nulls and rounding."""

import math
from decimal import Decimal

from pytest import approx

from larder.reports import audit, cleaning, crawl, ingredients, nutrition, recipes
from larder.vocabulary import NUTRIENT_COLUMNS
from tests.support import day, load, response, rows, write_snapshot

CUISINES = [
    (1, "Thai", "Asia"),
    (2, "Korean", "Asia"),
    (3, "Irish", "Europe"),
    (4, "Jewish", None),
]


def make_recipe(recipe_id, **columns):
    return {"recipe_id": recipe_id, "title": "Dish", **columns}


def test_upstream_edits_compares_latest_record_with_latest_load(spark, tmp_path):
    def make_api_record(recipe_id, *fat_amounts):
        nutrients = [{"name": "FAT", "amount": amount} for amount in fat_amounts]
        return {
            "id": recipe_id,
            "title": f"Recipe {recipe_id}",
            "nutrition": {"nutrients": nutrients},
        }

    bronze_rows = [
        load(1, fat_g=9),
        load(1, day(2), fat_g=2),
        load(2, fat_g=2),
        load(3, title="Recipe 3 "),
    ]
    responses = [
        response(2, [make_api_record(1, 5)], fetched_at=day(10)),
        response(
            1,
            [
                make_api_record(1, 2.0, 7),
                make_api_record(2, None, 2),
                make_api_record(3, 0),
                make_api_record(4, 1),
            ],
            fetched_at=day(11),
        ),
    ]
    assert rows(
        crawl.upstream_edits(
            spark,
            write_snapshot(
                tmp_path, bronze_recipes=bronze_rows, api_responses=responses
            ),
        )
    ) == [
        (2, "fat_g", day(11), day(1)),
        (3, "title, fat_g", day(11), day(1)),
    ]


def test_schema_drift_distinguishes_null_from_missing_and_strings_from_numbers(
    spark, tmp_path
):
    first_response = response(
        1, [{"id": 1, "x": "1"}, {"id": 1, "x": None, "X": []}], fetched_at=day(1)
    )
    second_response = response(2, [{"x": 1.5}, {"x": "a"}], fetched_at=day(2))
    folder = write_snapshot(
        tmp_path,
        api_responses=[
            first_response,
            first_response,
            second_response,
            response(3, [{"y": 1}], http_status=500),
        ],
    )
    assert rows(crawl.document_schema_drift(spark, folder)) == [
        ("X", "array", 1, day(1), day(1)),
        ("id", "number", 2, day(1), day(1)),
        ("x", "null", 1, day(1), day(1)),
        ("x", "number", 1, day(2), day(2)),
        ("x", "string", 2, day(1), day(2)),
    ]


def test_lineage_uses_latest_valid_load(spark, tmp_path):
    latest_valid = load(1, day(2), batch_id=7, cuisine_filter="Thai", fat_g=-0.05)
    bronze_rows = [
        load(1),
        latest_valid,
        latest_valid,
        load(1, day(3), fat_g=-0.06),
        load(2, title="\xa0"),
    ]
    crawl_batches = [(7, day(1), None, "failed")]
    folder = write_snapshot(
        tmp_path,
        bronze_recipes=bronze_rows,
        crawl_batches=crawl_batches,
        silver_recipes=[(2, "Old")],
    )
    assert rows(audit.recipe_lineage(spark, folder)) == [
        (1, 3, 1, day(1), 7, "Thai", None, day(2), "failed", False),
        (2, 1, 1, day(1), None, None, None, None, None, True),
    ]


def test_nutrient_cube_counts_distinct_recipes_per_cell_and_rounds_half_up(
    spark, tmp_path
):
    folder = write_snapshot(
        tmp_path,
        silver_recipes=[
            make_recipe(recipe_id, fat_g=fat)
            for recipe_id, fat in enumerate([0.1, None, 0, 0, 0])
        ],
        dim_cuisines=CUISINES,
        recipe_cuisines=[(0, 1), (0, 2), (1, 1), (2, 4)],
        dim_diets=[(1, "vegan")],
        recipe_diets=[(1, 1), (3, 1), (4, 99)],
    )
    assert rows(
        nutrition.nutrient_cube(spark, folder)
        .filter("nutrient = 'fat'")
        .drop("nutrient")
    ) == [
        ("diet", "__all__", "vegan", 2, 1, 0),
        ("region", "Asia", "__all__", 2, 1, Decimal("0.10")),
        ("region_diet", "Asia", "vegan", 1, 0, None),
        ("total", "__all__", "__all__", 5, 4, Decimal("0.03")),
    ]


def test_correlations_use_average_rank_for_ties(spark, tmp_path):
    values = [(1, 5, 900), (2, 5, 8), (3, 7, 1), (4, None, 0)]
    silver_rows = [
        make_recipe(
            recipe_id,
            **dict(zip(NUTRIENT_COLUMNS, [*amounts, 1, 1, 1, 1, 1], strict=True)),
        )
        for recipe_id, amounts in enumerate(values)
    ]
    correlations_df = nutrition.nutrient_correlations(
        spark, write_snapshot(tmp_path, silver_recipes=silver_rows)
    )
    stats_by_pair = {row[:2]: row[2:] for row in rows(correlations_df)}
    assert stats_by_pair["calories", "protein"] == (3, approx(math.sqrt(3) / 2))
    assert stats_by_pair["calories", "fat"] == (3, approx(-1))
    assert (stats_by_pair["calories", "iron"], len(stats_by_pair)) == ((3, None), 28)


def test_pareto_frontier_keeps_tied_recipes(spark, tmp_path):
    values = [
        (10, 100),
        (10, 100),
        (10, 101),
        (9, 100),
        (20, 300),
        (None, 1),
        (99, None),
    ]
    silver_rows = [
        make_recipe(recipe_id, protein_g=protein, calories_kcal=kcal)
        for recipe_id, (protein, kcal) in enumerate(values)
    ]
    diet_links = [(recipe_id, 1) for recipe_id in range(7)] + [(2, 2), (3, 2)]
    folder = write_snapshot(
        tmp_path,
        silver_recipes=silver_rows,
        dim_diets=[(1, "vegan"), (2, "paleo")],
        recipe_diets=diet_links,
    )
    assert rows(
        nutrition.protein_calorie_frontier(spark, folder), "diet_name", "recipe_id"
    ) == [
        ("paleo", 2),
        ("paleo", 3),
        ("vegan", 0),
        ("vegan", 1),
        ("vegan", 4),
    ]


def test_text_search_scores_whole_words_and_breaks_ties_by_id(spark, tmp_path):
    silver_rows = [
        (3, "GARLIC soup"),
        (2, "Soup", "garlic."),
        (1, "Crispy soup", None),
        (4, "Crisp-crisp"),
    ]
    actual = rows(
        recipes.recipe_text_search(
            spark, write_snapshot(tmp_path, silver_recipes=silver_rows)
        ).drop("title")
    )
    assert actual == [
        (1, 4, approx(math.log(10 / 3) * 1.375)),
        (2, 2, approx(math.log(2))),
        (3, 3, approx(math.log(2))),
    ]


def test_star_graph_centrality_matches_twenty_pagerank_iterations(spark, tmp_path):
    ingredient_rows = [(1, "hub"), (2, "leaf"), (3, "twig"), (4, "salt"), (5, "alone")]
    ingredient_links = [(1, 1), (1, 2), (1, 4), (2, 1), (2, 3), (3, 5), (3, 4), (3, 99)]
    folder = write_snapshot(
        tmp_path, dim_ingredients=ingredient_rows, recipe_ingredients=ingredient_links
    )
    actual = rows(ingredients.ingredient_centrality(spark, folder))
    hub_score = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20
    assert actual == [
        ("hub", 2, approx(hub_score)),
        ("leaf", 1, approx((1 - hub_score) / 2)),
        ("twig", 1, approx((1 - hub_score) / 2)),
    ]


def test_signature_ingredients_rank_by_lift_then_count_then_name(spark, tmp_path):
    recipes_by_ingredient = {
        "basil": [0, 1, 2],
        "anise": [0, 1, 2, 6],
        "rice": [0, 1, 2, 3],
        "salt": [0, 1, 2, 4],
        "rare": [0, 1],
    }
    folder = write_snapshot(
        tmp_path,
        dim_cuisines=CUISINES,
        recipe_cuisines=[
            (0, 1),
            (0, 2),
            (1, 1),
            (2, 1),
            (3, 2),
            (4, 3),
            (5, 3),
            (6, 4),
        ],
        dim_ingredients=list(enumerate(recipes_by_ingredient)),
        recipe_ingredients=[
            (recipe_id, ingredient_id)
            for ingredient_id, recipe_ids in enumerate(recipes_by_ingredient.values())
            for recipe_id in recipe_ids
        ],
    )
    assert rows(ingredients.signature_ingredients_by_region(spark, folder)) == [
        ("Asia", 1, "rice", 4, 4, approx(1.5)),
        ("Asia", 2, "anise", 3, 3, approx(1.5)),
        ("Asia", 3, "basil", 3, 3, approx(1.5)),
        ("Asia", 4, "salt", 3, 4, approx(1.125)),
    ]


def test_name_rule_is_suggested_only_when_cleaned_name_is_more_frequent(
    spark, tmp_path
):
    noisy_names = ["rice cooked", "peas cooked", "kale cooked", "baby rice"]
    bronze_rows = [
        load(1, items=["rice", "peas", "kale", *noisy_names]),
        load(2, items=["rice", "peas"]),
    ]
    suggestions_df = cleaning.suggest_name_rules(
        spark, write_snapshot(tmp_path, bronze_recipes=bronze_rows * 2), min_names=2
    )
    assert rows(suggestions_df) == [("cut_from", " cooked", 2, 2, "peas cooked")]


def test_flags_amounts_at_least_100_times_the_unit_median(spark, tmp_path):
    amounts = [
        (1, "g"),
        (2, "g"),
        (2, "g"),
        (199, "g"),
        (200, "g"),
        (None, "g"),
        (1, "kg"),
        (1, "kg"),
        (9000, "kg"),
    ]
    ingredient_links = [
        (recipe_id, 1, *amount) for recipe_id, amount in enumerate(amounts)
    ]
    folder = write_snapshot(
        tmp_path, dim_ingredients=[(1, "rice")], recipe_ingredients=ingredient_links
    )
    assert rows(ingredients.implausible_amounts(spark, folder)) == [
        (4, "rice", 200, "g", 2)
    ]
