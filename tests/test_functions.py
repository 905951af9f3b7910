"""Unit tests for column expressions. All malformed text in this module is synthetic test data."""

import sys
import unicodedata
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from larder.functions import documents, numbers, recipes, text
from larder.functions.names import clean_name, explain_name
from larder.rules import MAX_RULES, NameRules
from larder.settings import CleaningSettings
from larder.sources.literals import literal_table
from tests import brute_force

NAME_RULES = NameRules.from_phrases(
    strip_prefix=["approx. ", "some ", "extra "],
    cut_from=[
        " in brine",
        " slices",
        " cut into thin slices",
        " an",
        " -or",
        "-rinsed",
        " oz",
    ],
    reject_start=["note ", "dash "],
    reject_phrase=["cut into", "see above", "eat th"],
)


def evaluate_expression(spark, expression, inputs, schema="value string"):
    df = literal_table(spark, [(value,) for value in inputs], schema)
    return dict(df.select(df.columns[0], expression).collect())


def test_whitespace_matches_unicode_property():
    separators = {
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c).startswith("Z")
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_clean_name_applies_each_cleaning_step(spark):
    cases = {
        None: None,
        "": None,
        '"Chicken" Broth': "chicken broth",
        "approx. eggs": "eggs",
        "some extra basil": "extra basil",
        "capers in brine": "capers",
        "star anise": "star",
        "fennel cut into thin slices": None,
        "lentils-rinsed": "lentils",
        "yams -or- squash": "yams",
        "rice-or-quinoa": None,
        "6 garlic": None,
        "stock = broth": None,
        "butter / ghee": None,
        "boneless/skinless thighs": "boneless/skinless thighs",
        "sherry 1 tbsp. honey": None,
        "about 2 garlic cloves": None,
        "cider 2 oz rum": "cider 2",
        "note the oven": None,
        "dash pepper": None,
        "to 8 salmon": None,
        "f water": None,
        "paprika [smoked]": "paprika",
        "coriander leaves)": "coriander leaves",
        "chili (red)": "chili (red",
        "tofu- a block": "tofu",
        "basmati rice-500g": "basmati rice",
        "aioli - see above": "aioli",
        "aioli see above": None,
        "wheat thins": None,
        "xx": None,
        "xxx": "xxx",
        "\U0001f345" * 60: "\U0001f345" * 60,
        "x" * 61: None,
        "rice" + ")" * 500_000: "rice",
        "rice" + ")" * 500_000 + "s": None,
    }
    assert evaluate_expression(spark, clean_name("value", NAME_RULES), cases) == cases


def test_whole_word_matching_ignores_partial_matches(spark):
    cases = {
        "star anise": "star anise",
        "star anise an ounce": "star anise",
        "wheat thins": "wheat thins",
        "now eat th ese": None,
        "\U00020000eat th ese": "\U00020000eat th ese",
    }
    assert (
        evaluate_expression(
            spark, clean_name("value", NAME_RULES, whole_words=True), cases
        )
        == cases
    )


@pytest.mark.parametrize(
    "rules", [NAME_RULES, NameRules(())], ids=["some rules", "no rules"]
)
def test_name_cleaning_matches_brute_force_on_random_input(spark, rules):
    rng = Random(0)
    fragments = [
        *' "[)-=/\n\xa0\N{ARABIC-INDIC DIGIT THREE}É7gx',
        "to",
        "rice",
        "Bean",
        "- ",
        "-or-",
        " / ",
    ] * 6
    fragments += [rule.phrase for rule in NAME_RULES.rules] + ["onion", " oil"] * 60
    names = {"".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(4000)}
    outputs = F.struct(
        clean_name("value", rules),
        clean_name("value", rules, True),
        explain_name("value", rules),
    )
    for raw, (substring_result, whole_word_result, explanation) in evaluate_expression(
        spark, outputs, names
    ).items():
        assert (substring_result, explanation.rule_ids) == brute_force.clean(
            raw, rules
        ), raw
        assert (
            whole_word_result == brute_force.clean(raw, rules, whole_words=True).name
        ), raw
        assert (explanation.reject_reason is None) == (
            substring_result is not None
        ), raw


def test_rejects_oversized_rule_table(spark):
    rules_df = spark.range(MAX_RULES + 1).selectExpr(
        "id AS rule_id", "'cut_from' AS rule_kind", "'x' AS phrase"
    )
    with pytest.raises(ValueError, match="more than"):
        NameRules.from_table(rules_df)


def test_normalizes_and_deduplicates_tags(spark):
    cuisines = {
        "greek, GREEK,, tex-MEX": ["Greek", "Tex-Mex"],
        "\xa0éTÉ  d'or2go\U0001f372x": ["Été  D'Or2Go\U0001f372X"],
        None: [],
    }
    assert (
        evaluate_expression(spark, recipes.cuisine_tags("value"), cuisines) == cuisines
    )
    diets = {"Vegan, Whole30,\tvegan": ["vegan", "whole30"], " , ": []}
    assert evaluate_expression(spark, recipes.diet_tags("value"), diets) == diets


def test_normalizes_units(spark):
    cases = {
        "T": "tbsp",
        "t": "tsp",
        "TB": "tbsp",
        " Cup\t": "cups",
        "Tbsps": "tbsp",
        "tbsps": "tbsps",
        "Fluid Ounces": "fl oz",
        "Cloves": "cloves",
        "\xa0": None,
        None: None,
    }
    assert evaluate_expression(spark, recipes.normalize_unit("value"), cases) == cases


def test_amounts_are_rounded_half_even(spark):
    string_cases = {
        "2.25": "2.2",
        "2.35": "2.4",
        "0.15": "0.2",
        "-0.05": "0.0",
        "-0.051": "-0.1",
    }
    string_cases["999999999999.999999"] = "1000000000000.0"
    cases = {Decimal(raw): Decimal(rounded) for raw, rounded in string_cases.items()}
    assert (
        evaluate_expression(
            spark, numbers.clean_amount("value"), cases, "value decimal(18,6)"
        )
        == cases
    )


def test_mean_avoids_double_rounding(spark):
    df = spark.range(2001).selectExpr(
        "CAST(if(id < 100, 0.1, 0) AS decimal(14,1)) AS value"
    )
    assert df.agg(numbers.ratio(F.sum("value"), F.count("value"))).first()[
        0
    ] == Decimal("0.00")


def test_exact_share_distinguishes_ratios_beyond_double_precision(spark):
    counts = literal_table(
        spark,
        [(10**11, 10**11 + 1), (10**11 + 1, 10**11 + 2)],
        "part bigint, whole bigint",
    )
    assert counts.select(numbers.exact_share("part", "whole")).distinct().count() == 2


def test_parse_array_accepts_only_well_formed_json_arrays(spark):
    invalid_inputs = [
        None,
        "",
        "null",
        '{"id": 1}',
        '[{"id": 1}] x',
        '[{"id": 1}]}',
        '[{"id": 1},',
        "[{'id': 1}]",
    ]
    suffixes = [
        ', "title": "x"',
        ', "value": []',
        ', "other": null}',
        '}, "more": {"a": 1',
    ]
    invalid_inputs += ['[{"id": 1}]' + suffix for suffix in suffixes]
    cases = dict.fromkeys(invalid_inputs) | {
        " [ ] ": [],
        '[{"id": 1, "other": {}}, {"id": "one"}]': [Row(id=1), Row(id=None)],
        '[null, 7, "text", {"id": 2}]': [None, None, None, Row(id=2)],
    }
    assert (
        evaluate_expression(
            spark, documents.parse_array("value", "array<struct<id: bigint>>"), cases
        )
        == cases
    )


def test_verdict_is_null_for_trailing_content_or_non_object_body(spark):
    cases = {
        '{"results": [{"id": 7}]}': "ok",
        '{"results": [{"id": 7}]}, "offset": 0': None,
        "[]": None,
        "null": None,
    }
    responses = literal_table(
        spark, [(body, 200) for body in cases], "body string, http_status int"
    )
    verdict = documents.response_page(documents.pruned_documents_schema("id"))[
        "verdict"
    ]
    assert dict(responses.select("body", verdict).collect()) == cases


def test_nutrient_amounts_uses_first_matching_entry(spark):
    cases = {
        '[{"name": "FAT", "amount": 3}, {"name": "Fat", "amount": 9}]': Decimal(3),
        '[{"name": "Fat"}, {"name": "Fat", "amount": 9}]': None,
        '[{"name": "Saturated Fat", "amount": 2}, {"name": " Fat", "amount": 2}]': None,
        '[null, {"amount": 1}, {"name": "fat", "amount": 0.123456}]': Decimal(
            "0.123456"
        ),
        "null": None,
    }
    page_json = F.format_string('[{"nutrition": {"nutrients": %s}}]', "value")
    fat = documents.nutrient_amounts(
        F.from_json(page_json, documents.pruned_documents_schema("nutrition"))[0]
    )["fat_g"]
    assert evaluate_expression(spark, fat, cases) == cases


def test_instructions_are_flattened_in_array_order(spark):
    raw_json = '[{"steps": [{"number": 2, "step": " Chop."}, {"step": " "}, {}]}, {}, {"steps": [{"step": "Fry."}]}]'
    cases = {raw_json: "Chop. Fry.", raw_json[:-1]: None, "[]": None, None: None}
    flattened = recipes.instructions_text(recipes.instruction_steps())
    assert (
        evaluate_expression(spark, flattened, cases, "instructions_raw string") == cases
    )


def test_deduplicates_ingredients_by_cleaned_name_keeping_first_recognized(spark):
    raw_json = """[
        {"id": 0, "nameClean": "tomato", "amount": 1}, {"id": -1, "nameClean": "some tomato", "unit": "Cup"},
        {"id": 2, "nameClean": "tomato", "amount": 5}, {"id": 3, "name": "basil"}, {"id": 4, "nameClean": "6 figs"}
    ]"""
    cleaned = evaluate_expression(
        spark,
        recipes.clean_ingredients(CleaningSettings(NAME_RULES)),
        [raw_json],
        "extended_ingredients string",
    )
    assert cleaned[raw_json] == [("tomato", None, "cups")]
