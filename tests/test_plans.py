"""Test the physical plans produced at cluster scale for pushdown, shuffles and unwanted operators."""

import re

import pytest

from larder.catalog import catalog
from larder.plans import cleaning, crawl
from larder.rules import DEFAULT_RULES
from larder.schemas import LINK_TABLES
from larder.settings import CleaningSettings
from larder.sources.warehouse import Warehouse
from tests.support import as_if_large, physical_plan, run_query


@pytest.fixture
def plan_of(spark, sample):
    with as_if_large(spark):
        yield lambda name: physical_plan(run_query(spark, name, sample))


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_parsing_and_cleaning_avoid_python_udfs_and_shuffles(spark, sample):
    tables = Warehouse(spark, sample)
    cleaned_df = tables["bronze_recipes"].select(
        cleaning.silver_columns(CleaningSettings(DEFAULT_RULES))
    )
    for plan in map(
        physical_plan, [cleaned_df, crawl.sightings(tables["api_responses"], None)]
    ):
        assert "Python" not in plan
        assert extract_shuffle_keys(plan) == []


def test_page_payload_is_pruned_from_exploded_records(spark, sample):
    plan = physical_plan(
        crawl.sightings(Warehouse(spark, sample)["api_responses"], None)
    )
    (passthrough_columns,) = re.findall(r"Generate posexplode\(.*?\), \[(.*?)\]", plan)
    assert not re.search(r"\b(page|results|body)#", passthrough_columns)


def test_watermark_filter_is_pushed_down_and_json_column_is_pruned(plan_of):
    plan = plan_of("load_backlog")
    assert "GreaterThan(loaded_at" in plan
    assert "extended_ingredients" not in plan


def test_nutrient_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: [^\n]*GreaterThanOrEqual\(protein_g", plan_of("recipe_finder")
    )


def test_region_deduplication_and_join_share_one_shuffle(plan_of):
    shuffles = extract_shuffle_keys(plan_of("avg_nutrients_by_region"))
    assert sorted(shuffles) == [
        ["cuisine_id"],
        ["cuisine_id"],
        ["recipe_id"],
        ["recipe_id"],
        ["region"],
    ]


def test_top_ingredients_reuses_region_exchange(spark, sample):
    mart_df = catalog()["top_ingredients_by_region"](spark, sample)
    mart_df.collect()
    assert re.search(
        r"ReusedExchange [^\n]*hashpartitioning\(recipe_id", physical_plan(mart_df)
    )


@pytest.mark.parametrize(
    "name", ["top_ingredients_by_region", "top_protein_by_diet_and_region"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit [^\n]*Partial", plan_of(name))


def test_top_recipes_scans_silver_recipes_twice_without_full_shuffle(
    spark, plan_of, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(physical_plan(df)) or original_collect(df),
    )
    lookup_plan = plan_of("top_recipes_by_nutrient")
    (rank_plan,) = plans
    assert rank_plan.count("FileScan") == 1 and "instructions_text" not in rank_plan
    assert re.search(
        r"WindowGroupLimit [^\n]*Partial", rank_plan
    ) and extract_shuffle_keys(rank_plan) == [["nutrient"]]
    (scan,) = re.findall(r"FileScan[^\n]*silver_recipes[^\n]*", lookup_plan)
    assert re.search(r"PushedFilters: [^\n]*In\(recipe_id", scan)


def test_integrity_audit_scans_each_link_table_twice(plan_of):
    plan = plan_of("integrity_audit")
    assert [
        len(re.findall(rf"FileScan[^\n]*/{table_name}", plan))
        for table_name in LINK_TABLES
    ] == [2, 2, 2]


@pytest.mark.parametrize("name", ["extract_recipe_ingredients", "flatten_instructions"])
def test_only_duplicate_loads_are_shuffled_and_json_is_not_a_shuffle_key(plan_of, name):
    plan = plan_of(name)
    assert extract_shuffle_keys(plan) == [["recipe_id", "loaded_at"]]
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_ledger_reconciliation_salts_batch_id_to_handle_skew(plan_of):
    assert ["batch_id", "salt"] in extract_shuffle_keys(
        plan_of("ledger_reconciliation")
    )
