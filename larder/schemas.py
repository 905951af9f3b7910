"""Explicit schemas for source documents and all stored tables. Schema inference is never used."""

from typing import NamedTuple

from larder.vocabulary import NUTRIENT_COLUMNS

RAW_AMOUNT_TYPE = "decimal(18,6)"
CLEAN_AMOUNT_TYPE = "decimal(14,1)"
AMOUNT_SUM_TYPE = "decimal(24,1)"
MEAN_TYPE = "decimal(16,2)"
PERCENTAGE_TYPE = "decimal(5,2)"

# The fields of a recipe document. The last two are read as JSON strings, so bronze preserves all their keys.
DOCUMENT_FIELDS = {
    "id": "bigint",
    "title": "string",
    "cuisines": "array<string>",
    "diets": "array<string>",
    "nutrition": f"struct<nutrients: array<struct<name: string, amount: {RAW_AMOUNT_TYPE}>>>",
    "analyzedInstructions": "string",
    "extendedIngredients": "string",
}
INGREDIENT_FIELDS = {
    "id": "bigint",
    "nameClean": "string",
    "amount": "double",
    "unit": "string",
}
INSTRUCTION_GROUPS_TYPE = "array<struct<steps: array<struct<step: string>>>>"

# An axis is a search filter, a visit is one crawl run's pass over an axis, and a load is one ingestion
# of a recipe into bronze.
AXIS_KEY = ("cuisine", "diet")
VISIT_KEY = ("batch_id", "axis_seq")
PAGE_KEY = (*VISIT_KEY, "page_offset")
ATTEMPT_KEY = (*PAGE_KEY, "attempt")
RECORD_KEY = (*ATTEMPT_KEY, "item_index")
LOAD_KEY = ("recipe_id", "loaded_at")


class Table(NamedTuple):
    """The schema, keys and partitioning of a stored table.

    ``key`` is the primary key. If ``version_key`` is set, a load supersedes earlier rows with the same version key,
    such as all links of a recipe. ``partition_by`` lists the partition columns, and ``by_load_date`` partitions by
    the UTC date of ``loaded_at``.
    """

    columns: dict[str, str]
    key: tuple[str, ...]
    version_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    by_load_date: bool = False

    @property
    def ddl(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def stored_ddl(self) -> str:
        """The on-disk schema as a DDL string, including any ``larder.operators.versions`` columns."""
        return (
            f"{self.ddl}, load_number bigint, removed boolean"
            if self.version_key
            else self.ddl
        )


class Dimension(NamedTuple):
    """A silver dimension and the table that links recipes to it."""

    kind: str
    table: str
    links: str
    id_column: str
    name_column: str


CUISINE = Dimension(
    "cuisine", "dim_cuisines", "recipe_cuisines", "cuisine_id", "cuisine_name"
)
DIET = Dimension("diet", "dim_diets", "recipe_diets", "diet_id", "diet_name")
INGREDIENT = Dimension(
    "ingredient",
    "dim_ingredients",
    "recipe_ingredients",
    "ingredient_id",
    "ingredient_name",
)
DIMENSIONS = (CUISINE, DIET, INGREDIENT)
LINK_TABLES = tuple(dimension.links for dimension in DIMENSIONS)
SILVER_TABLES = (
    "silver_recipes",
    *(dimension.table for dimension in DIMENSIONS),
    *LINK_TABLES,
)


def _table(*column_ddls: str, **options) -> Table:
    return Table(
        dict(field.split(" ") for ddl in column_ddls for field in ddl.split(", ")),
        **options,
    )


def _versioned_table(*column_ddls: str, key: tuple[str, ...]) -> Table:
    return _table(*column_ddls, key=key, version_key=key)


def _link_table(dimension: Dimension, *extra_column_ddls: str) -> Table:
    key_ddl = f"recipe_id bigint, {dimension.id_column} bigint"
    return _table(
        key_ddl,
        *extra_column_ddls,
        key=("recipe_id", dimension.id_column),
        version_key=("recipe_id",),
    )


def _nutrient_columns_ddl(data_type: str, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{column} {data_type}" for column in NUTRIENT_COLUMNS)


_ATTEMPT_SCHEMA = "batch_id bigint, axis_seq int, page_offset int, attempt int"
_RAW_RECIPE_SCHEMA = (
    f"title string, cuisines string, diets string, {_nutrient_columns_ddl(RAW_AMOUNT_TYPE)}, "
    "instructions_raw string, extended_ingredients string"
)
_BRONZE_SCHEMA = (
    f"recipe_id bigint, {_RAW_RECIPE_SCHEMA}, "
    "cuisine_filter string, batch_id bigint, extracted_at timestamp, loaded_at timestamp"
)
_TOP_INGREDIENTS_TABLE = _table(
    "region string, ingredient_name string, recipe_count bigint, total_recipes bigint",
    f"frequency_pct {PERCENTAGE_TYPE}, rank bigint",
    key=("region", "rank"),
)
_REGION_MEANS_TABLE = _table(
    "region string, recipe_count bigint",
    _nutrient_columns_ddl(MEAN_TYPE, "avg_"),
    key=("region",),
)
_VERSION_SCHEMA = "recipe_id bigint, loaded_at timestamp, regions array<string>"

TABLES = {
    # Landing and crawl progress
    "api_responses": _table(
        _ATTEMPT_SCHEMA,
        "cuisine string, diet string, http_status int, fetched_at timestamp, body string",
        key=ATTEMPT_KEY,
    ),
    "last_landing": _table("folder string, file_format string", key=("folder",)),
    "landed_files": _versioned_table(
        "file string, size bigint, skipped_axes array<struct<cuisine:string,diet:string>>",
        key=("file",),
    ),
    "rejected_lines": _table("file string, line string", key=("file", "line")),
    "unsettled_runs": _table("batch_id bigint", key=("batch_id",)),
    "page_attempts": _table(
        _ATTEMPT_SCHEMA,
        "cuisine string, diet string, fetched_at timestamp, verdict string, result_count int",
        key=ATTEMPT_KEY,
    ),
    "page_yields": _table(
        _ATTEMPT_SCHEMA,
        "page_results bigint, without_id bigint, already_stored bigint",
        "new_written bigint, seen_before bigint",
        key=ATTEMPT_KEY,
    ),
    "completed_axes": _table(
        "cuisine string, diet string, completed_at timestamp, rows_written bigint",
        key=AXIS_KEY,
    ),
    "crawl_batches": _table(
        "batch_id bigint, started_at timestamp, finished_at timestamp, status string, rows_written bigint",
        key=("batch_id",),
    ),
    # Bronze
    "bronze_recipes": _table(_BRONZE_SCHEMA, key=LOAD_KEY, by_load_date=True),
    "compacted_folders": _table("folder string", key=("folder",)),
    "applied_edits": _table(
        "recipe_id bigint, loaded_at timestamp, changed_parts string", key=LOAD_KEY
    ),
    "withdrawn_loads": _table(_BRONZE_SCHEMA, key=LOAD_KEY),
    "rejected_records": _table(
        _ATTEMPT_SCHEMA,
        "item_index int, fetched_at timestamp",
        _RAW_RECIPE_SCHEMA,
        key=RECORD_KEY,
    ),
    "valid_loads": _table(_BRONZE_SCHEMA, key=LOAD_KEY),
    "rejected_loads": _table(
        _BRONZE_SCHEMA, "blank_title boolean, negative_nutrients string", key=LOAD_KEY
    ),
    # Silver
    "name_rules": _table(
        "rule_id bigint, rule_kind string, phrase string", key=("rule_id",)
    ),
    "silver_recipes": _versioned_table(
        "recipe_id bigint, title string, instructions_text string",
        _nutrient_columns_ddl(CLEAN_AMOUNT_TYPE),
        "updated_at timestamp, source_loaded_at timestamp",
        key=("recipe_id",),
    ),
    "dim_cuisines": _table(
        "cuisine_id bigint, cuisine_name string, region string", key=("cuisine_name",)
    ),
    "dim_diets": _table("diet_id bigint, diet_name string", key=("diet_name",)),
    "dim_ingredients": _table(
        "ingredient_id bigint, ingredient_name string", key=("ingredient_name",)
    ),
    "recipe_cuisines": _link_table(CUISINE),
    "recipe_diets": _link_table(DIET),
    "recipe_ingredients": _link_table(INGREDIENT, "amount double, unit string"),
    "rejected_links": _table(
        "dimension string, recipe_id bigint, member_id bigint, recipe_missing boolean, member_missing boolean",
        key=("dimension", "recipe_id", "member_id"),
    ),
    "load_marks": _table(
        "consumer string, last_loaded_at timestamp", key=("consumer",)
    ),
    "load_progress": _table(
        "batch_number bigint, rows_read bigint, rows_skipped bigint, recipes_inserted bigint, recipes_updated bigint",
        "cuisine_links bigint, diet_links bigint, ingredient_links bigint",
        "last_loaded_at timestamp, last_recipe_id bigint",
        key=("batch_number",),
    ),
    # Gold
    "recipe_region": _table(
        "recipe_id bigint, region string", key=("recipe_id", "region")
    ),
    "top_ingredients_by_region": _TOP_INGREDIENTS_TABLE,
    "top_recipes_by_nutrient": _table(
        f"nutrient string, recipe_id bigint, title string, nutrient_value {CLEAN_AMOUNT_TYPE}",
        "ingredients string, instructions_text string, rank bigint",
        key=("nutrient", "rank"),
    ),
    "diet_options_by_region": _table(
        "diet_name string, region string, recipe_count bigint, rank bigint",
        key=("diet_name", "rank"),
    ),
    "avg_nutrients_by_region": _REGION_MEANS_TABLE,
    "recipe_facts": _table(
        "recipe_id bigint, region string, title string",
        _nutrient_columns_ddl(CLEAN_AMOUNT_TYPE),
        "ingredient_count bigint, diet_count bigint, weight double",
        key=("recipe_id", "region"),
        partition_by=("region",),
    ),
    # Maintained by streaming queries
    "live_nutrient_versions": _versioned_table(
        _VERSION_SCHEMA, _nutrient_columns_ddl(CLEAN_AMOUNT_TYPE), key=("recipe_id",)
    ),
    "live_nutrient_totals": _table(
        "region string, recipe_count bigint",
        _nutrient_columns_ddl(AMOUNT_SUM_TYPE, "sum_"),
        _nutrient_columns_ddl("bigint", "count_"),
        key=("region",),
    ),
    "live_region_nutrients": _REGION_MEANS_TABLE,
    "live_ingredient_versions": _versioned_table(
        _VERSION_SCHEMA, "ingredients array<string>", key=("recipe_id",)
    ),
    "live_ingredient_totals": _table(
        "region string, ingredient_name string, recipe_count bigint",
        key=("region", "ingredient_name"),
    ),
    "live_top_ingredients": _TOP_INGREDIENTS_TABLE,
    "live_axis_progress": _versioned_table(
        "batch_id bigint, axis_seq int, records_read bigint, next_offset int, completed boolean",
        key=VISIT_KEY,
    ),
    "live_api_health": _versioned_table(
        "hour_start timestamp, attempts bigint, retries bigint, timeouts bigint",
        "rate_limited bigint, quota_stops bigint, other_errors bigint",
        key=("hour_start",),
    ),
    # Operations
    "run_log": _table(
        "stage string, started_at timestamp, finished_at timestamp, status string",
        "counts map<string,bigint>, error string",
        key=("stage", "started_at"),
    ),
}
