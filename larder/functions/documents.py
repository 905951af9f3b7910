"""JSON parsing for API response bodies and the recipe documents they contain."""

from collections.abc import Iterable, Mapping
from functools import cache
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.binding import bind
from larder.functions.text import join_with_commas
from larder.schemas import DOCUMENT_FIELDS
from larder.vocabulary import NUTRIENTS, Nutrient

HTTP_OK = 200
HTTP_MIN_ERROR_STATUS = 400
HTTP_QUOTA_EXCEEDED = 402
HTTP_RATE_LIMITED = 429

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_END_MARKER = uuid4().hex


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null unless the entire text is valid JSON of that type.

    Plain ``from_json`` ignores trailing text and accepts a single object as an array. Here the text is parsed as the
    first entry of a map whose next key must be a random sentinel, which rules out trailing content. A type mismatch
    within valid JSON nulls only the affected field.
    """
    wrapped = F.concat(
        F.lit('{"entries":{"value":'), text, F.lit(f',"{_END_MARKER}":null}}}}')
    )
    parsed = F.from_json(
        wrapped,
        f"entries map<string, {data_type}>, flawed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        is_complete = F.map_keys(result["entries"]) == F.lit(["value", _END_MARKER])
        is_well_formed = result["flawed"].isNull() | F.try_parse_json(text).isNotNull()
        return F.when(is_complete & is_well_formed, result["entries"]["value"])

    return bind(parsed, extract_if_valid)


def parse_array(text: Column | str, array_type: str) -> Column:
    """Parse a JSON array of objects, or return null if it is not a valid array. Non-object elements become null."""
    return F.coalesce(
        parse_json(text, array_type),
        _parse_elements(parse_json(text, "array<string>"), array_type),
    )


def _parse_elements(elements: Column, array_type: str) -> Column:
    """Parse each element's JSON separately, since Spark nulls the whole array if any element is not an object."""
    return F.transform(
        elements,
        lambda text: F.get(F.from_json(F.format_string("[%s]", text), array_type), 0),
    )


def pruned_array_schema(field_types: Mapping[str, str], fields: Iterable[str]) -> str:
    """Return the DDL schema for an array of structs with only the given fields. The parser skips all others."""
    return f"array<struct<{', '.join(f'{field}: {field_types[field]}' for field in fields)}>>"


def pruned_documents_schema(*fields: str) -> str:
    """Return the DDL schema for a page's results, pruned to the given document fields."""
    return pruned_array_schema(DOCUMENT_FIELDS, fields)


@cache
def response_page(results_type: str) -> Column:
    """Parse a response row into a struct of ``verdict``, ``result_count`` and ``results``.

    The verdict is ``ok``, ``quota`` or ``api_error``, or null if the attempt is inconclusive and can be
    retried. Only an ``ok`` response has results and a count.
    """
    status = F.col("http_status")
    body = F.when(
        status < HTTP_MIN_ERROR_STATUS,
        parse_json("body", f"struct<code: string, results: {results_type}>"),
    )
    raw_results = F.from_json("body", "results array<string>")["results"]

    def classify_response(page: Column) -> Column:
        code = page["code"]
        results = F.coalesce(
            page["results"], _parse_elements(raw_results, results_type)
        )
        is_ok = page.isNotNull() & (
            code.isNull() | code.try_cast("double").eqNullSafe(HTTP_OK)
        )
        verdict = F.when(status == HTTP_QUOTA_EXCEEDED, "quota").when(is_ok, "ok")
        return F.struct(
            verdict.when(page.isNotNull(), "api_error").alias("verdict"),
            F.when(is_ok, F.coalesce(F.array_size(results), F.lit(0))).alias(
                "result_count"
            ),
            F.when(is_ok, results).alias("results"),
        )

    return bind(body, classify_response)


def nutrient_amounts(document: Column) -> Column:
    """Return a struct of the eight nutrient amounts, each from the first case-insensitive name match, even if null."""
    entries = document["nutrition"]["nutrients"]

    def get_amount(names: Column, nutrient: Nutrient) -> Column:
        index = F.array_position(names, nutrient.source_name.lower()).cast("int") - 1
        return F.get(entries, index)["amount"].alias(nutrient.column)

    lower_names = F.transform(entries, lambda entry: F.lower(entry["name"]))
    return bind(
        lower_names,
        lambda names: F.struct(
            *(get_amount(names, nutrient) for nutrient in NUTRIENTS)
        ),
    )


@cache
def flat_recipe(column: str) -> tuple[Column, ...]:
    """Flatten a recipe document into bronze columns, excluding lineage and keeping ``nutrients`` as a struct."""
    document = F.col(column)
    return (
        document["id"].alias("recipe_id"),
        document["title"].alias("title"),
        join_with_commas(document["cuisines"]).alias("cuisines"),
        join_with_commas(document["diets"]).alias("diets"),
        nutrient_amounts(document).alias("nutrients"),
        F.coalesce(document["analyzedInstructions"], F.lit("[]")).alias(
            "instructions_raw"
        ),
        F.coalesce(document["extendedIngredients"], F.lit("[]")).alias(
            "extended_ingredients"
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    type_names = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    lookup = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    outer_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    # Schema inference is expensive for long arrays, so detect non-empty arrays by their first element.
    has_elements = F.try_variant_get(value, "$[0]", "variant").isNotNull()
    return F.coalesce(
        F.when(has_elements, "array"),
        F.try_element_at(lookup, outer_type),
        F.lit("number"),
    )
