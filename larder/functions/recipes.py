"""Column expressions for bronze rows: validation, tags, units, instructions and ingredients."""

import json
from collections.abc import Callable
from functools import cache, lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.binding import bind
from larder.functions.documents import pruned_array_schema, parse_array
from larder.functions.names import clean_name
from larder.functions.numbers import clean_amount
from larder.functions.text import empty_to_null, strip, title_case
from larder.schemas import INGREDIENT_FIELDS, INSTRUCTION_GROUPS_TYPE
from larder.settings import DEFAULT_CLEANING_SETTINGS, CleaningSettings
from larder.vocabulary import NUTRIENT_COLUMNS


def has_blank_title() -> Column:
    """Check whether the title is null, empty or only whitespace."""
    return F.coalesce(strip("title") == "", F.lit(True))


@cache
def negative_nutrients() -> Column:
    """Return the comma-separated names of nutrient columns that are negative after rounding, or null if none are."""
    names = [F.when(clean_amount(column) < 0, column) for column in NUTRIENT_COLUMNS]
    return empty_to_null(F.concat_ws(", ", *names))


def has_missing_nutrient() -> Column:
    """Check whether any of the eight nutrients is null."""
    return F.greatest(*map(F.isnull, NUTRIENT_COLUMNS))


@cache
def is_valid() -> Column:
    """Check whether a row is valid for silver: it has a title and no negative nutrient. Never returns null."""
    min_amount = clean_amount(F.least(*NUTRIENT_COLUMNS))
    return ~has_blank_title() & F.coalesce(min_amount >= 0, F.lit(True))


@cache
def clean_nutrients() -> tuple[Column, ...]:
    """Return the eight nutrient columns, rounded and cast to the silver schema."""
    return tuple(clean_amount(column).alias(column) for column in NUTRIENT_COLUMNS)


@cache
def cuisine_tags(tags: str = "cuisines") -> Column:
    """Split a comma-separated list into distinct title-case tags, preserving order."""
    return _parse_tags(tags, title_case)


@cache
def diet_tags(tags: str = "diets") -> Column:
    """Split a comma-separated list into distinct lowercase tags, preserving order."""
    return _parse_tags(tags, F.lower)


def _parse_tags(tags: str, normalize_case: Callable[[Column], Column]) -> Column:
    raw_tags = F.split(F.coalesce(tags, F.lit("")), ",")
    return F.array_distinct(
        F.array_remove(
            F.transform(raw_tags, lambda tag: normalize_case(strip(tag))), ""
        )
    )


def normalize_unit(
    raw_unit: Column | str, settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS
) -> Column:
    """Map a unit to its standard abbreviation. Unknown units are lowercased, and blank units become null."""
    unit_map = F.from_json(
        F.lit(json.dumps(settings.unit_of_spelling)), "map<string, string>"
    )

    def look_up_unit(text: Column) -> Column:
        lowercased = F.lower(text)
        normalized = F.coalesce(
            F.try_element_at(unit_map, text),
            F.try_element_at(unit_map, lowercased),
            lowercased,
        )
        return F.when(text != "", normalized)

    return bind(strip(raw_unit), look_up_unit)


def parse_instruction_groups() -> Column:
    """Parse ``instructions_raw``, returning null if it is not a valid JSON array."""
    return parse_array("instructions_raw", INSTRUCTION_GROUPS_TYPE)


@cache
def instruction_steps() -> Column:
    """Return the trimmed, non-empty steps from all groups, in order. Malformed JSON yields an empty array."""
    steps = F.flatten(F.array_compact(parse_instruction_groups()["steps"]))
    texts = F.filter(
        F.transform(steps, lambda step: strip(step["step"])), lambda text: text != ""
    )
    return F.coalesce(texts, F.array())


def instructions_text(steps: Column | str) -> Column:
    """Join the steps into a single string, or return null if there are none."""
    return bind(F.array_join(steps, " "), empty_to_null)


@cache
def ingredient_items(*fields: str) -> Column:
    """Parse the given fields from ``extended_ingredients``, returning null if it is not a valid JSON array."""
    return parse_array(
        "extended_ingredients", pruned_array_schema(INGREDIENT_FIELDS, fields)
    )


def is_recognized(item: Column) -> Column:
    """Check whether the source recognizes an ingredient item. Unrecognized items have a zero or null id."""
    return F.coalesce(item["id"], F.lit(0)) != 0


def recognized_items(*fields: str) -> Column:
    """Return the ingredient items recognized by the source, with their id and the given fields."""
    return F.filter(ingredient_items("id", *fields), is_recognized)


@lru_cache(maxsize=1)
def clean_ingredients(settings: CleaningSettings) -> Column:
    """Return structs of ``ingredient_name``, ``amount`` and ``unit``, keeping the first item per cleaned name.

    Sorting the array makes duplicates adjacent, so deduplication needs no shuffle and stays cheap for long lists.
    """
    cleaned = F.transform(
        recognized_items("nameClean", "amount", "unit"),
        lambda item, position: F.struct(
            _clean_item_name(item, settings).alias("name"),
            position.alias("position"),
            item.alias("item"),
        ),
    )

    def deduplicate_by_name(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: entry["name"].isNotNull()
            & ~entry["name"].eqNullSafe(F.get(entries, index - 1)["name"]),
        )

    return F.transform(
        bind(F.sort_array(cleaned), deduplicate_by_name),
        lambda entry: F.struct(
            entry["name"].alias("ingredient_name"),
            entry["item"]["amount"].alias("amount"),
            normalize_unit(entry["item"]["unit"], settings).alias("unit"),
        ),
    )


@lru_cache(maxsize=1)
def clean_ingredient_names(settings: CleaningSettings) -> Column:
    """Return only the names from ``clean_ingredients``, as a non-null array."""
    names = F.transform(
        recognized_items("nameClean"), lambda item: _clean_item_name(item, settings)
    )
    return F.coalesce(F.array_distinct(F.array_compact(names)), F.array())


def _clean_item_name(item: Column, settings: CleaningSettings) -> Column:
    return clean_name(item["nameClean"], settings.rules, settings.whole_words)
