"""The fixed terms of the domain: nutrients, cuisines, diets, units and the shape of a crawl."""

from typing import NamedTuple


class Nutrient(NamedTuple):
    """A nutrient's table column, its label in reports, and its name in a source document."""

    column: str
    label: str
    source_name: str


NUTRIENTS = (
    Nutrient("calories_kcal", "calories", "Calories"),
    Nutrient("protein_g", "protein", "Protein"),
    Nutrient("fat_g", "fat", "Fat"),
    Nutrient("carbs_g", "carbs", "Carbohydrates"),
    Nutrient("fiber_g", "fiber", "Fiber"),
    Nutrient("sugar_g", "sugar", "Sugar"),
    Nutrient("sodium_mg", "sodium", "Sodium"),
    Nutrient("iron_mg", "iron", "Iron"),
)
NUTRIENT_COLUMNS = tuple(nutrient.column for nutrient in NUTRIENTS)

# The standard cuisines by world region. One cuisine belongs to no region.
CUISINES_BY_REGION = {
    "Africa": ("African",),
    "Asia": ("Asian", "Chinese", "Indian", "Japanese", "Korean", "Thai", "Vietnamese"),
    "Caribbean": ("Caribbean",),
    "Europe": ("British", "Eastern European", "European", "German", "Irish", "Nordic"),
    "Latin America": ("Latin American", "Mexican"),
    "Mediterranean": ("French", "Greek", "Italian", "Mediterranean", "Spanish"),
    "Middle East": ("Middle Eastern",),
    "North America": ("American", "Cajun", "Southern"),
    None: ("Jewish",),
}

# Search filters, in crawl order.
CRAWL_CUISINES = (
    "African",
    "Asian",
    "American",
    "British",
    "Cajun",
    "Caribbean",
    "Chinese",
    "Eastern European",
    "European",
    "French",
    "German",
    "Greek",
    "Indian",
    "Irish",
    "Italian",
    "Japanese",
    "Jewish",
    "Korean",
    "Latin American",
    "Mediterranean",
    "Mexican",
    "Middle Eastern",
    "Nordic",
    "Southern",
    "Spanish",
    "Thai",
    "Vietnamese",
)
CRAWL_DIETS = (
    "gluten free",
    "ketogenic",
    "vegetarian",
    "vegan",
    "pescetarian",
    "paleo",
    "whole30",
)

# The source API returns at most ten pages of 100 results per search.
PAGE_SIZE = 100
PAGE_OFFSETS = tuple(range(0, 10 * PAGE_SIZE, PAGE_SIZE))
MAX_ATTEMPTS = 3

# Canonical units and their aliases. Case matters: T is a tablespoon and t is a teaspoon.
UNIT_SPELLINGS = {
    "tbsp": ("T", "Tbsp", "Tbsps", "tb", "tablespoon", "tablespoons"),
    "tsp": ("t", "teaspoon", "teaspoons"),
    "cups": ("c", "C", "cup"),
    "g": ("gram", "grams"),
    "kg": ("kilogram", "kilograms"),
    "oz": ("ounce", "ounces"),
    "fl oz": ("fluid ounce", "fluid ounces"),
    "lb": ("lbs", "pound", "pounds"),
    "ml": ("mL", "milliliter", "milliliters", "millilitre", "millilitres"),
    "l": ("L", "liter", "liters", "litre", "litres"),
    "pt": ("pint", "pints"),
    "qt": ("quart", "quarts"),
    "gal": ("gallon", "gallons"),
}

# Ingredients too common to be informative.
STAPLES = ("salt",)

# Words in an ingredient name that make it incompatible with a diet.
_MEAT_AND_FISH = (
    "beef",
    "pork",
    "lamb",
    "chicken",
    "bacon",
    "ham",
    "fish",
    "salmon",
    "prawns",
)
FORBIDDEN_WORDS = {
    "vegetarian": _MEAT_AND_FISH,
    "vegan": (*_MEAT_AND_FISH, "egg", "honey", "cheese", "butter", "yogurt"),
    "gluten free": ("bread", "pasta", "barley", "rye", "couscous"),
}

# Sentinels for non-nullable key columns: one for a missing value, and one for a rollup over all values.
NULL_SENTINEL = "__none__"
ALL = "__all__"
