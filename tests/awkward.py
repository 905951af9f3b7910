"""A small snapshot covering the edge cases that the tables allow.

All data is synthetic, including the deliberately malformed JSON and the noisy names.
"""

import json
import math
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path
from random import Random

from larder.vocabulary import NUTRIENTS
from tests.support import day, load, response, write_snapshot

RECIPE_IDS = [-(2**63) + 1, -7, -5, 0, *range(1, 90), 2**53 + 1, 2**63 - 1]
TITLES = [
    "Crisp Garlic",
    " crisp  GARLIC\t",
    "Garlic-skewers 2",
    "Crème brûlée",
    "\U0001f372 Stew",
    "Stew",
    "～ Stew",
]
BLANKS = [None, "", " ", "　\n"]
TAGS = [
    "thai",
    " THAI",
    "Greek",
    "italian",
    "tex-MEX",
    "Nordic",
    "Jewish",
    "crème",
    "Atlantis",
    "",
    " ",
]
DIETS = ["vegan", " Vegan", "vegetarian", "gluten free", "GLUTEN  free", "Épuré", ""]
AMOUNTS = [None, 0, -0.05, 0.15, 0.25, 2.25, 2.35, 19.95, 20, 30, 30.05, 450.5, 99999]
UNITS = [
    None,
    "",
    " ",
    "T",
    "t",
    "TB",
    "tbsps",
    "Tbsps",
    " cup\t",
    " mL",
    "Fluid Ounces",
    "Pinch",
]
NAMES = [
    "salt",
    "sea salt",
    "onion",
    "onions",
    "union",
    "garlic",
    "garlik",
    "tomato",
    "rice",
    "egg",
    "eggplant",
    "egg yolk",
    "rye-bread",
    "beef",
    "milk",
    "crème",
    "creme",
    "\U0001f345 tomato",
    "～ tomato",
    "some rice",
    "some some rice",
    "rice to taste",
    "2 eggs",
    "pork assorted",
]
NOISE_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    " {} ",
    '"{}"',
    "some {}",
    "some more {}",
    "(opt.) {}",
    "{} to taste",
    "{} as is",
    "{} asparagus",
    "{} cut in strips",
    "{} [a\nnote]",
    "{} (red))",
    "{}- note",
    "{}-500g",
    "٣ {}",
    "to 8 {}",
    "f {}",
    "{} / ham",
    "{} 2 green",
    "see {}",
    "{} and stir",
    "{} ice and",
    "{}\\E.*",
    "x" * 58 + "{}",
]
RULES = [
    ("strip_prefix", "some "),
    ("strip_prefix", "some more "),
    ("strip_prefix", "(opt.) "),
    ("cut_from", " strips"),
    ("cut_from", " cut in strips"),
    ("cut_from", " to taste"),
    ("cut_from", " as"),
    ("cut_from", "\\e.*"),
    ("cut_from", "\\E"),
    ("reject_start", "see"),
    ("reject_start", "see "),
    ("reject_phrase", "cut in"),
    ("reject_phrase", "ice a"),
    ("reject_phrase", "and stir"),
    ("reject_phrase", "\\E|o"),
    ("retired", "rice"),
]
CUISINES = [
    (1, "Thai", "Asia"),
    (2, "Greek", "South/East: 100%"),
    (3, "Italian", "South/East: 100%"),
    (4, "Jewish", None),
    (5, "Tex-Mex", ""),
    (6, "Crème", "007"),
    (8, "French", "asia"),
]
STORED_DIETS = [
    (1, "vegan"),
    (4, "vegetarian"),
    (7, "gluten free"),
    (10, "Vegan"),
    (13, "unused"),
]


def write_edge_case_snapshot(folder: Path, seed: int = 0) -> str:
    """Write the snapshot and return its folder."""
    rng = Random(seed)
    silver_ids = rng.sample(RECIPE_IDS, 75)
    linked_ids = rng.sample(RECIPE_IDS, 85)
    return write_snapshot(
        folder,
        api_responses=_with_duplicates(rng, _make_responses(rng)),
        bronze_recipes=_with_duplicates(rng, _make_loads(rng)),
        completed_axes=[
            ("Thai", "__none__", day(0), 3),
            ("greek", "vegan", day(0), None),
        ],
        crawl_batches=[
            (1, day(0), None, "running", None),
            (2, day(0), day(20), "success", 12),
            (3, day(0), None, "Running", None),
            (9, day(0), day(1), "success", 0),
        ],
        name_rules=[(index * 10 - 30, *rule) for index, rule in enumerate(RULES)][::-1],
        silver_recipes=[
            _make_silver_recipe(rng, recipe_id) for recipe_id in silver_ids
        ],
        dim_cuisines=CUISINES,
        dim_diets=STORED_DIETS,
        dim_ingredients=list(enumerate(NAMES, start=-2)),
        # Each dimension's next id (its maximum id + 1) appears as an orphan foreign key.
        recipe_cuisines=_make_tag_links(rng, linked_ids, range(1, 10), most=3),
        recipe_diets=_make_tag_links(rng, linked_ids, [1, 4, 7, 10, 14], most=4),
        recipe_ingredients=[
            link
            for recipe_id in linked_ids
            for link in _make_ingredient_links(rng, recipe_id)
        ],
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def _make_tag_links(
    rng: Random, recipe_ids: list[int], tag_ids: Sequence[int], most: int
) -> list[tuple]:
    links = [
        (r, tag_id)
        for r in recipe_ids
        for tag_id in rng.sample(tag_ids, rng.randint(0, most))
    ]
    return links + links[::7]


def _maybe_corrupt(rng: Random, text: str) -> str | None:
    corrupt_values = [
        None,
        "",
        "null",
        "[]",
        "back soon",
        text[: len(text) // 2],
        text + " x",
        text.replace('"', "'"),
    ]
    return rng.choice(corrupt_values) if rng.random() < 0.12 else text


def _make_ingredient_items(rng: Random) -> list:
    items = [
        {
            "id": rng.choice([None, 0, -3, 5, 5, 5, 5, 5]),
            "nameClean": (
                rng.choice(NOISE_TEMPLATES).format(rng.choice(NAMES))
                if rng.random() < 0.95
                else None
            ),
            "amount": rng.choice([None, 0, 0.5, 3]),
            "unit": rng.choice(UNITS),
            "aisle": {"nested": ["kept"]},
        }
        for _ in range(rng.randrange(9))
    ]
    return items + rng.choice([[], [], [None], [{}], [7]])


def _make_instruction_groups(rng: Random) -> list:
    steps = [
        {"step": " Chop. "},
        {"step": "Fry  it."},
        {"step": " "},
        {"step": None},
        {},
        None,
    ]
    groups = [
        {"steps": rng.choices(steps, k=3)},
        {"steps": rng.choices(steps, k=2)},
        {"steps": None},
        None,
    ]
    return rng.sample(groups, rng.randrange(5))


def _make_loads(rng: Random) -> list[dict]:
    timestamps = [
        day(-1),
        day(0),
        day(0) + timedelta(microseconds=1),
        day(10),
        day(45),
        day(46),
        day(60),
    ]
    return [
        load(
            recipe_id,
            loaded_at,
            title=rng.choice(
                BLANKS
                if rng.random() < 0.1
                else TITLES[:2] if recipe_id % 2 else TITLES
            ),
            cuisines=rng.choice([None, *[",".join(rng.choices(TAGS, k=3))] * 4]),
            diets=rng.choice([None, ", ".join(rng.choices(DIETS, k=3))]),
            extended_ingredients=_maybe_corrupt(
                rng, json.dumps(_make_ingredient_items(rng))
            ),
            instructions_raw=_maybe_corrupt(
                rng, json.dumps(_make_instruction_groups(rng))
            ),
            batch_id=rng.randrange(1, 5),
            cuisine_filter=rng.choice([None, "Thai"]),
            extracted_at=rng.choice([None, day(-2)]),
            protein_g=rng.choice([2.25, 2.2, 2.2, 2.2, None, -0.051]),
            iron_mg=rng.choice(AMOUNTS) if recipe_id % 3 else None,
        )
        for recipe_id in rng.sample(RECIPE_IDS, 60)
        for loaded_at in rng.sample(timestamps, rng.choice([1, 1, 2, 3, 7]))
    ]


def _make_document(rng: Random) -> dict | None:
    names = [
        rng.choice([name, name.upper(), f" {name}", None])
        for _, _, name in NUTRIENTS * 2
    ]
    document = {
        "id": rng.choice([*RECIPE_IDS, *range(100, 140), None]),
        "title": rng.choice(TITLES + BLANKS),
        "cuisines": rng.choices([*TAGS, None], k=rng.randrange(3)),
        "diets": rng.choice([None, [None], [""], ["vegan", "a, b"]]),
        "nutrition": {
            "nutrients": [
                {"name": name, "amount": rng.choice(AMOUNTS)} for name in names
            ]
        },
        "analyzedInstructions": rng.choice([None, _make_instruction_groups(rng)]),
        "extendedIngredients": _make_ingredient_items(rng),
        rng.choice(["Title", "a.b", "", "rating"]): rng.choice(
            ["4", 4, 4.5, 1e40, True, None, [], {}]
        ),
    }
    sampled_fields = {
        key: value for key, value in document.items() if rng.random() < 0.95
    }
    return sampled_fields if rng.random() < 0.98 else None


def _make_responses(rng: Random) -> list[dict]:
    full_page = [{"id": recipe_id} for recipe_id in range(1000, 1100)]
    rows = [
        response(9, full_page, page_offset=offset, batch_id=5)
        for offset in range(0, 1100, 100)
    ]
    for batch_id, axis_seq in [
        (b, a)
        for b in (1, 2, 3, 4, 6, 7, 8)
        for a in rng.sample(range(1, 9), b % 4 + 1)
    ]:
        axis = {
            "cuisine": rng.choice([None, "", "Thai", "Greek", "Irish"]),
            "diet": rng.choice([None, "vegan"]),
        }
        for page_offset in rng.choice(
            [[0], [0, 100], [0, 100, 200], [0, 50, 200], [100]]
        ):
            for attempt in rng.choice([[1], [1], [1, 2], [1, 2, 3], [2, 3, 4, 5], [3]]):
                results = [
                    _make_document(rng) for _ in range(rng.choice([0, 1, 5, 12]))
                ]
                page = {
                    "results": rng.choice(
                        [results, [*results, 7, "text", []], results + full_page, None]
                    )
                }
                page |= rng.choice(
                    [{}, {}, {}, {"code": 200}, {"code": None}, {"code": 401}]
                )
                rows.append(
                    response(
                        axis_seq,
                        page_offset=page_offset,
                        attempt=attempt,
                        batch_id=batch_id,
                        http_status=rng.choice(
                            [*[200] * 10, 304, None, 400, 402, 429, 503]
                        ),
                        fetched_at=day(rng.choice([98, 99, 99 - 1e-9, 99.03, 100.5])),
                        body=_maybe_corrupt(rng, json.dumps(page, ensure_ascii=False)),
                        **axis,
                    )
                )
    return rows


def _make_silver_recipe(rng: Random, recipe_id: int) -> tuple:
    typical = [None, *[0, 0.1, 2.2, 20, 20, 30, 30.1, 45.5] * 2, 99999]
    outliers = [-0.1, -30.1, 9999999999999.9]
    amounts = [rng.choice(typical * 3 + outliers) for _ in NUTRIENTS]
    instructions = rng.choice(
        [None, "", "Crisp the garlic; GARLIC again.", "garlic2 skewers " * 3000]
    )
    return (
        recipe_id,
        rng.choice(TITLES),
        instructions,
        *amounts,
        rng.choice([None, day(-2), day(-1), day(0)]),
    )


def _make_ingredient_links(rng: Random, recipe_id: int) -> list[tuple]:
    ids = range(-2, len(NAMES) - 1)
    base_ids = rng.choice(
        [
            [-2, 0, 3, 5, 6],
            [-2, 0, 3, 5, 6],
            [-2, 7, 8, 10, 11, 12, 13, 15, 16],
            [17, 6],
            [],
        ]
    )
    selected_ids = {*base_ids, *rng.sample(ids, rng.choice([0, 0, 1, 1, 2, 6]))}
    amounts = [None, 0.0, -1.0, 0.5, 1.0, 2.0, 1e6, math.inf, math.nan]
    return [
        (recipe_id, i, rng.choice(amounts), rng.choice([None, "g", "G", ""]))
        for i in sorted(selected_ids)
    ]
