"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.literals import literal_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Null, empty and blank texts, unusual whitespace, null and duplicate ids, and a duplicate row.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "Ünïcode stays together  日本語 \U0001f600 nul\x00byte"),
    (None, "a text without any id"),
    (None, None),
    (905, "one id with two texts"),
    (905, "the other text of that id"),
    (906, "the very same row twice"),
    (906, "the very same row twice"),
    (-7, "a negative id"),
]

# Names the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "size",
    "node",
    "row",
    "rate",
    "seed",
    "plan",
    "rank",
    "spans",
    "label",
    "salt",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near duplicate of the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    return literal_table(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
