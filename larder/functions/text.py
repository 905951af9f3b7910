"""Unicode-aware text expressions. Spark's ``trim`` only strips spaces, and ``initcap`` only splits on spaces."""

from collections.abc import Collection, Iterable
from itertools import groupby, islice
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
LETTERS = r"\p{L}+"
LETTERS_OR_DIGITS = r"[\p{L}\p{Nd}]+"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return F.lower(strip(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"(?U)\s+", " ")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def title_case(text: Column | str) -> Column:
    """Convert to title case, treating any non-letter as a word boundary: tex-MEX becomes Tex-Mex."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = F.transform(
        tokens,
        lambda token: F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        ),
    )
    return F.array_join(capitalized, "")


def words(text: Column | str, pattern: str = LETTERS) -> Column:
    """Extract and lowercase all matches of ``pattern``. Matching runs first because lowercasing can add non-letters."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0), lambda word: F.lower(word)
    )


def join_with_commas(values: Column) -> Column:
    """Join an array's non-null elements with a comma and a space, or return null if there are none."""
    return F.when(F.size(F.array_compact(values)) > 0, F.array_join(values, ", "))


def matches(text: Column, pattern: str) -> Column:
    """Test for a regex match. Avoids ``rlike``, which inside a lambda re-decodes a long pattern for every value."""
    return F.regexp_instr(text, F.lit(pattern)) > 0


def literal_pattern(phrase: str) -> str:
    """Escape ``phrase`` for literal matching in a Java regex."""
    return r"\Q" + phrase.replace(r"\E", r"\E\\E\Q") + r"\E"


def any_phrase_pattern(phrases: Collection[str]) -> str:
    """Build a Java regex that matches any of the literal phrases, with no guaranteed precedence.

    Java tries alternatives sequentially at every position. To limit that cost, the pattern prefilters with a
    lookahead on the next two characters, then matches against a trie of the phrases.
    """
    if not phrases:
        return "(?!)"
    leading_chars = islice(zip(*phrases, strict=False), 2)
    char_classes = "".join(
        f"[{literal_pattern(''.join(sorted(set(chars))))}]" for chars in leading_chars
    )
    return f"(?={char_classes}){_build_trie_pattern(phrases)}"


def _build_trie_pattern(phrases: Iterable[str]) -> str:
    branches = []
    for _, group in groupby(sorted(set(phrases)), key=lambda phrase: phrase[:1]):
        group_phrases = list(group)
        prefix = commonprefix(group_phrases)
        suffix_pattern = (
            _build_trie_pattern(phrase.removeprefix(prefix) for phrase in group_phrases)
            if len(group_phrases) > 1
            else ""
        )
        branches.append(literal_pattern(prefix) + suffix_pattern)
    return f"(?:{'|'.join(branches)})"
