"""Rule-based cleaning of noisy ingredient names.

These steps run in order, and surrounding whitespace is trimmed after each:

1. Lowercase the name and remove double quotes.
2. Remove the first matching ``strip_prefix`` phrase from the start.
3. Truncate the name at each ``cut_from`` phrase, in rule order.
4. Reject it if it starts with a ``reject_start`` phrase or looks like a quantity or a note.
5. Drop trailing notes in brackets or after a dash.
6. Reject it if it contains a ``reject_phrase`` phrase or its length is out of range.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.binding import bind
from larder.functions.text import any_phrase_pattern, literal_pattern, matches, strip
from larder.rules import NameRules, Rule

MIN_NAME_LENGTH = 3
MAX_NAME_LENGTH = 60

# Patterns for text that is not an ingredient name.
REJECT_PATTERNS = {
    "leading_digit": r"\A\d",
    "range_fragment": r"\Ato\s+\d",
    "stray_letter": r"\A[a-z]\s",
    "equation": "=",
    "alternative": r"-or-|\s/\s",
    "inner_quantity": r"\s\d++\s*+(?:tbsp|tsp|cup|oz|ml|g|lb)",
}

# Trailing notes, in removal order. Consecutive parentheses are matched only from the first one, which keeps
# matching time linear in the length of the name.
TRAILING_NOTE_PATTERNS = (r"\[.*", r"\)(?<!\)\))\)*+\z", r"-\s.*", r"-\d++[a-z]*+\z")

# Enable Unicode character classes and DOTALL mode.
_FLAGS = "(?Us)"
# Java lookbehind operates on whole code points only if the pattern contains a supplementary (non-BMP) character.
_NOT_INSIDE_WORD = "(?!(?<=[\\p{L}\\p{Nd}\U00010000])[\\p{L}\\p{Nd}])"


def clean_name(
    raw_name: Column | str, rules: NameRules, whole_words: bool = False
) -> Column:
    """Return the cleaned name, or null if it is rejected.

    With ``whole_words``, ``cut_from`` and ``reject_phrase`` matches cannot start or end inside a word.
    """
    raw_name = F.col(raw_name) if isinstance(raw_name, str) else raw_name
    invalid_format_pattern = "|".join(
        [
            _build_prefix_pattern(rules.of_kind("reject_start")),
            *REJECT_PATTERNS.values(),
        ]
    )
    reject_phrase_pattern = _build_rules_pattern(
        rules.of_kind("reject_phrase"), whole_words
    )
    truncated = _strip_noise_phrases(
        _strip_prefix(_normalize_name(raw_name), rules), rules, whole_words
    )
    validated = bind(
        truncated,
        lambda name: F.when(~matches(name, _FLAGS + invalid_format_pattern), name),
    )
    cleaned = bind(
        _drop_trailing_notes(validated),
        lambda name: F.when(
            _has_plausible_length(name) & ~matches(name, reject_phrase_pattern), name
        ),
    )
    return F.when(_is_already_clean(raw_name, rules), raw_name).otherwise(cleaned)


def explain_name(raw_name: Column | str, rules: NameRules) -> Column:
    """Trace the cleaning of a name, returning a struct of the ``rule_ids`` that fire and any ``reject_reason``.

    Only the first matching rule of each reject kind fires, and names that are already rejected skip the
    ``reject_phrase`` rules.
    """
    cut_rules = rules.of_kind("cut_from")

    def apply_prefix_rule(name: Column) -> Column:
        prefix_rule_id = _first_match(
            name, rules.of_kind("strip_prefix"), at_start=True
        )
        return F.struct(
            _strip_prefix(name, rules).alias("name"),
            F.array(prefix_rule_id).alias("fired"),
        )

    def apply_cut_rule(state: Column, rule: Column) -> Column:
        next_state = F.struct(
            strip(_substring_before(state["name"], rule["phrase"])).alias("name"),
            F.array_append(state["fired"], rule["rule_id"]).alias("fired"),
        )
        return F.when(F.contains(state["name"], rule["phrase"]), next_state).otherwise(
            state
        )

    def apply_reject_rules(state: Column) -> Column:
        name = state["name"]
        final_name = _drop_trailing_notes(state["name"])
        start_rule_id = _first_match(name, rules.of_kind("reject_start"), at_start=True)
        pattern_reasons = [
            F.when(matches(name, _FLAGS + pattern), reason)
            for reason, pattern in REJECT_PATTERNS.items()
        ]
        early_reason = F.coalesce(
            F.when(start_rule_id.isNotNull(), "reject_start"), *pattern_reasons
        )
        phrase_rule_id = bind(
            final_name, lambda text: _first_match(text, rules.of_kind("reject_phrase"))
        )
        reject_rule_ids = F.array(
            start_rule_id, F.when(early_reason.isNull(), phrase_rule_id)
        )
        late_reason = F.when(phrase_rule_id.isNotNull(), "reject_phrase")
        late_reason = late_reason.when(~_has_plausible_length(final_name), "length")
        return F.struct(
            F.array_compact(F.concat(state["fired"], reject_rule_ids)).alias(
                "rule_ids"
            ),
            F.coalesce(early_reason, late_reason).alias("reject_reason"),
        )

    return F.aggregate(
        _rules_to_array(cut_rules),
        bind(_normalize_name(raw_name), apply_prefix_rule),
        apply_cut_rule,
        apply_reject_rules,
    )


def _is_already_clean(raw_name: Column, rules: NameRules) -> Column:
    """Check for the common fast path: plain lowercase words that match no rule need no cleaning."""
    prefix_pattern = _build_rules_pattern(
        rules.of_kind("strip_prefix") + rules.of_kind("reject_start")
    )
    substring_rules = rules.of_kind("cut_from") + rules.of_kind("reject_phrase")
    substring_pattern = _build_rules_pattern(
        [rule for rule in substring_rules if re.fullmatch("[a-z ]+", rule.phrase)]
    )
    plain_name_pattern = rf"\A(?!{prefix_pattern}|.? )[a-z ]{{{MIN_NAME_LENGTH},{MAX_NAME_LENGTH}}}+(?<! )\z"
    return matches(raw_name, plain_name_pattern) & ~matches(raw_name, substring_pattern)


def _normalize_name(raw_name: Column | str) -> Column:
    return strip(F.replace(F.lower(raw_name), F.lit('"')))


def _strip_prefix(name: Column, rules: NameRules) -> Column:
    ordered_alternation = "|".join(
        literal_pattern(rule.phrase) for rule in rules.of_kind("strip_prefix")
    )
    return strip(F.regexp_replace(name, rf"\A(?:{ordered_alternation})", ""))


def _strip_noise_phrases(name: Column, rules: NameRules, whole_words: bool) -> Column:
    """Apply ``cut_from`` rules in order. A single regex won't work, as one truncation can invalidate a later match."""
    cut_rules = rules.of_kind("cut_from")
    phrases = F.lit([rule.phrase for rule in cut_rules]).cast("array<string>")
    if not whole_words:
        return F.aggregate(
            phrases,
            name,
            lambda text, phrase: F.when(
                F.contains(text, phrase), strip(_substring_before(text, phrase))
            ).otherwise(text),
        )
    patterns = F.lit(
        [f"{_FLAGS}{_build_rules_pattern([rule], whole_words)}.*" for rule in cut_rules]
    ).cast("array<string>")
    return F.aggregate(
        F.arrays_zip(phrases.alias("phrase"), patterns.alias("pattern")),
        name,
        lambda text, rule: F.when(
            F.contains(text, rule["phrase"]),
            strip(F.regexp_replace(text, rule["pattern"], "")),
        ).otherwise(text),
    )


def _drop_trailing_notes(name: Column) -> Column:
    for pattern in TRAILING_NOTE_PATTERNS:
        name = strip(F.regexp_replace(name, _FLAGS + pattern, ""))
    return name


def _has_plausible_length(name: Column) -> Column:
    return F.length(name).between(MIN_NAME_LENGTH, MAX_NAME_LENGTH)


def _substring_before(text: Column, phrase: Column) -> Column:
    return F.left(text, F.position(phrase, text) - 1)


def _build_rules_pattern(rules: Sequence[Rule], whole_words: bool = False) -> str:
    boundary = _NOT_INSIDE_WORD if whole_words else ""
    return boundary + any_phrase_pattern([rule.phrase for rule in rules]) + boundary


def _build_prefix_pattern(rules: Sequence[Rule]) -> str:
    return r"\A" + _build_rules_pattern(rules)


def _rules_to_array(rules: Sequence[Rule]) -> Column:
    ids = F.lit([rule.rule_id for rule in rules]).cast("array<bigint>")
    phrases = F.lit([rule.phrase for rule in rules]).cast("array<string>")
    return F.arrays_zip(ids.alias("rule_id"), phrases.alias("phrase"))


def _first_match(name: Column, rules: Sequence[Rule], at_start: bool = False) -> Column:
    predicate = F.startswith if at_start else F.contains
    return F.get(
        F.filter(_rules_to_array(rules), lambda rule: predicate(name, rule["phrase"])),
        0,
    )["rule_id"]
