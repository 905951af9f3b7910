"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

import re
from collections.abc import Hashable, Iterable
from typing import NamedTuple

from larder.rules import NameRules, Rule


class CleaningResult(NamedTuple):
    name: str | None
    fired: list[int]


def clean(raw_name: str, rules: NameRules, whole_words: bool = False) -> CleaningResult:
    """Clean one name by trying every rule at every position."""
    matched_rule_ids = []

    def match_rule(text: str, rule: Rule) -> int | None:
        is_anchored = rule.rule_kind in ("strip_prefix", "reject_start")
        for start in range(1 if is_anchored else len(text)):
            boundaries = (start, start + len(rule.phrase))
            splits_word = (
                whole_words
                and not is_anchored
                and any(_is_inside_word(text, pos) for pos in boundaries)
            )
            if text.startswith(rule.phrase, start) and not splits_word:
                matched_rule_ids.append(rule.rule_id)
                return start
        return None

    def find_first_match(text: str, kind: str) -> str:
        return next(
            (
                rule.phrase
                for rule in rules.of_kind(kind)
                if match_rule(text, rule) is not None
            ),
            "",
        )

    text = "".join(char for char in raw_name.lower() if char != '"').strip()
    text = text.removeprefix(find_first_match(text, "strip_prefix")).strip()
    for rule in rules.of_kind("cut_from"):
        text = text[: match_rule(text, rule)].strip()

    normalized = "".join(
        " " if c.isspace() else "0" if c.isdecimal() else c for c in text
    )
    malformed = re.search(
        r"^(0|to +0|[a-z] )|=|-or-| / | 0+ *(tbsp|tsp|cup|oz|ml|g|lb)", normalized
    )
    if find_first_match(text, "reject_start") or malformed:
        return CleaningResult(None, matched_rule_ids)

    text = text.partition("[")[0].strip().rstrip(")").strip()
    for note_pattern in (r"-\s", r"-\d+[a-z]*\Z"):
        text = re.split(note_pattern, text)[0].strip()
    is_valid = not find_first_match(text, "reject_phrase") and len(text) in range(3, 61)
    return CleaningResult(text if is_valid else None, matched_rule_ids)


def _is_inside_word(text: str, position: int) -> bool:
    return 0 < position < len(text) and all(
        c.isalpha() or c.isdecimal() for c in text[position - 1 : position + 1]
    )


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node[endpoint] for endpoint in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node
