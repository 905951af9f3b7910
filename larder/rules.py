"""Ingredient name cleaning rules, applied by ``larder.functions.names``."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

# Rules are inlined as literals in the query plan, so the rule table must stay small.
MAX_RULES = 10_000


class Rule(NamedTuple):
    """A cleaning rule. Its phrase is matched literally, including leading and trailing spaces."""

    rule_id: int
    rule_kind: str
    phrase: str


@dataclass(frozen=True)
class NameRules:
    """Cleaning rules in the order they are applied.

    Supported kinds are ``strip_prefix`` (remove leading noise), ``cut_from`` (truncate at the phrase), and
    ``reject_start`` and ``reject_phrase`` (reject text that is not an ingredient). Other kinds are ignored.
    """

    rules: tuple[Rule, ...]

    @classmethod
    def from_phrases(cls, **phrases_by_kind: Iterable[str]) -> Self:
        """Build rules with sequential ids starting at 1, e.g. ``from_phrases(cut_from=[" to taste"])``."""
        pairs = [
            (kind, phrase)
            for kind, phrases in phrases_by_kind.items()
            for phrase in phrases
        ]
        return cls(
            tuple(Rule(rule_id, *pair) for rule_id, pair in enumerate(pairs, start=1))
        )

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> Self:
        """Load a ``name_rules`` table, raising ``ValueError`` if it has more than ``MAX_RULES`` rows."""
        rows = rules_df.select(*Rule._fields).limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"name_rules has more than {MAX_RULES} rows")
        return cls(tuple(sorted(Rule(*row) for row in rows)))

    def of_kind(self, kind: str) -> list[Rule]:
        """Return the rules of the given kind, in order."""
        return [rule for rule in self.rules if rule.rule_kind == kind]


# Common cooking notes, used when there is no name_rules table. suggest_name_rules finds source-specific rules.
DEFAULT_RULES = NameRules.from_phrases(
    strip_prefix=["a few ", "a little ", "a pinch of ", "some "],
    cut_from=[" to taste", " as needed", " for garnish", " (optional)"],
    reject_phrase=["see note"],
)
