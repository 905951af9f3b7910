"""User-configurable settings for cleaning bronze rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from larder.rules import NameRules
from larder.vocabulary import CUISINES_BY_REGION, UNIT_SPELLINGS


@dataclass(frozen=True)
class CleaningSettings:
    """Settings for the silver load. Omitted settings use their defaults.

    ``rules`` clean ingredient names and default to the warehouse's rules. ``whole_words`` restricts them to
    whole-word matches. ``units`` maps additional spellings to a canonical unit. ``regions`` adds or overrides
    cuisine-to-region mappings, and only applies to cuisines not yet in silver, e.g. during a backfill.
    """

    rules: NameRules | None = None
    whole_words: bool = False
    units: Mapping[str, str] = field(default_factory=dict, hash=False)
    regions: Mapping[str, str | None] = field(default_factory=dict, hash=False)

    @property
    def unit_of_spelling(self) -> dict[str, str]:
        """The default spelling-to-unit mapping, overridden by ``units``."""
        return {
            name: unit for unit, names in UNIT_SPELLINGS.items() for name in names
        } | dict(self.units)

    @property
    def region_of_cuisine(self) -> dict[str, str | None]:
        """The default cuisine-to-region mapping, overridden by ``regions``."""
        return {
            name: region
            for region, names in CUISINES_BY_REGION.items()
            for name in names
        } | dict(self.regions)


DEFAULT_CLEANING_SETTINGS = CleaningSettings()
