"""Configurable thresholds for the studies."""

from dataclasses import dataclass, replace

from marketlens.functions.conditions import validate_range
from marketlens.functions.dates import validate_year_range
from marketlens.listings.sample import SampleRules
from marketlens.listings.terms import PLAUSIBLE_UNIT_PRICES, STUDY_YEARS, TOWN_SHARE
from marketlens.purchases.terms import MIN_REGULAR_PURCHASES


@dataclass(frozen=True)
class Thresholds:
    """A complete threshold configuration. Invalid values raise `ValueError`."""

    years: tuple[int, int] = STUDY_YEARS
    unit_prices: tuple[int, int] = PLAUSIBLE_UNIT_PRICES
    town_share: float = TOWN_SHARE
    min_purchases: int = MIN_REGULAR_PURCHASES

    def __post_init__(self) -> None:
        validate_year_range(*self.years)
        validate_range("unit prices", *self.unit_prices)
        if not 0 < self.town_share <= 1:
            raise ValueError("The share of towns must lie above 0 and at most at 1")
        if self.min_purchases < 1:
            raise ValueError("A regular buyer must have at least one purchase")

    def applied_to(self, rules: SampleRules) -> SampleRules:
        """Return a copy of `rules` with this configuration's unit price range."""
        return replace(rules, unit_prices=self.unit_prices)
