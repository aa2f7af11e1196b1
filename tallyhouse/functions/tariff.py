"""Vote pricing rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.columns import all_of
from tallyhouse.functions.votes import BROADCAST_MODES, JURY, SOCIAL_MODES
from tallyhouse.schemas import PRICE


@dataclass(frozen=True)
class PricingRule:
    """A price and the votes it applies to. A condition left as ``None`` matches any vote."""

    price: Decimal
    category: int | None = None
    years: tuple[int, int] | None = None
    modes: tuple[str, ...] | None = None

    def applies(self) -> Column:
        conditions = []
        if self.category is not None:
            conditions.append(col("vote_category") == self.category)
        if self.years is not None:
            conditions.append(col("edition_year").between(*self.years))
        if self.modes is not None:
            conditions.append(col("vote_mode").isin(*self.modes))
        return all_of(conditions)


Tariff = Sequence[PricingRule]

# Current prices. Jury votes are free; all other votes are priced by edition and mode.
TARIFF: Tariff = (
    PricingRule(Decimal("0.00"), category=JURY),
    PricingRule(Decimal("0.20"), years=(2013, 2015), modes=SOCIAL_MODES),
    PricingRule(Decimal("0.50"), years=(2013, 2015), modes=BROADCAST_MODES),
    PricingRule(Decimal("0.50"), years=(2016, 2022), modes=SOCIAL_MODES),
    PricingRule(Decimal("1.00"), years=(2016, 2022), modes=BROADCAST_MODES),
)


def vote_cost(tariff: Tariff = TARIFF) -> Column:
    """Return the price from the first matching rule, or null if no rule matches.

    Reads ``vote_category``, ``edition_year`` and ``vote_mode``. An unpriced vote stays null rather
    than zero, so that gaps in the tariff remain visible.
    """
    prices = (when(rule.applies(), lit(rule.price).cast(PRICE)) for rule in tariff)
    return coalesce(*prices, lit(None).cast(PRICE))
