"""Lending policy that maps a high-risk probability to a risk band, credit limit and rate."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import clamp

HIGH_RISK_THRESHOLD = 0.5
RISK_BANDS = ("Low", "Medium", "High")


@dataclass(frozen=True)
class CreditPolicy:
    """Risk thresholds and pricing terms. Amounts are in the lender's currency, rates in percent."""

    flag_from: float = HIGH_RISK_THRESHOLD
    medium_from: float = 0.3
    high_from: float = 0.7
    limit_multiple: float = 10.0
    limit_factors: tuple[float, float, float] = (1.5, 1.0, 0.5)
    min_limit: float = 50_000.0
    max_limit: float = 5_000_000.0
    base_rate: float = 8.0
    risk_premium: float = 17.0
    loss_given_default: float = 0.5

    def is_high_risk(self, probability: Column) -> Column:
        """Return whether the probability meets the high-risk threshold."""
        return probability >= self.flag_from

    def band(self, probability: Column) -> Column:
        """Return the risk band (Low, Medium or High), or null if the probability is null."""
        return self._by_band(probability, RISK_BANDS)

    def credit_limit(self, probability: Column, avg_amount: Column) -> Column:
        """Return a multiple of the average payment, scaled by risk band and clamped to bounds."""
        factor = self._by_band(probability, self.limit_factors)
        return clamp(
            avg_amount * self.limit_multiple * factor, self.min_limit, self.max_limit
        )

    def interest_rate(self, probability: Column) -> Column:
        """Return the base rate plus a risk premium proportional to the probability."""
        return probability * self.risk_premium + self.base_rate

    def expected_loss(self, probability: Column, credit_limit: Column) -> Column:
        """Return the expected loss, assuming the credit limit is fully drawn."""
        return probability * credit_limit * self.loss_given_default

    def _by_band(self, probability: Column, values: tuple) -> Column:
        low, medium, high = values
        return (
            F.when(probability < self.medium_from, low)
            .when(probability < self.high_from, medium)
            .when(probability.isNotNull(), high)
        )


STANDARD_POLICY = CreditPolicy()
# The loan officer UI colour-codes risk in thirds. Display only: this never affects credit limits.
DISPLAY_POLICY = CreditPolicy(medium_from=0.33, high_from=0.67)


def money_text(amount: Column, currency: str = "UGX") -> Column:
    """Format an amount like ``UGX 1,260,000``, regardless of locale, rounding half to even."""
    return F.concat(F.lit(f"{currency} "), F.format_number(amount, 0))


def percent_text(percent: Column) -> Column:
    """Format a value that is already a percentage, e.g. ``41.0%``."""
    return F.concat(F.format_number(percent, 1), F.lit("%"))
