"""Numeric expressions for missing value handling, parsing and binning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.expressions import bind_once

# Sign, integer digits, optional fraction and optional exponent; the groups capture the last three.
NUMBER_PATTERN = r"\A *[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))? *\z"
# Above this amount, a double no longer has cent precision.
_MAX_EXACT_AMOUNT = 2**53 / 100


def finite(value: Column | str) -> Column:
    """Cast ``value`` to double, returning null if it is null, NaN, infinite or non-numeric."""
    number = (F.col(value) if isinstance(value, str) else value).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, or null. Unlike a cast, rejects ``7d`` and ``NaN``."""
    return F.when(text.rlike(NUMBER_PATTERN), finite(text))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ``text`` as an integer, such as ``2``, ``2.0`` or ``2e3``, returning null if invalid.

    Fractions are detected from the digits, because a double cannot represent every 64-bit ID.
    """

    def parse_decimal_or_scientific(number: Column) -> Column:
        integer_part, fraction, exponent = (
            F.regexp_extract(number, NUMBER_PATTERN, group) for group in (1, 2, 3)
        )
        last_nonzero_pos = F.length(
            F.regexp_extract(F.concat(integer_part, fraction), r"\A.*[1-9]", 0)
        )
        decimal_point_pos = F.length(integer_part) + F.coalesce(
            exponent.try_cast("double"), F.lit(0.0)
        )
        value = number.try_cast("decimal(20,0)").try_cast(data_type)
        return F.when(last_nonzero_pos == 0, 0).when(
            last_nonzero_pos <= decimal_point_pos, value
        )

    value = F.coalesce(
        text.try_cast(data_type), bind_once(text, parse_decimal_or_scientific)
    )
    return F.when(text.rlike(NUMBER_PATTERN), value)


def money_sum(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum monetary amounts as an aggregate or over ``window``, returning 0 if there are none.

    Floating-point sums depend on row order, and the error can move a total across a band or bin
    edge. Whole cents sum exactly, so they are summed separately from the sub-cent remainder.
    """

    def sum_expr(expr: Column) -> Column:
        return F.sum(expr) if window is None else F.sum(expr).over(window)

    amount = F.col(amount) if isinstance(amount, str) else amount
    cents = F.when(F.abs(amount) < _MAX_EXACT_AMOUNT, F.rint(amount * 100)).otherwise(
        0.0
    )
    return F.coalesce(
        sum_expr(cents) / 100 + sum_expr(amount - cents / 100), F.lit(0.0)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Preserves nulls, unlike ``greatest`` and ``least``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clamp_min(value: Column, low: float) -> Column:
    """Clamp ``value`` to a minimum of ``low``, preserving nulls."""
    return F.when(value < low, low).otherwise(value)


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key under which values tie if equal when rounded to ``decimals`` places."""
    return F.rint(value * 10.0**decimals)


def right_closed_bin(
    value: Column, inner_edges: Sequence[float], labels: Sequence | None = None
) -> Column:
    """Return the bin index (the count of ``inner_edges`` strictly below ``value``) or its label."""
    labels = labels or range(len(inner_edges) + 1)
    case_expr = F
    for edge, label in zip(inner_edges, labels):
        case_expr = case_expr.when(value <= edge, label)
    return case_expr.when(value.isNotNull(), labels[-1])


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the index of the left-closed, equal-width bin that contains ``value``.

    ``high`` falls in the last bin. If ``low == high``, non-null values fall in the middle bin.
    """
    if low == high:
        return F.when(value.isNotNull(), num_bins // 2)
    return clamp(
        F.floor(num_bins * (value - low) / (high - low)), 0, num_bins - 1
    ).cast("int")
