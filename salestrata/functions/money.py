"""Exact money arithmetic.

Tables store amounts as doubles, but a sum of doubles depends on the order in which partitions are
added. Amounts are therefore converted to whole cents, aggregated as 38-digit decimals and converted
back at the end, which makes results deterministic on any cluster.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    nullif,
    raise_error,
    rint,
    when,
)

CENTS_TYPE = "decimal(38,0)"

# Below this limit, a double is precise to a hundredth of a cent.
_MAX_PRECISE_AMOUNT = 1e11
# Leaves six of the 38 digits as headroom for sums and quotients.
_MAX_AMOUNT = 1e30


def to_cents(amount: Column) -> Column:
    """Convert to whole cents, rounding half away from zero. NaN and infinities become null.

    Decimal rounding is several times slower than floating-point rounding, so it is used only where
    the two can differ: very large amounts and those near a half cent. A finite amount too large to
    sum exactly raises an error instead of being silently dropped from a total.
    """
    scaled, abs_amount = amount * 100, F.abs(amount)
    rounded = rint(scaled)
    use_fast_path = (abs_amount < _MAX_PRECISE_AMOUNT) & (
        F.abs(scaled - rounded) < 0.49
    )
    overflow_message = format_string(
        "the amount %s is too large to be added exactly", amount
    )
    return (
        when(use_fast_path, rounded.cast("long").cast(CENTS_TYPE))
        .when(
            abs_amount < _MAX_AMOUNT,
            (amount.cast("decimal(33,2)") * 100).cast(CENTS_TYPE),
        )
        .when(abs_amount < float("inf"), raise_error(overflow_message))
    )


def from_cents(cents: Column) -> Column:
    """Convert cents back to an amount, as the nearest double."""
    return (cents * lit(Decimal("0.01"))).cast("double")


def mean_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` in whole cents, rounding half away from zero; null if count is 0."""
    total = total.cast(CENTS_TYPE)
    divisor = nullif(count, lit(0))
    remainder = total % divisor
    quotient = ((total - remainder) / divisor).cast(CENTS_TYPE)
    return quotient + call_function("div", remainder * 2, divisor)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
