"""Numeric column expressions for prices and spreads."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadlake.functions.columns import ColumnOrName, all_of, column

PRICE_PLACES = 2

# Plain or scientific decimal notation, and the non-finite double literals allowed in a CSV file.
DECIMAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
NON_FINITE_PATTERN = r"(?i:nan|[+-]?inf(?:inity)?)"

MAX_BIGINT = 2**63 - 1

_MAX_PLACES = 11
_SPREAD_CLAMP_LIMIT = 1e30


def is_finite(*values: ColumnOrName) -> Column:
    """Return whether all values are non-null and neither NaN nor infinite. The result is never null."""
    return all_of((F.abs(value) < math.inf).eqNullSafe(True) for value in values)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; return null for `n/a`, `inf`, `1_000`, `12,50` and the like."""
    text = column(text)
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text).try_cast("double")


def parse_price(text: ColumnOrName) -> Column:
    """Parse like `parse_decimal`, but also return null if the number overflows a double."""
    value = parse_decimal(text)
    return F.when(is_finite(value), value)


def round_price(value: ColumnOrName, places: int = PRICE_PLACES) -> Column:
    """Round the exact binary value, ties to even, as Python's `round` does: 2.675 gives 2.67.

    Spark's `round` and `bround` use the shortest decimal representation instead and give 2.68. Scaling
    can only cause misrounding when the product is exactly halfway between integers; Dekker's
    error-free product then determines on which side the true value lies.
    """
    if not 0 <= places <= _MAX_PLACES:
        raise ValueError(f"places must be from 0 to {_MAX_PLACES}")
    value = column(value)
    scale = float(10**places)
    scaled = value * scale
    split = value * float(2**27 + 1)
    high = split - (split - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_false_tie = (F.abs(scaled - F.rint(scaled)) == 0.5) & (error != 0)
    return (
        F.when(F.abs(scaled) >= float(2**53), value)
        .when(is_false_tie, (scaled + F.signum(error) * 0.5) / scale)
        .otherwise(F.rint(scaled) / scale)
    ) + 0.0


def spread_pct(bid: ColumnOrName, ask: ColumnOrName) -> Column:
    """Return the unrounded spread as a percentage of the bid, or null for a zero bid."""
    bid, ask = column(bid), column(ask)
    return F.try_divide((ask - bid) * 100, bid)


def mid_price(bid: ColumnOrName = "bid", ask: ColumnOrName = "ask") -> Column:
    """Return the midpoint of the bid and ask."""
    return (column(bid) + column(ask)) / 2


def basis_points(spread: ColumnOrName) -> Column:
    """Convert a finite percentage to whole basis points, rounded half up, as a decimal with headroom for sums.

    Magnitudes are clamped to 10^30, since no result that fits a bigint can distinguish larger values.
    """
    bps = column(spread) * 100
    decimal_type = "decimal(31,0)"
    magnitude = F.abs(bps)
    return (
        F.when(magnitude < float(2**52), F.floor(bps + 0.5).cast(decimal_type))
        .when(magnitude < float(2**63), bps.cast("long").cast(decimal_type))
        .otherwise(
            (F.signum(bps) * F.least(magnitude, F.lit(_SPREAD_CLAMP_LIMIT))).cast(
                decimal_type
            )
        )
    )


def as_bigint(number: ColumnOrName) -> Column:
    """Cast an integral decimal to bigint. Overflow fails the job regardless of the session's ANSI mode."""
    error_message = F.concat(
        F.lit("Too large for a bigint: "), column(number).cast("string")
    )
    return F.when(F.abs(number) > MAX_BIGINT, F.raise_error(error_message)).otherwise(
        column(number).try_cast("long")
    )
