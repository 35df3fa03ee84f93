"""Small column expressions, all JVM-side so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_lower_key(col: str | Column) -> Column:
    """Text key that ignores case and surrounding spaces: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def as_upper_key(col: str | Column) -> Column:
    """Trimmed, upper-cased text key."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, compared with zone-less columns without any zone shift."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def nan_to_null(col: str | Column) -> Column:
    """A double column with NaN turned into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def as_fraction(value: float | str | Fraction) -> Fraction:
    """The decimal a user wrote (0.07 means 7/100), not its nearest binary double."""
    return value if isinstance(value, Fraction) else Fraction(str(value))


def exact_ceil_fraction(value: float | str | Fraction, n: Column) -> Column:
    """``ceil(value * n)`` in exact integer arithmetic, for a non-negative integer column ``n``."""
    frac = as_fraction(value)
    x = n.cast("long") * F.lit(frac.numerator) + F.lit(frac.denominator - 1)
    # x minus its remainder is a multiple of the denominator, so the division is exact.
    return ((x - F.pmod(x, F.lit(frac.denominator))) / F.lit(frac.denominator)).cast("long")


def at_least_fraction(count: Column, value: float | str | Fraction, base: Column) -> Column:
    """``count / base >= value`` decided exactly, with integer counts."""
    frac = as_fraction(value)
    return count.cast("long") * F.lit(frac.denominator) >= base.cast("long") * F.lit(frac.numerator)


def seeded_unit(seed: int, key: Column) -> Column:
    """A uniform number in [0, 1) that depends only on ``seed`` and ``key``.

    Taken from the first 8 hex digits of MD5('<seed>:<key>'), so it is the same on any
    partitioning, row order or engine that implements MD5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))
