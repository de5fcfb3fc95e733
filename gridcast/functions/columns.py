"""Column-level helpers: missing values, time buckets, calendar fields, hashing.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_value(c: str | Column) -> Column:
    """The measure as double with NaN turned into NULL.

    Spark aggregates skip NULL but not NaN, so every aggregate over a raw
    measure goes through this first.
    """
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def floor_time(c: str | Column, every: str) -> Column:
    """Start of the left-closed tumbling bucket of length ``every`` holding ``c``.

    ``window(..).start`` keeps ``timestamp_ntz`` and ignores the session zone.
    """
    return F.window(_col(c), every).start


def epoch_ms_to_wall_time(c: str | Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds as zone-less wall-clock time in zone ``tz``."""
    ntz = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    utc_wall = F.timestamp_add("MILLISECOND", _col(c), ntz)
    if tz.upper() == "UTC":
        return utc_wall
    return F.from_utc_timestamp(utc_wall.cast("timestamp"), tz).cast("timestamp_ntz")


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(c))


def bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin of ``x``; the last bin is closed on the right.

    A value that rounding puts just outside the range counts in the bin at that end.
    """
    return F.greatest(F.lit(0), F.least(F.floor((x - lo) / width).cast("int"), F.lit(bins - 1)))


def hash_fraction(seed: int, *cols: str | Column) -> Column:
    """A repeatable number in [0, 1) from the given columns and a seed.

    Uses the low 53 bits of ``xxhash64``, so it is exact as a double and does
    not depend on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
