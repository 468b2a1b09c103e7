"""Price and quantity cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude a double may have and still convert to a 64-bit integer.
_LONG_LIMIT = 9.2e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means "missing" in vendor files; make it SQL NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_cents(c: Column | str) -> Column:
    """Round to cents, half to even, on the binary double ``x * 100``.

    ``rint(x*100)/100`` gives 0.125 -> 0.12, 0.375 -> 0.38, 2.675 -> 2.68 and
    1.005 -> 1.00. Spark's ``round`` (half up) and ``bround`` (on the decimal
    value) each get some of these wrong.
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def conform_price(c: Column | str) -> Column:
    """NaN to NULL, then round to cents."""
    return round_cents(nan_to_null(c))


def is_whole(c: Column | str) -> Column:
    """True when a double is a finite whole number that fits in 64 bits.

    NaN and infinities are not whole. NULL gives NULL, so callers decide what
    a missing value means.
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        ~F.isnan(c) & (F.abs(c) < F.lit(_LONG_LIMIT)) & (c == F.rint(c))
    )
