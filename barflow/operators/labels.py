"""Price-rise labels.

Two readings of "will the price rise 5%" exist. The label as first coded
takes the largest close of the previous, current and next rows, so a row
whose price just fell 5% is labelled a rise: it leaks ``log_return_1d``. The
documented labels look only forward. Both compare ``max >= factor * close``
as written, not as a ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.operators.series import Series

RISE_FACTOR = 1.05


def label_centered(series: Series, close: str = "close", factor: float = RISE_FACTOR) -> Column:
    """The label as coded: 1 if row position >= 2, a next row exists and
    max(c[-1], c, c[+1]) >= factor * c, all three known; otherwise 0."""
    c = F.col(close)
    w = series.rows(-1, 1)
    hit = (series.pos() >= 2) & (F.count(c).over(w) == 3) & (F.max(c).over(w) >= F.lit(factor) * c)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def label_forward(series: Series, horizon: int = 3, close: str = "close", factor: float = RISE_FACTOR) -> Column:
    """1 if the largest of the next ``horizon`` closes >= factor * c, 0 if not,
    NULL unless c and all of those closes are known."""
    c = F.col(close)
    w = series.rows(1, horizon)
    return F.when(c.isNotNull() & (F.count(c).over(w) == horizon),
                  (F.max(c).over(w) >= F.lit(factor) * c).cast("int"))


def label_next_day(series: Series, close: str = "close", factor: float = RISE_FACTOR) -> Column:
    """1 if the next close >= factor * c, 0 if not, NULL if either is unknown."""
    c = F.col(close)
    nxt = F.lead(c, 1).over(series.window())
    return F.when(c.isNotNull() & nxt.isNotNull(), (nxt >= F.lit(factor) * c).cast("int"))
