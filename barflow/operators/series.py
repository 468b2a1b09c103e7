"""Ordered series: window specs, positions, and block mode for long series.

Every indicator is a row-count window over one series (``keys``) in time
order (``order``). Spark has no implicit row order, so the keys and order are
explicit and must be unique together.

A plain window puts a whole series into one task. That is right for daily
bars (at most 366 rows a year per symbol), but not for minute bars of a busy
symbol. ``to_blocks`` cuts such a series into fixed-size blocks by row number
and copies into each block the rows its windows need from its neighbours, so
every task sees at most ``block_rows`` plus the halo, however long the series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

POSITION = "_pos"
BLOCK = "_block"
ROLE = "_role"  # 0: the block's own row, 1: copied context


@dataclass(frozen=True)
class Series:
    """How rows form series: partition columns and the order within them."""

    keys: tuple[str, ...] = ("symbol",)
    order: tuple[str, ...] = ("date",)
    position: str | None = None  # a column holding the 0-based row position, if any

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def rows(self, start: int, end: int) -> WindowSpec:
        return self.window().rowsBetween(start, end)

    def pos(self) -> Column:
        """0-based position of the row within its series."""
        if self.position:
            return F.col(self.position)
        return F.row_number().over(self.window()) - 1


def with_positions(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                   out: str = POSITION) -> DataFrame:
    """Number each series' rows from 0 without putting a series in one task.

    ``bucket`` must not decrease along ``order`` (e.g. the calendar date of the
    time column). Rows are counted per (series, bucket), the counts turned into
    running offsets over the small count table, and each row's position is its
    bucket's offset plus its number within the bucket. Only one bucket of one
    series is ever sorted in a task.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (b.join(offsets, [*keys, "_bucket"])
             .withColumn(out, F.col("_offset") + F.row_number().over(within) - 1)
             .drop("_offset", "_bucket"))


def to_blocks(df: DataFrame, keys: list[str], block_rows: int, back: int, ahead: int = 0,
              position: str = POSITION) -> DataFrame:
    """Cut positioned series into blocks and copy in the context windows need.

    Row ``p`` belongs to block ``p // block_rows`` (role 0). The last ``back``
    rows of a block are copied into the next block and the first ``ahead`` rows
    into the previous one (role 1). Windows over ``(keys, _block)`` ordered by
    ``position`` then equal windows over the whole series for role-0 rows,
    provided no frame reaches further than ``back`` rows behind or ``ahead``
    rows ahead. Drop role-1 rows afterwards with ``own_rows``.
    """
    if back >= block_rows or ahead >= block_rows:
        raise ValueError("block_rows must exceed the window reach")
    p = F.col(position)
    blk = F.floor(p / F.lit(block_rows)).cast("long")
    off = p - blk * F.lit(block_rows)
    copies = F.array(
        F.struct(blk.alias(BLOCK), F.lit(0).alias(ROLE)),
        F.when(off >= F.lit(block_rows - back), F.struct((blk + 1).alias(BLOCK), F.lit(1).alias(ROLE))),
        F.when((off < F.lit(ahead)) & (blk > 0), F.struct((blk - 1).alias(BLOCK), F.lit(1).alias(ROLE))),
    )
    copies = F.filter(copies, lambda x: x.isNotNull())
    return df.withColumn("_copy", F.explode(copies)).select("*", "_copy.*").drop("_copy")


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the copied context rows of ``to_blocks``."""
    return df.where(F.col(ROLE) == 0).drop(ROLE, BLOCK)


def block_series(keys: list[str], position: str = POSITION) -> Series:
    """The series spec for windows over blocks made by ``to_blocks``."""
    return Series(keys=(*keys, BLOCK), order=(position,), position=position)
