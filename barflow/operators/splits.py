"""Time-ordered train/test splits and stratified cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.series import with_positions


def chronological_split(df: DataFrame, keys: list[str] | None = None, order: str = "date",
                        fraction: float = 0.8, out: str = "split") -> DataFrame:
    """Per series of n rows, the first floor(fraction * n) rows by time are
    'train' and the rest 'test'. Daily series are bounded by the calendar, so
    one series per task is safe."""
    keys = keys or ["symbol"]
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    pos = F.row_number().over(w) - 1
    return df.withColumn(out, F.when(pos < F.floor(F.lit(fraction) * n), F.lit("train")).otherwise(F.lit("test")))


def split_date_range(df: DataFrame, keys: list[str] | None = None, split: str = "split",
                     order: str = "date") -> DataFrame:
    """Row count and first and last date of each split (per series if keys are given)."""
    keys = keys or []
    return (df.groupBy(*keys, split)
              .agg(F.count(F.lit(1)).alias("rows"), F.min(order).alias("first_date"),
                   F.max(order).alias("last_date")))


def stratified_folds(df: DataFrame, k: int = 5, target: str = "target", order: list[str] | None = None,
                     bucket: str = "date", out: str = "fold") -> DataFrame:
    """Unshuffled stratified k-fold assignment over the pooled rows.

    Classes are taken in order of first appearance. A class with m rows after
    o rows of earlier classes gives fold f as many rows as there are integers
    p in [o, o+m) with p % k == f; its rows, in order, fill fold 0 first.

    Positions within a class are counted per (class, date) bucket and offset
    by running totals, so no task ever holds a whole class.
    """
    order = order or ["date", "symbol"]
    first = F.min(F.struct(*[F.col(c) for c in order]))
    classes = df.groupBy(target).agg(first.alias("_first"), F.count(F.lit(1)).alias("_m"))
    # One row per class value: a label has a handful of values, so this window is tiny.
    by_first = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select(target, "_m", F.coalesce(F.sum("_m").over(by_first), F.lit(0)).alias("_o"))
    pos = with_positions(df, [target], order, F.col(bucket), out="_j")
    ranked = pos.join(F.broadcast(classes), target)

    o, m, j = F.col("_o"), F.col("_m"), F.col("_j")

    def count_upto(x, f):  # integers p in [0, x) with p % k == f
        return F.floor((x + F.lit(k - 1 - f)) / F.lit(k))

    fold = F.lit(0)
    bound = F.lit(0)
    for f in range(k - 1):
        bound = bound + (count_upto(o + m, f) - count_upto(o, f))
        fold = fold + F.when(j >= bound, 1).otherwise(0)
    return ranked.withColumn(out, fold.cast("int")).drop("_o", "_m", "_j")


def union_splits(train: DataFrame, test: DataFrame, out: str = "split") -> DataFrame:
    """Tag each side with its split and stack them by column name."""
    return (train.withColumn(out, F.lit("train"))
                 .unionByName(test.withColumn(out, F.lit("test")), allowMissingColumns=True))
