"""Classifier metrics as grouped aggregations.

Every metric is computed per group (model version, year, fold, ...) in one
distributed pass; nothing is collected to the driver and no group is sorted
in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.series import with_positions

THRESHOLDS = (0.3, 0.5)
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Ranges of values for running totals: each holds about as many distinct values
# as any other, wherever the values crowd.
RANGES = 256


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def value_bounds(values: DataFrame, value: str) -> Column:
    """Bounds that cut the values into ranges of about equal size, as a constant array of fixed length."""
    steps = [i / RANGES for i in range(1, RANGES)]
    found = values.agg(F.percentile_approx(value, steps, 10 * RANGES)).first()[0]
    return F.array(*map(F.lit, sorted(set(found or [])))).cast("array<double>")


def totals_below(counts: DataFrame, by: list[str], value: str, n: str, bounds: Column) -> DataFrame:
    """Add ``_below``: the sum of ``n`` over smaller values of the same group.

    ``counts`` has one row per group and value. Totals run within one range of
    values and start at the total of the ranges before, so no group is sorted
    in one task. Rows without a value are left out.
    """
    ranged = counts.where(F.col(value).isNotNull()).withColumn(
        "_b", F.size(F.filter(bounds, lambda bound: bound < F.col(value))))
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*by, "_b").agg(F.sum(n).alias("_bn")).select(
        *by, "_b", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(offsets, [*by, "_b"])
                  .withColumn("_below", F.col("_off") + F.coalesce(F.sum(n).over(within), F.lit(0)))
                  .drop("_b", "_off"))


def roc_auc(df: DataFrame, by: list[str], score: str = "score", target: str = "target") -> DataFrame:
    """Exact area under the ROC curve per group, with ties counting one half.

    AUC is the share of (positive, negative) pairs where the positive scores
    higher. Rows are first reduced to (group, score) counts of positives p
    and negatives n; for each score, the negatives with a lower score are a
    running total (see ``totals_below``), so no group is ever sorted in one task.

    Returns ``by`` columns plus rows, positives and auc (NULL when a class
    is absent).
    """
    counts = (df.groupBy(*by, F.col(score).alias("_s"))
                .agg(_count_if(F.col(target) == 1).alias("_p"), _count_if(F.col(target) == 0).alias("_n")))
    ranked = totals_below(counts, by, "_s", "_n", value_bounds(df, score))
    # 2 * sum(p * (below + n/2)) is an exact integer.
    twice = F.sum(F.lit(2) * F.col("_p") * F.col("_below") + F.col("_p") * F.col("_n"))
    pos, neg = F.sum("_p"), F.sum("_n")
    out = ranked.groupBy(*by).agg((pos + neg).alias("rows"), pos.alias("positives"), neg.alias("_neg"),
                                  twice.alias("_twice"))
    auc = F.when((F.col("positives") > 0) & (F.col("_neg") > 0),
                 F.col("_twice").cast("double") / (F.lit(2.0) * F.col("positives") * F.col("_neg")))
    return out.select(*by, F.col("rows").cast("long").alias("rows"),
                      F.col("positives").cast("long").alias("positives"), auc.alias("auc"))


def confusion_counts(pred: Column, target: Column) -> dict[str, Column]:
    return {
        "tp": _count_if((pred == 1) & (target == 1)),
        "fp": _count_if((pred == 1) & (target == 0)),
        "fn": _count_if((pred == 0) & (target == 1)),
        "tn": _count_if((pred == 0) & (target == 0)),
    }


def precision_recall(df: DataFrame, by: list[str], pred: str = "pred", target: str = "target") -> DataFrame:
    """Positive-class tp, fp, fn, precision and recall per group (0/0 gives 0)."""
    counts = confusion_counts(F.col(pred), F.col(target))
    out = df.groupBy(*by).agg(*[v.alias(k) for k, v in counts.items() if k != "tn"])
    return out.withColumns({
        "precision": _ratio(F.col("tp"), F.col("tp") + F.col("fp")),
        "recall": _ratio(F.col("tp"), F.col("tp") + F.col("fn")),
    })


def precision_recall_by_threshold(df: DataFrame, by: list[str], thresholds: tuple[float, ...] = THRESHOLDS,
                                  score: str = "score", target: str = "target") -> DataFrame:
    """Precision and recall of ``score >= t`` signals, one row per threshold and group.

    All thresholds are counted in the same aggregation, then unpivoted, so
    the rows are read once whatever the number of thresholds.
    """
    s, y = F.col(score), F.col(target)
    aggs = []
    for i, t in enumerate(thresholds):
        for k, v in confusion_counts(F.when(s >= F.lit(t), 1).otherwise(0), y).items():
            if k != "tn":
                aggs.append(v.alias(f"{k}_{i}"))
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp_{i}").alias("tp"), F.col(f"fp_{i}").alias("fp"),
                 F.col(f"fn_{i}").alias("fn"))
        for i, t in enumerate(thresholds)])
    long = wide.select(*by, F.inline(rows))
    return long.select(
        "threshold", *by, "tp", "fp", "fn",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def classification_report(df: DataFrame, by: list[str], pred: str = "pred", target: str = "target") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and the
    macro and weighted averages, per group. Any 0/0 gives 0."""
    counts = confusion_counts(F.col(pred), F.col(target))
    wide = df.groupBy(*by).agg(*[v.alias(k) for k, v in counts.items()])
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def f1(p: Column, r: Column) -> Column:
        return _ratio(F.lit(2.0) * p * r, p + r)

    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    wide = wide.withColumns({"p0": p0, "r0": r0, "p1": p1, "r1": r1, "s0": tn + fp, "s1": tp + fn})
    wide = wide.withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1": f1(F.col("p1"), F.col("r1")),
                             "n": F.col("s0") + F.col("s1")})
    n, s0, s1 = F.col("n"), F.col("s0"), F.col("s1")

    def weighted(a: str, b: str) -> Column:
        return _ratio(F.col(a) * s0 + F.col(b) * s1, n)

    def row(label, precision, recall, f, support):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), s0),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, n), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), n),
    )
    return wide.select(*by, F.inline(rows))


def score_quantiles(df: DataFrame, by: list[str], score: str = "score",
                    quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles per group (each an actual score of the group).

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks; its rank error is at most rows / accuracy.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    qs = F.percentile_approx(score, list(quantiles), accuracy).alias("_q")
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), qs)
    return out.select(*by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def score_positions(df: DataFrame, keys: list[str], order: list[str], bucket: Column) -> DataFrame:
    """Each row's relative time position i/n within its group (i from 0).

    Positions come from per-bucket counts and running offsets, so a group
    with a third of all rows is still numbered in parallel.
    """
    positioned = with_positions(df, keys, order, bucket, out="_i")
    sizes = positioned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (positioned.join(sizes, keys)
                      .withColumn("position", F.col("_i") / F.col("_n")).drop("_i", "_n"))


def class_slice(df: DataFrame, split: str, positive: bool, split_col: str = "split",
                target: str = "target") -> DataFrame:
    """Rows of one split whose target is 1 (``positive``) or is not 1."""
    is_pos = F.col(target) == 1
    return df.where((F.col(split_col) == split) & (is_pos if positive else ~is_pos))
