"""Back-testing threshold signals against what the price did next.

A signal at score threshold t fires on a row when its score is at least t.
Its realized outcome is the close ``horizon`` rows later, as a simple return,
and the best close within those rows, the quantity the 5% rise label tests.
Each group is summarized once per threshold next to the always-in baseline
(every scored row), so a signal's edge reads as excess return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.series import Series

SIGNAL_THRESHOLDS = (0.3, 0.5)
HORIZON = 3

BACKTEST_COLUMNS = ["threshold", "scored_rows", "signals", "hits", "hit_rate", "win_rate",
                    "mean_return_3d", "baseline_return_3d", "excess_return_3d",
                    "worst_return_3d", "best_return_3d", "mean_peak_return_3d"]


def forward_returns(series: Series, horizon: int = HORIZON, close: str = "close") -> dict[str, Column]:
    """``return_3d``: c[+h] / c - 1; ``peak_return_3d``: max(c[+1..+h]) / c - 1.

    Both are NULL when the close is 0 or unknown, or when any of the next
    ``horizon`` closes is unknown (the end of a series).
    """
    c = F.col(close)
    w = series.rows(1, horizon)
    known = c.isNotNull() & (c != 0) & (F.count(c).over(w) == F.lit(horizon))
    ahead = F.lead(c, horizon).over(series.window())
    return {
        f"return_{horizon}d": F.when(known, ahead / c - F.lit(1.0)),
        f"peak_return_{horizon}d": F.when(known, F.max(c).over(w) / c - F.lit(1.0)),
    }


def signal_returns(scored: DataFrame, by: list[str], thresholds: tuple[float, ...] = SIGNAL_THRESHOLDS,
                   score: str = "score", target: str = "target", ret: str = "return_3d",
                   peak: str = "peak_return_3d") -> DataFrame:
    """One row per group and threshold: how often and how well the signal paid.

    ``hits`` counts signals whose label is 1; ``hit_rate`` is hits over
    signals and ``win_rate`` the share of signals with a known, positive
    return. Means and extremes are over signals with a known return. Rates
    and means are NULL for a threshold that never fired in the group.

    All thresholds come from a single aggregation, so the rows are shuffled
    once, after map-side partial aggregation, whatever the group sizes.
    """
    s, r = F.col(score), F.col(ret)
    aggs = [F.count(F.lit(1)).alias("_rows"), F.avg(r).alias("_base")]
    for i, t in enumerate(thresholds):
        fired = s >= F.lit(t)
        aggs += [
            F.sum(F.when(fired, 1).otherwise(0)).alias(f"_sig{i}"),
            F.sum(F.when(fired & (F.col(target) == 1), 1).otherwise(0)).alias(f"_hit{i}"),
            F.sum(F.when(fired & (r > 0), 1).otherwise(0)).alias(f"_win{i}"),
            F.count(F.when(fired, r)).alias(f"_known{i}"),
            F.avg(F.when(fired, r)).alias(f"_mean{i}"),
            F.min(F.when(fired, r)).alias(f"_min{i}"),
            F.max(F.when(fired, r)).alias(f"_max{i}"),
            F.avg(F.when(fired, F.col(peak))).alias(f"_peak{i}"),
        ]
    groups = scored.groupBy(*by).agg(*aggs)
    per_threshold = F.array(*[
        F.struct(
            F.lit(t).alias("threshold"),
            F.col("_rows").alias("scored_rows"),
            F.col(f"_sig{i}").alias("signals"),
            F.col(f"_hit{i}").alias("hits"),
            F.try_divide(F.col(f"_hit{i}").cast("double"), F.col(f"_sig{i}")).alias("hit_rate"),
            F.try_divide(F.col(f"_win{i}").cast("double"), F.col(f"_known{i}")).alias("win_rate"),
            F.col(f"_mean{i}").alias("mean_return_3d"),
            F.col("_base").alias("baseline_return_3d"),
            (F.col(f"_mean{i}") - F.col("_base")).alias("excess_return_3d"),
            F.col(f"_min{i}").alias("worst_return_3d"),
            F.col(f"_max{i}").alias("best_return_3d"),
            F.col(f"_peak{i}").alias("mean_peak_return_3d"),
        ) for i, t in enumerate(thresholds)])
    return (groups.select(*by, F.explode(per_threshold).alias("_t"))
                  .select(*by, *[F.col(f"_t.{c}").alias(c) for c in BACKTEST_COLUMNS]))
