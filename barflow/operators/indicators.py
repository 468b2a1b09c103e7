"""Rolling technical indicators over ordered series.

Windows count rows, not days, and include the current row. An n-row window
gives NULL until it holds n non-NULL inputs (a partial frame is never
aggregated). All indicators of one series share a single window
specification, so Spark plans them as one exchange, one sort and one Window
operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.series import Series

EPS = 1e-9
ROLLING_WINDOWS = (7, 30, 90, 180)
MOMENTUM_LAGS = (3, 7)
RSI_PERIOD = 14
VOLUME_WINDOW = 7
RANGE_WINDOW = 30

# The 26 indicators, in the order the feature table lists them.
INDICATOR_COLUMNS = (
    ["log_return_1d"]
    + [f"{stat}_{n}" for n in ROLLING_WINDOWS
       for stat in ("rolling_mean", "rolling_std", "rolling_max", "rolling_min", "zscore")]
    + [f"momentum_{k}d" for k in MOMENTUM_LAGS]
    + [f"rsi_{RSI_PERIOD}", "volume_spike", f"position_in_range_{RANGE_WINDOW}"]
)

# Rows of history the widest indicator looks back over (beyond the current row).
LOOKBACK = max(ROLLING_WINDOWS) - 1
# The exact-cents path also reads the running total one row before the window.
EXACT_LOOKBACK = max(ROLLING_WINDOWS)


def _full(series: Series, func, x: Column, n: int) -> Column:
    """``func(x)`` over the last n rows, NULL unless all n values are non-NULL."""
    w = series.rows(-(n - 1), 0)
    return F.when(F.count(x).over(w) == F.lit(n), func(x).over(w))


def log_return(c: Column, series: Series) -> Column:
    """ln(c / c[-1]); NULL when either close is 0 or NULL."""
    prev = F.lag(c, 1).over(series.window())
    return F.when((c != 0) & (prev != 0), F.log(F.try_divide(c, prev)))


def momentum(c: Column, series: Series, k: int) -> Column:
    """c - c[-k], a difference, not a ratio."""
    return c - F.lag(c, k).over(series.window())


def rsi(c: Column, series: Series, period: int = RSI_PERIOD) -> Column:
    """Relative strength index with simple (not Wilder's) means.

    G and L are the means of max(d, 0) and max(-d, 0) over the last ``period``
    differences d = c - c[-1], all of which must be known. A flat series
    gives 0, not 50.
    """
    d = c - F.lag(c, 1).over(series.window())
    gain = F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))
    loss = F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))
    g = _full(series, F.avg, gain, period)
    loss_mean = _full(series, F.avg, loss, period)
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / (loss_mean + F.lit(EPS)))


def rolling_stats(c: Column, series: Series, n: int) -> dict[str, Column]:
    """Mean, sample standard deviation, max and min of the last n closes."""
    w = series.rows(-(n - 1), 0)
    complete = F.count(c).over(w) == F.lit(n)
    hi, lo = F.max(c).over(w), F.min(c).over(w)
    return {
        f"rolling_mean_{n}": F.when(complete, _mean(c, w, hi, lo)),
        f"rolling_std_{n}": F.when(complete, F.stddev_samp(c).over(w)),
        f"rolling_max_{n}": F.when(complete, hi),
        f"rolling_min_{n}": F.when(complete, lo),
    }


def _mean(c: Column, w, hi: Column, lo: Column) -> Column:
    """Window mean that is exact for a flat window.

    Summing n equal doubles can be off by an ulp, which the 1e-9 in the
    z-score would blow up into noise; the mean of equal values is the value.
    """
    return F.when(hi == lo, hi).otherwise(F.avg(c).over(w))


def add_indicators(df: DataFrame, series: Series, close: str = "close", volume: str = "volume",
                   windows: tuple[int, ...] = ROLLING_WINDOWS) -> DataFrame:
    """Add all 26 indicators (or those of the given rolling windows)."""
    c = F.col(close)
    base: dict[str, Column] = {"log_return_1d": log_return(c, series)}
    for n in windows:
        base.update(rolling_stats(c, series, n))
    for k in MOMENTUM_LAGS:
        base[f"momentum_{k}d"] = momentum(c, series, k)
    base[f"rsi_{RSI_PERIOD}"] = rsi(c, series)
    base["_volume_mean"] = _full(series, F.avg, F.col(volume).cast("double"), VOLUME_WINDOW)
    out = df.withColumns(base)
    derived = {f"zscore_{n}": (c - F.col(f"rolling_mean_{n}")) / (F.col(f"rolling_std_{n}") + F.lit(EPS))
               for n in windows}
    derived["volume_spike"] = F.col(volume) / (F.col("_volume_mean") + F.lit(EPS))
    lo, hi = F.col(f"rolling_min_{RANGE_WINDOW}"), F.col(f"rolling_max_{RANGE_WINDOW}")
    derived[f"position_in_range_{RANGE_WINDOW}"] = (c - lo) / (hi - lo + F.lit(EPS))
    return out.withColumns(derived).drop("_volume_mean")


# ------------------------------------------------------------ exact cents

def _running(series: Series):
    return Window.partitionBy(*series.keys).orderBy(*series.order).rowsBetween(Window.unboundedPreceding, 0)


def _window_total(series: Series, prefix: str, n: int) -> Column:
    """Sum over the last n rows from a running total: P[t] - P[t-n]."""
    p = F.col(prefix)
    return p - F.coalesce(F.lag(p, n, 0).over(series.window()), F.lit(0))


def _ladder(df: DataFrame, series: Series, c: Column, top: int) -> DataFrame:
    """Running max and min over the last 2^j rows, for 2^j up to ``top``.

    Each rung combines the previous rung at t and at t - 2^(j-1), so a
    window of w rows costs O(log w) lags per row instead of O(w).
    """
    df = df.withColumns({"_hi1": c, "_lo1": c})
    size = 1
    while size < top:
        hi, lo = F.col(f"_hi{size}"), F.col(f"_lo{size}")
        w = series.window()
        df = df.withColumns({
            f"_hi{2 * size}": F.greatest(hi, F.lag(hi, size).over(w)),
            f"_lo{2 * size}": F.least(lo, F.lag(lo, size).over(w)),
        })
        size *= 2
    return df


def _rung(n: int) -> int:
    size = 1
    while size * 2 <= n:
        size *= 2
    return size


def add_indicators_exact(df: DataFrame, series: Series, close: str = "close", volume: str = "volume",
                         windows: tuple[int, ...] = ROLLING_WINDOWS) -> DataFrame:
    """``add_indicators`` for prices that are whole cents, in O(n) per series.

    Spark evaluates a moving frame by re-aggregating the whole frame for
    every row (O(n*w)). Here sums, sums of squares and counts over a window
    are differences of running totals in exact integer cents (``bigint`` and
    ``decimal(38,0)``), so means and variances carry no rounding until the
    final division, and max/min come from a ladder of power-of-two rungs.
    Results agree with ``add_indicators`` to floating-point noise.
    """
    c = F.col(close)
    cents = F.rint(c * F.lit(100.0)).try_cast("long")  # an infinite price counts as missing
    prev = F.lag(F.col("_k"), 1).over(series.window())
    run = _running(series)
    base = df.withColumn("_k", cents).withColumns({
        "_d": F.col("_k") - prev,
        "_vol": F.col(volume).cast("decimal(38,0)"),
    }).withColumns({
        "_gain": F.when(F.col("_d").isNotNull(), F.greatest(F.col("_d"), F.lit(0))),
        "_loss": F.when(F.col("_d").isNotNull(), F.greatest(-F.col("_d"), F.lit(0))),
    })
    k = F.col("_k")
    totals = base.withColumns({
        "_S": F.coalesce(F.sum(k).over(run), F.lit(0)),
        "_Q": F.coalesce(F.sum(k.cast("decimal(38,0)") * k).over(run), F.lit(0)),
        "_C": F.count(k).over(run),
        "_G": F.coalesce(F.sum("_gain").over(run), F.lit(0)),
        "_L": F.coalesce(F.sum("_loss").over(run), F.lit(0)),
        "_D": F.count("_d").over(run),
        "_V": F.coalesce(F.sum("_vol").over(run), F.lit(0)),
        "_VC": F.count("_vol").over(run),
    })
    out = _ladder(totals, series, c, _rung(max(windows)))
    cols: dict[str, Column] = {"log_return_1d": log_return(c, series)}
    for n in windows:
        full = _window_total(series, "_C", n) == F.lit(n)
        s_n = _window_total(series, "_S", n)
        q_n = _window_total(series, "_Q", n)
        var = (F.lit(n) * q_n - s_n.cast("decimal(38,0)") * s_n).cast("double") / F.lit(float(n * (n - 1)))
        r = _rung(n)
        hi = F.greatest(F.col(f"_hi{r}"), F.lag(F.col(f"_hi{r}"), n - r).over(series.window()))
        lo = F.least(F.col(f"_lo{r}"), F.lag(F.col(f"_lo{r}"), n - r).over(series.window()))
        cols.update({
            f"rolling_mean_{n}": F.when(full, s_n.cast("double") / F.lit(100.0 * n)),
            f"rolling_std_{n}": F.when(full, F.sqrt(var) / F.lit(100.0)),
            f"rolling_max_{n}": F.when(full, hi),
            f"rolling_min_{n}": F.when(full, lo),
        })
    for m in MOMENTUM_LAGS:
        cols[f"momentum_{m}d"] = momentum(c, series, m)
    full_d = _window_total(series, "_D", RSI_PERIOD) == F.lit(RSI_PERIOD)
    g = _window_total(series, "_G", RSI_PERIOD).cast("double") / F.lit(100.0 * RSI_PERIOD)
    loss_mean = _window_total(series, "_L", RSI_PERIOD).cast("double") / F.lit(100.0 * RSI_PERIOD)
    cols[f"rsi_{RSI_PERIOD}"] = F.when(
        full_d, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / (loss_mean + F.lit(EPS))))
    full_v = _window_total(series, "_VC", VOLUME_WINDOW) == F.lit(VOLUME_WINDOW)
    cols["_volume_mean"] = F.when(
        full_v, _window_total(series, "_V", VOLUME_WINDOW).cast("double") / F.lit(float(VOLUME_WINDOW)))
    out = out.withColumns(cols)
    derived = {f"zscore_{n}": (c - F.col(f"rolling_mean_{n}")) / (F.col(f"rolling_std_{n}") + F.lit(EPS))
               for n in windows}
    derived["volume_spike"] = F.col(volume) / (F.col("_volume_mean") + F.lit(EPS))
    lo_r, hi_r = F.col(f"rolling_min_{RANGE_WINDOW}"), F.col(f"rolling_max_{RANGE_WINDOW}")
    derived[f"position_in_range_{RANGE_WINDOW}"] = (c - lo_r) / (hi_r - lo_r + F.lit(EPS))
    helpers = [x for x in out.columns if x.startswith("_") and x not in df.columns]
    return out.withColumns(derived).drop(*helpers)


# The six model inputs the scorer serves, in order.
SERVING_FEATURES = ["volume", "log_return_1d", "zscore_7", "rolling_std_30", "momentum_3d", "rsi_14"]


def add_serving_features(df: DataFrame, series: Series, close: str = "close") -> DataFrame:
    """Only what the six serving features need: returns, 7- and 30-row stats,
    3-row momentum and the RSI."""
    c = F.col(close)
    w7, w30 = series.rows(-6, 0), series.rows(-29, 0)
    m7 = F.when(F.count(c).over(w7) == 7, _mean(c, w7, F.max(c).over(w7), F.min(c).over(w7)))
    s7 = F.when(F.count(c).over(w7) == 7, F.stddev_samp(c).over(w7))
    return df.withColumns({
        "log_return_1d": log_return(c, series),
        "zscore_7": (c - m7) / (s7 + F.lit(EPS)),
        "rolling_std_30": F.when(F.count(c).over(w30) == 30, F.stddev_samp(c).over(w30)),
        "momentum_3d": momentum(c, series, 3),
        "rsi_14": rsi(c, series),
    })
