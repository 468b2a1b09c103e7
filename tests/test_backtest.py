"""Signal back-tests: forward returns and per-threshold summaries against a
brute-force count over small made-up rows, and the plan of the forward pass."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from barflow.operators.backtest import BACKTEST_COLUMNS, forward_returns, signal_returns
from barflow.plans import daily
from tests.conftest import SF, plan_text
from tests.test_plans import _count

# Made-up closes: a zero close, a missing close and series shorter than the horizon.
CLOSES = {
    "AAA": [10.0, 11.0, 10.5, 12.0, 0.0, 13.0, 14.0, 15.0, 14.5],
    "BBB": [5.0, None, 5.5, 6.0, 6.2, 6.1],
    "CCC": [7.0, 7.5],
}


def _bars(spark):
    rows = [(sym, dt.date(2024, 1, 1) + dt.timedelta(days=i), c)
            for sym, cs in CLOSES.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def _brute_forward(closes: list, i: int, h: int = 3):
    c = closes[i]
    nxt = closes[i + 1:i + 1 + h]
    if c is None or c == 0 or len(nxt) < h or any(x is None for x in nxt):
        return None, None
    return nxt[-1] / c - 1, max(nxt) / c - 1


def test_forward_returns_match_brute_force(spark):
    got = {(r.symbol, r.date): (r.return_3d, r.peak_return_3d)
           for r in _bars(spark).withColumns(forward_returns(daily.DAILY)).collect()}
    for sym, cs in CLOSES.items():
        for i in range(len(cs)):
            want = _brute_forward(cs, i)
            have = got[(sym, dt.date(2024, 1, 1) + dt.timedelta(days=i))]
            for a, b in zip(have, want):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (sym, i, have, want)


# Made-up scored rows: a score exactly on each threshold, a missing score, a
# missing return, and a group where no signal fires.
SCORED = [
    ("AAA", 2024, 0.30, 1, 0.04, 0.06),
    ("AAA", 2024, 0.50, 1, 0.07, 0.08),
    ("AAA", 2024, 0.29, 0, -0.01, 0.01),
    ("AAA", 2024, None, 0, 0.02, 0.03),
    ("AAA", 2024, 0.90, 0, None, None),
    ("AAA", 2024, 0.45, 0, -0.03, 0.00),
    ("AAA", 2025, 0.31, 1, 0.05, 0.05),
    ("AAA", 2025, 0.31, 1, 0.05, 0.05),
    ("BBB", 2024, 0.10, 0, 0.01, 0.02),
    ("BBB", 2024, 0.20, 1, -0.02, 0.06),
]


def _brute_summary(rows, threshold):
    out = {}
    for key in sorted({(r[0], r[1]) for r in rows}):
        grp = [r for r in rows if (r[0], r[1]) == key]
        fired = [r for r in grp if r[2] is not None and r[2] >= threshold]
        known = [r for r in fired if r[4] is not None]
        base = [r[4] for r in grp if r[4] is not None]
        peaks = [r[5] for r in fired if r[5] is not None]
        mean = sum(r[4] for r in known) / len(known) if known else None
        base_mean = sum(base) / len(base) if base else None
        out[key] = {
            "scored_rows": len(grp), "signals": len(fired), "hits": sum(1 for r in fired if r[3] == 1),
            "hit_rate": sum(1 for r in fired if r[3] == 1) / len(fired) if fired else None,
            "win_rate": sum(1 for r in known if r[4] > 0) / len(known) if known else None,
            "mean_return_3d": mean, "baseline_return_3d": base_mean,
            "excess_return_3d": None if mean is None or base_mean is None else mean - base_mean,
            "worst_return_3d": min((r[4] for r in known), default=None),
            "best_return_3d": max((r[4] for r in known), default=None),
            "mean_peak_return_3d": sum(peaks) / len(peaks) if peaks else None,
        }
    return out


def test_signal_returns_match_brute_force(spark):
    df = spark.createDataFrame(SCORED, "symbol string, year int, score double, target int, "
                                       "return_3d double, peak_return_3d double")
    got = signal_returns(df, ["symbol", "year"]).toPandas()
    assert list(got.columns) == ["symbol", "year", *BACKTEST_COLUMNS]
    assert len(got) == 3 * 2
    for t in (0.3, 0.5):
        want = _brute_summary(SCORED, t)
        for key, expect in want.items():
            row = got[(got.symbol == key[0]) & (got.year == key[1]) & (got.threshold == t)]
            assert len(row) == 1
            for name, w in expect.items():
                v = row.iloc[0][name]
                if w is None:
                    assert pd.isna(v), (key, t, name, v)
                else:
                    assert math.isclose(float(v), float(w), rel_tol=1e-12, abs_tol=1e-15), (key, t, name, v, w)


def test_forward_returns_share_the_series_layout(spark):
    """The forward pass adds no shuffle to the feature rows."""
    bars = daily.daily_bars(spark, SF).withColumns(forward_returns(daily.DAILY))
    rows = daily.feature_rows(bars, carry=("return_3d", "peak_return_3d"))
    plan = plan_text(rows)
    assert _count(plan, "Exchange") == 2


def test_carried_columns_keep_rows_and_values(spark):
    bars = daily.daily_bars(spark, SF)
    plain = daily.feature_rows(bars)
    carried = daily.feature_rows(bars.withColumns(forward_returns(daily.DAILY)),
                                 carry=("return_3d", "peak_return_3d"))
    assert plain.count() == carried.count()
    # The label is 1 exactly when the best of the next three closes rose 5%.
    bad = carried.where((F.col("target") == 1) != (F.col("peak_return_3d") >= F.lit(0.05) - F.lit(1e-12)))
    assert bad.count() <= carried.where(F.abs(F.col("peak_return_3d") - 0.05) < 1e-9).count()
