"""Hand-worked cases: labels, indicator values, rounding, and edge inputs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from barflow.functions.prices import round_cents
from barflow.operators.labels import label_centered, label_forward
from barflow.plans.daily import DAILY, feature_rows

START = dt.date(2020, 1, 1)


def series(spark, closes, symbol="S", volume=1000):
    closes = [None if c is None else float(c) for c in closes]
    rows = [(symbol, START + dt.timedelta(days=i), c, c, c, c, volume) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                       "close double, volume bigint")


def test_labels_worked_example(spark):
    df = series(spark, [100, 110, 100, 100, 104, 104, 112, 100])
    out = df.select("date", label_centered(DAILY).alias("c"), label_forward(DAILY, 1).alias("h1"),
                    label_forward(DAILY, 3).alias("h3")).orderBy("date").collect()
    assert [r.c for r in out] == [0, 0, 1, 0, 0, 1, 0, 0]
    assert [r.h1 for r in out] == [1, 0, 0, 0, 0, 1, 0, None]
    assert [r.h3 for r in out] == [1, 0, 0, 1, 1, None, None, None]


def test_ramp_and_flat_indicators(spark):
    ramp = series(spark, [100.0 + i for i in range(200)], "RAMP")
    flat = series(spark, [100.0] * 200, "FLAT")
    out = feature_rows(ramp.unionByName(flat), label="centered")
    counts = {r.symbol: r["count"] for r in out.groupBy("symbol").count().collect()}
    assert counts == {"RAMP": 21, "FLAT": 21}
    last = {r.symbol: r for r in out.where(F.col("date") == START + dt.timedelta(days=199)).collect()}
    r, f = last["RAMP"], last["FLAT"]
    assert math.isclose(r.log_return_1d, math.log(299 / 298), rel_tol=1e-9)
    assert r.rolling_mean_7 == 296 and math.isclose(r.rolling_std_7, 2.160247, rel_tol=1e-6)
    assert math.isclose(r.rolling_std_30, 8.803408, rel_tol=1e-6)
    assert math.isclose(r.zscore_7, 1.388730, rel_tol=1e-6) and r.momentum_3d == 3
    assert r.rsi_14 > 99.9999 and math.isclose(r.volume_spike, 1.0, rel_tol=1e-9)
    assert math.isclose(r.position_in_range_30, 1.0, rel_tol=1e-9)
    assert f.log_return_1d == 0 and f.rolling_mean_7 == 100 and f.rolling_std_7 == 0 and f.zscore_7 == 0
    assert f.rsi_14 == 0 and f.position_in_range_30 == 0


def test_first_complete_rows(spark):
    from barflow.operators.indicators import add_indicators
    out = add_indicators(series(spark, [100.0 + (i % 5) for i in range(40)]), DAILY).orderBy("date").collect()

    def first(col):
        return next(i for i, r in enumerate(out) if r[col] is not None)

    assert first("log_return_1d") == 1 and first("momentum_3d") == 3 and first("momentum_7d") == 7
    assert first("rolling_mean_7") == 6 and first("rolling_std_30") == 29 and first("rsi_14") == 14


def test_cents_rounding_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(x,) for x in (0.125, 0.375, 2.675, 1.015, 1.005)], "x double")
    assert [r.r for r in df.select(round_cents("x").alias("r")).collect()] == [0.12, 0.38, 2.68, 1.01, 1.00]


def test_missing_close_mid_series_blanks_its_windows(spark):
    closes = [100.0 + i for i in range(200)]
    closes[190] = None
    out = feature_rows(series(spark, closes), label="centered")
    dates = {r.date for r in out.select("date").collect()}
    assert START + dt.timedelta(days=190) not in dates
    assert START + dt.timedelta(days=185) in dates


def test_empty_input_gives_empty_table(spark):
    assert feature_rows(series(spark, [])).count() == 0


def test_interleaved_symbols_are_independent(spark):
    a = series(spark, [100.0 + i for i in range(200)], "A")
    b = series(spark, [500.0 - i for i in range(200)], "B")
    both = feature_rows(a.unionByName(b).orderBy(F.rand(3)).repartition(4), label="centered")
    alone = feature_rows(a, label="centered")
    assert sorted(both.where("symbol = 'A'").collect()) == sorted(alone.collect())


def test_prediction_response_defaults_only_absent_columns(spark):
    from barflow.operators.lookup import prediction_response
    df = spark.createDataFrame([(10.0, None, 0.7)], "volume double, zscore_7 double, score double")
    row = prediction_response(df).first()
    assert row.volume == 10.0 and row.zscore_7 is None and row.score == 0.7
    assert row.log_return_1d == 0.0 and row.rsi_14 == 0.0


def test_flatten_quote_columns_one_row_per_ticker(spark):
    from barflow.operators.clean import flatten_quote_columns
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 5, 9, 7), (1.0, 2.0, 0.5, 1.5, 10), (3.0, 4.0, 2.5, 3.5, 20))],
        "date timestamp, `BTC-USD` struct<open:double,high:double,low:double,close:double,volume:bigint>, "
        "`ETH-USD` struct<open:double,high:double,low:double,close:double,volume:bigint>")
    out = {r.symbol: r for r in flatten_quote_columns(df).collect()}
    assert set(out) == {"BTC-USD", "ETH-USD"} and out["ETH-USD"].close == 3.5 and out["BTC-USD"].volume == 10


def test_normalize_columns_lower_cases_and_underscores(spark):
    from barflow.operators.clean import normalize_columns
    df = spark.createDataFrame([(1, 2.0)], "`Date` int, `Stock Splits` double")
    assert normalize_columns(df).columns == ["date", "stock_splits"]


def test_union_splits_and_class_slice(spark):
    from barflow.operators.metrics import class_slice
    from barflow.operators.splits import union_splits
    a = spark.createDataFrame([(1, 1), (2, 0)], "id int, target int")
    b = spark.createDataFrame([(3, 1)], "id int, target int")
    both = union_splits(a, b)
    assert sorted(r.id for r in class_slice(both, "train", True).collect()) == [1]
    assert sorted(r.id for r in class_slice(both, "train", False).collect()) == [2]
    assert sorted(r.id for r in class_slice(both, "test", True).collect()) == [3]
