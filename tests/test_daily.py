"""Daily jobs against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from barflow.plans import daily, daily_sql
from barflow.sources.tables import CSV_WRITE
from tests.conftest import ODD, SF, assert_matches

CASES = [
    ("backfill_daily_history", daily_sql.BACKFILL_DAILY_HISTORY_SQL, ["symbol", "date"]),
    ("quarantined_daily_rows", daily_sql.QUARANTINED_DAILY_ROWS_SQL, ["symbol", "date"]),
    ("price_rise_labels", daily_sql.PRICE_RISE_LABELS_SQL, ["symbol", "date"]),
    ("daily_serving_features", daily_sql.DAILY_SERVING_FEATURES_SQL, ["symbol", "date"]),
    ("model_inputs_and_label", daily_sql.MODEL_INPUTS_AND_LABEL_SQL, ["symbol", "date"]),
    ("build_feature_table", daily_sql.BUILD_FEATURE_TABLE_SQL, ["symbol", "date"]),
    ("build_feature_table_as_coded", daily_sql.BUILD_FEATURE_TABLE_AS_CODED_SQL, ["symbol", "date"]),
    ("feature_table_profile", daily_sql.FEATURE_TABLE_PROFILE_SQL, ["year"]),
    ("chronological_split", daily_sql.CHRONOLOGICAL_SPLIT_SQL, ["symbol", "split"]),
    ("stratified_folds", daily_sql.STRATIFIED_FOLDS_SQL, ["symbol", "date"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_daily_job_matches_sql(spark, duck, name, sql, key):
    assert_matches(getattr(daily, name)(spark, SF), duck, sql, key)


@pytest.mark.parametrize("name,sql,key", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_daily_job_matches_sql_on_odd_rows(spark, duck_odd, name, sql, key):
    assert_matches(getattr(daily, name)(spark, ODD), duck_odd, sql, key)


def test_backfill_and_quarantine_cover_every_day_once(spark):
    kept = daily.backfill_daily_history(spark, SF).select("symbol", "date")
    refused = daily.quarantined_daily_rows(spark, SF).select("symbol", "date")
    both = kept.unionByName(refused)
    assert both.count() == both.distinct().count()
    days = spark.read.parquet(f"{SF}/daily_history.parquet").selectExpr("symbol", "to_date(date) AS date").distinct()
    assert both.count() == days.count()


def test_backfill_rerun_replaces_only_its_snapshot(spark, tmp_root):
    daily.backfill_daily_history(spark, SF, run_date="2026-11-01", root=tmp_root)
    first = daily.backfill_daily_history(spark, SF, run_date="2026-11-02", root=tmp_root).count()
    again = daily.backfill_daily_history(spark, SF, run_date="2026-11-02", root=tmp_root).count()
    other = spark.read.option("header", True).csv(f"{tmp_root}/snapshot_date=2026-11-01").count()
    assert first == again == other


def test_sample_request_bars_are_real_bars_and_repeatable(spark):
    picks = daily.sample_request_bars(spark, SF)
    again = daily.sample_request_bars(spark.newSession(), SF)
    assert sorted(picks.collect()) == sorted(again.collect())
    bars = daily.daily_bars(spark, SF).selectExpr(
        "symbol", "date_format(date, 'yyyy-MM-dd 00:00:00') AS Date", "open AS Open", "high AS High",
        "low AS Low", "close AS Close", "volume AS Volume")
    assert picks.exceptAll(bars).count() == 0
    assert picks.count() == bars.select("symbol").distinct().count()


VENDOR = ("Symbol string, Date timestamp, Open double, High double, Low double, Close double, Volume long, "
          "Dividends double, `Stock Splits` double, Exported_At timestamp, Note string")


def vendor_row(symbol, splits=0.0):
    day = dt.datetime(2024, 3, 5)
    return symbol, day, 1.0, 2.0, 0.5, 1.5, 7, 0.0, splits, day, "x"


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_vendor_headers_and_odd_symbols_survive(spark, tmp_root, fmt):
    symbols = ["BTC", "BTC ", " BTC", "", None, "a\nb", 'q"x,']
    rows = spark.createDataFrame([*map(vendor_row, symbols), vendor_row("split", 0.5)], VENDOR)
    rows.write.format(fmt).options(**(CSV_WRITE if fmt == "csv" else {})).save(f"{tmp_root}/daily_history.{fmt}")
    kept = daily.backfill_daily_history(spark, tmp_root, root=f"{tmp_root}/layer", fmt=fmt).collect()
    assert sorted((r.symbol for r in kept), key=str) == sorted(symbols, key=str)
    assert {(r.close, r.volume, r.stock_splits) for r in kept} == {(1.5, 7, 0)}
    refused = spark.read.parquet(f"{tmp_root}/layer_quarantine").collect()
    assert [(r.symbol, r.reason) for r in refused] == [("split", "fractional_stock_splits")]


def test_a_vendor_file_without_a_declared_column_is_refused(spark, tmp_root):
    spark.createDataFrame([vendor_row("BTC")], VENDOR).drop("Close").write.parquet(f"{tmp_root}/daily_history.parquet")
    with pytest.raises(ValueError, match="close"):
        daily.backfill_daily_history(spark, tmp_root)
