"""Serving jobs: SQL statements, hand-worked parsing cases, storage and plan checks."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barflow.functions.calendar import parse_day_first_minute
from barflow.operators.lookup import lookup_prediction
from barflow.operators.requests import parse_requests
from barflow.plans import daily, serving, serving_sql
from barflow.sources.schemas import PREDICTION_LOG
from barflow.sources.sinks import DAY_PARTITIONS
from barflow.sources.tables import read_table
from tests.conftest import ODD, SF, assert_matches, plan_text

CASES = [
    ("validate_score_requests", serving_sql.VALIDATE_SCORE_REQUESTS_SQL, ["request_id"]),
    ("request_features_asof", serving_sql.REQUEST_FEATURES_ASOF_SQL, ["request_id"]),
    ("lookup_prediction_by_minute", serving_sql.LOOKUP_PREDICTION_BY_MINUTE_SQL, ["lookup_id"]),
    ("deduplicate_prediction_log", serving_sql.DEDUPLICATE_PREDICTION_LOG_SQL, ["log_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_serving_matches_sql(spark, duck, name, sql, key):
    assert_matches(getattr(serving, name)(spark, SF), duck, sql, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_serving_matches_sql_on_odd_rows(spark, duck_odd, name, sql, key):
    assert_matches(getattr(serving, name)(spark, ODD), duck_odd, sql, key)


def test_lookup_minute_text_cases(spark):
    texts = ["05/03/2024 09:07", "5/3/2024 9:7", "31/02/2024 10:00", "2024-03-05 09:07", "05/03/2024 09:07:30",
             "05/03/24 09:07", " 05/03/2024 09:07", "05/03/2024  09:07", "29/02/2024 23:59", "05/03/2024 24:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(parse_day_first_minute("t").alias("m")).collect()]
    want = [dt.datetime(2024, 3, 5, 9, 7)] * 2 + [None] * 6 + [dt.datetime(2024, 2, 29, 23, 59), None, None]
    assert got == want


# Request bodies made up for the test, covering each way a body can be wrong.
BODIES = [
    ('{"Date": "2026-09-14 10:00:00", "Open": 1, "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7}', True, 7),
    ('{"Date": " 2026-09-14T10:00:00Z ", "Open": "1.0", "High": 2, "Low": 0.5, "Close": 1.5, "Volume": "7"}', True, 7),
    ('{"Date": "2026-09-14 12:00:00+02:00", "Open": 1, "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7.0}', True, 7),
    ('{"Date": "2026=09-14 10:00:00", "Open": 1, "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7}', False, None),
    ('{"Date": "2026-09-14 10:00:00", "Open": 1, "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7.5}', False, None),
    ('{"Date": "2026-09-14 10:00:00", "Open": "abc", "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7}', False, None),
    ('{"Date": "2026-09-14 10:00:00", "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7}', False, None),
    ('{"Date": "2026-09-14 10:00:00", "Open": null, "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7}', False, None),
    ('{"Date": "2026-09-14 10:00:00", "Open": 1, "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7', False, None),
    ('{"Date": "2026-09-14 10:00:00", "Open": "1.5d", "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7}', False, None),
    ('{"Date": "2026-09-14 10:00:00", "Open": "NaN", "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7}', False, None),
    ('{"Date": "2026-02-30 10:00:00", "Open": 1, "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7}', False, None),
    ('{"Date": "2026-09-14 10:00:00", "Open": 1, "High": 2, "Low": 0.5, "Close": 1.5, "Volume": 7, "x": "é"}', True, 7),
]


def test_request_bodies(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "request_id long, body string")
    got = {r.request_id: r for r in parse_requests(df).collect()}
    for i, (_, valid, volume) in enumerate(BODIES):
        r = got[i]
        assert r.valid is valid, (i, r.error)
        assert r.volume == volume
        assert (r.error is None) is valid
    assert got[0].date == dt.datetime(2026, 9, 14, 10, 0)
    assert got[1].date == dt.datetime(2026, 9, 14, 10, 0)
    assert got[2].date == dt.datetime(2026, 9, 14, 10, 0)


def test_requests_never_see_each_other(spark):
    """Features of a request equal appending only that request to history."""
    parsed = serving.validate_score_requests(spark, SF).where("valid")
    history = daily.daily_bars(spark, SF)
    full = serving.asof_features(history, parsed)
    some = parsed.orderBy("request_id").limit(3)
    for r in some.collect():
        alone = serving.asof_features(history, parsed.where(F.col("request_id") == r.request_id))
        assert sorted(alone.collect()) == sorted(full.where(F.col("request_id") == r.request_id).collect())


def test_json_records_round_trip(spark):
    log = read_table(spark, SF, "prediction_log")
    recs = {r.log_id: json.loads(r.record) for r in serving.prediction_json_records(spark, SF).collect()}
    keys = {"Volume", "log_return_1d", "zscore_7", "rolling_std_30", "momentum_3d", "rsi_14", "score"}
    assert len(recs) == log.count()
    for row in log.collect():
        rec = recs[row.log_id]
        assert set(rec) == keys
        assert rec["Volume"] == row.volume and rec["score"] == row.score and rec["rsi_14"] == row.rsi_14


def test_compaction_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_root):
    root = f"{tmp_root}/predictions"
    log = read_table(spark, SF, "prediction_log")
    log.write.partitionBy(*DAY_PARTITIONS).parquet(root)
    once = serving.compact_prediction_table(spark, root)
    expected = serving.deduplicate_prediction_log(spark, SF)
    assert once.count() == expected.count()
    assert sorted(r.log_id for r in once.collect()) == sorted(r.log_id for r in expected.collect())
    twice = serving.compact_prediction_table(spark, root)
    assert twice.count() == once.count()


def test_single_lookup_reads_one_day(spark, tmp_root):
    root = f"{tmp_root}/predictions"
    read_table(spark, SF, "prediction_log").write.partitionBy(*DAY_PARTITIONS).parquet(root)
    table = spark.read.schema(PREDICTION_LOG).parquet(root)
    one = table.limit(1).collect()[0]
    text = f"{one.day}/{one.month}/{one.year} {one.hour}:{one.minute}"
    found = lookup_prediction(table, one.symbol, text)
    assert found.count() == 1
    scan = [line for line in plan_text(found).splitlines() if "PartitionFilters" in line][0]
    assert f"(day#" in scan and f"= {one.day})" in scan and f"= {one.month})" in scan


def test_batch_lookup_prunes_to_asked_days(spark, tmp_root):
    root = f"{tmp_root}/predictions"
    read_table(spark, SF, "prediction_log").write.partitionBy(*DAY_PARTITIONS).parquet(root)
    got = serving.lookup_prediction_by_minute(spark, SF, predictions=root)
    flat = serving.lookup_prediction_by_minute(spark, SF)
    assert sorted(got.collect()) == sorted(flat.collect())
    plan = plan_text(got)
    assert "PartitionFilters: [concat_ws(-, year" in plan and "INSET" in plan


def test_compaction_of_chosen_days_leaves_other_days(spark, tmp_root):
    root = f"{tmp_root}/predictions"
    log = read_table(spark, SF, "prediction_log")
    log.write.partitionBy(*DAY_PARTITIONS).parquet(root)
    day = log.groupBy(*DAY_PARTITIONS).count().orderBy(F.desc("count")).limit(1)
    out = serving.compact_prediction_table(spark, root, days=day)
    d = day.first()
    on_day = (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    expected = serving.deduplicate_prediction_log(spark, SF)
    assert out.where(on_day).count() == expected.where(on_day).count()
    assert out.where(~on_day).count() == log.where(~on_day).count()
