"""Request bodies and lookup keys that look right but aren't; all made up for these tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from barflow.functions.calendar import parse_day_first_minute
from barflow.operators.requests import parse_requests
from barflow.plans.serving import compact_prediction_table
from barflow.sources.schemas import PREDICTION_LOG

GOOD = {"Date": "2026-09-14 10:00:00", "Open": 1, "High": "2.5", "Low": 1, "Close": 2, "Volume": 7}


def body(**changed):
    return json.dumps(GOOD | changed)


def test_only_whole_objects_with_whole_volumes_are_valid(spark):
    bad = [body() + " garbage", body() + '{"a":1}', body() + "}", body().replace('"', "'"), "[1]", "7",
           body(Date="2026-09-14 10:00:00\n"), body(Date="2026-09-14 10:00:60"), body(Volume=1e-20),
           body(Volume="7.0000000000000000001"), body().replace(": 7", ": 9007199254740993.5")]
    good = {body(): 7, body(Volume="7.0"): 7, body(Volume=2.0): 2, body(Volume="3e2"): 300, " " + body(Volume=9007199254740993): 9007199254740993}
    rows = parse_requests(spark.createDataFrame([(x,) for x in [*bad, *good]], "body string")).collect()
    assert [r.body for r in rows if r.valid and r.body not in good] == []
    assert {r.body: r.volume for r in rows if r.valid} == good


@pytest.mark.parametrize("text", ["05/03/2024 09:07\n", " 05/03/2024 09:07", "31/02/2024 09:07"])
def test_lookup_minutes_allow_nothing_else(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_day_first_minute("t")).first()[0] is None


def test_compaction_across_days(spark, tmp_root):
    def row(log, request, day, scored):
        values = dict.fromkeys(PREDICTION_LOG.fieldNames())
        return values | {"log_id": log, "request_id": request, "symbol": "A", "scored_at": scored, "year": "2026",
                         "month": "09", "day": day, "hour": "00", "minute": "00"}
    rows = [row(1, 1, "01", "2026-09-01 00:00:00"), row(2, 1, "02", "2026-09-02 00:00:00"),
            row(3, 2, "03", "2026-09-03 00:00:00"), row(4, 1, "03", "2026-09-03 00:00:00")]
    root = f"{tmp_root}/log"
    spark.createDataFrame([tuple(r.values()) for r in rows], PREDICTION_LOG).write.partitionBy("year", "month", "day").parquet(root)
    for _ in range(2):
        assert sorted(r.log_id for r in compact_prediction_table(spark, root).select(F.col("log_id")).collect()) == [1, 3]
