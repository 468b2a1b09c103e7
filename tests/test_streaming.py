"""Streams equal their batch jobs across restarts; replays add nothing."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barflow.functions.calendar import calendar_parts
from barflow.operators.boosting import BoostSettings
from barflow.operators.model import fit
from barflow.operators.splits import chronological_split
from barflow.plans import daily, serving, training
from barflow.sources.schemas import MINUTE_BARS, SCORE_REQUESTS
from barflow.sources.sinks import not_stored, read_predictions, read_raw_minute_bars, write_raw_minute_bars
from barflow.sources.tables import CSV_WRITE, read_table
from barflow.streaming import jobs
from tests.conftest import SF

PARTS = 3


def land_in_parts(df, arrival, source, run):
    """Land a table in arrival-ordered parts, running the stream after each."""
    lo, hi = df.agg(F.min(arrival).cast("double"), F.max(arrival).cast("double")).first()
    part = F.least(F.floor((F.col(arrival).cast("double") - lo) / ((hi - lo) or 1.0) * PARTS), F.lit(PARTS - 1))
    tagged = df.withColumn("_part", part)
    for i in range(PARTS):
        tagged.where(F.col("_part") == i).drop("_part").write.mode("append").parquet(source)
        run().awaitTermination()


def test_stream_dedup_keeps_one_row_per_minute(spark, tmp_root):
    bars = read_table(spark, SF, "minute_bars")
    land_in_parts(bars, "polled_at", f"{tmp_root}/in", lambda: jobs.stream_deduplicate_ticks(
        spark, f"{tmp_root}/in", f"{tmp_root}/out", f"{tmp_root}/ck", available_now=True))
    out = read_raw_minute_bars(spark, f"{tmp_root}/out")
    keys = out.select("symbol", "bar_time")
    assert keys.count() == keys.distinct().count()
    assert keys.distinct().count() == bars.select("symbol", "bar_time").distinct().count()
    first = bars.groupBy("symbol", "bar_time").agg(F.min("polled_at").alias("polled_at"))
    assert out.join(first, ["symbol", "bar_time", "polled_at"], "left_anti").count() == 0


def bar(file, polled, close=1.0, minute="2024-03-05 09:07:00", symbol="AAA"):
    at = dt.datetime.fromisoformat
    return (symbol, at(minute), close, close, close, close, 5, at(polled), file)


def test_files_landing_late_are_stored_once(spark, tmp_root):
    def land(*rows):
        spark.createDataFrame(rows, MINUTE_BARS).write.mode("append").options(**CSV_WRITE).csv(f"{tmp_root}/in")
        jobs.stream_ingest_ticks(spark, f"{tmp_root}/in", f"{tmp_root}/layer", f"{tmp_root}/ck", f"{tmp_root}/q",
                                 available_now=True, fmt="csv").awaitTermination()

    land(bar("a", "2024-03-05 10:00:00"), bar("b", "2024-03-15 12:00:00"))
    land(bar("late", "2024-03-05 10:30:00"), bar("a", "2024-03-05 10:00:00"), bar("bad", "2024-03-05 10:31:00", 0.0))
    land(bar("bad", "2024-03-05 10:31:00", 0.0))
    assert sorted(r.source_file for r in read_raw_minute_bars(spark, f"{tmp_root}/layer").collect()) == ["a", "b", "late"]
    assert [r.source_file for r in spark.read.parquet(f"{tmp_root}/q").collect()] == ["bad"]


def test_first_arrival_stays_within_and_across_batches(spark, tmp_root):
    def land(*rows):
        spark.createDataFrame(rows, MINUTE_BARS).coalesce(1).write.mode("append").parquet(f"{tmp_root}/in")
        jobs.stream_deduplicate_ticks(spark, f"{tmp_root}/in", f"{tmp_root}/out", f"{tmp_root}/ck",
                                      available_now=True).awaitTermination()

    land(bar("b", "2024-03-05 09:09:00", 2.0), bar("a", "2024-03-05 09:08:00", 1.0), bar("x", "2024-03-05 09:08:00", symbol=None))
    land(bar("c", "2024-03-25 09:10:00", 3.0), bar("x", "2024-03-05 09:08:00", symbol=None))
    assert sorted(r.source_file for r in read_raw_minute_bars(spark, f"{tmp_root}/out").collect()) == ["a", "x"]


def test_a_batch_of_one_day_is_written_by_many_tasks(spark, tmp_root):
    rows = spark.range(0, 200_000, 1, 8).selectExpr(
        "uuid() AS source_file", "'AAA' AS symbol", "timestamp'2024-03-05 09:07:00' AS bar_time", "rand() AS close",
        "'2024' AS year", "'03' AS month", "'05' AS day")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1MB")
    try:
        write_raw_minute_bars(rows, f"{tmp_root}/layer")
    finally:
        spark.conf.unset(size)
    assert len(list(Path(tmp_root, "layer/year=2024/month=03/day=05").glob("*.parquet"))) > 3


def test_scores_use_the_history_of_their_moment(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(jobs, "score_request_features", lambda feats, model, settings, at: feats.withColumns({
        **calendar_parts("date"), "score": F.lit(0.5), "signal": F.lit(1), "scored_at": F.lit(at)}))
    closes = []

    def history():
        return spark.createDataFrame([("AAA", dt.datetime(2024, 3, 1 + i), c) for i, c in enumerate(closes)],
                                     "symbol string, bar_ts timestamp, close double")

    def ask(request_id):
        body = '{"Date":"2024-03-20 10:00:00","Open":1,"High":1,"Low":1,"Close":10,"Volume":3}'
        spark.createDataFrame([(request_id, dt.datetime(2024, 3, 20), "AAA", body)], SCORE_REQUESTS).write.mode(
            "append").parquet(f"{tmp_root}/in")
        jobs.stream_score_requests(spark, f"{tmp_root}/in", history, None, None, f"{tmp_root}/table", f"{tmp_root}/ck",
                                   f"{tmp_root}/q", available_now=True).awaitTermination()

    closes[:] = [1.0, 2.0, 3.0]
    ask(1)
    closes.append(7.0)
    ask(2)
    found = {r.request_id: r.momentum_3d for r in read_predictions(spark, f"{tmp_root}/table").collect()}
    assert found == {1: 9.0, 2: 8.0}


def test_a_failing_read_is_not_taken_for_an_empty_table(spark, tmp_root):
    Path(tmp_root, "table").mkdir()
    Path(tmp_root, "table/part-0.parquet").write_text("not a Parquet file")  # made up for the test
    rows = spark.createDataFrame([(1, "2024", "03", "05")], "request_id long, year string, month string, day string")
    with pytest.raises(Exception, match="(?i)parquet"):
        not_stored(rows, f"{tmp_root}/table", rows.schema, ["request_id"]).count()


def test_stream_scoring_logs_each_request_once_and_matches_batch(spark, tmp_root):
    settings = replace(BoostSettings(), max_iter=5)
    table = chronological_split(daily.feature_rows(daily.daily_bars(spark, SF)))
    model = fit(table.where("split = 'train'"), settings)
    history = daily.daily_bars(spark, SF)
    requests = read_table(spark, SF, "score_requests")
    logged = read_table(spark, SF, "prediction_log")

    def run():
        return jobs.stream_score_requests(
            spark, f"{tmp_root}/in", lambda: history, model, settings, f"{tmp_root}/table", f"{tmp_root}/ck",
            f"{tmp_root}/q", logged=[logged], clock=lambda: "2026-11-05 12:00:00", available_now=True)

    land_in_parts(requests, "received_at", f"{tmp_root}/in", run)
    run().awaitTermination()
    out = read_predictions(spark, f"{tmp_root}/table")
    assert out.count() == out.select("request_id").distinct().count()
    assert out.join(logged.select("request_id"), "request_id", "left_semi").count() == 0
    batch = training.score_requests(spark, history, requests, model, settings, "2026-11-05 12:00:00")
    fresh = batch.join(logged.select("request_id"), "request_id", "left_anti")
    cols = ["request_id", "score", "signal", "rsi_14", "year", "minute"]
    assert sorted(out.select(*cols).collect()) == sorted(fresh.select(*cols).collect())
    assert serving.validate_score_requests(spark, SF).where("NOT valid").count() >= spark.read.parquet(
        f"{tmp_root}/q").count() > 0


def test_stream_scoring_full_replay_appends_nothing(spark, tmp_root):
    """Re-reading every arrival (a fresh checkpoint) logs no request twice."""
    settings = replace(BoostSettings(), max_iter=3)
    table = chronological_split(daily.feature_rows(daily.daily_bars(spark, SF)))
    model = fit(table.where("split = 'train'"), settings)
    history = daily.daily_bars(spark, SF, ("close",))
    read_table(spark, SF, "score_requests").write.parquet(f"{tmp_root}/in")

    def run(checkpoint):
        jobs.stream_score_requests(spark, f"{tmp_root}/in", lambda: history, model, settings, f"{tmp_root}/table",
                                   checkpoint, f"{tmp_root}/q", available_now=True).awaitTermination()

    run(f"{tmp_root}/ck1")
    first = read_predictions(spark, f"{tmp_root}/table").count()
    run(f"{tmp_root}/ck2")
    out = read_predictions(spark, f"{tmp_root}/table")
    assert first > 0 and out.count() == first == out.select("request_id").distinct().count()
