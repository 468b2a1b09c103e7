"""Daily bars from a live feed, the catalogued table of scores, and alerts within the day."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from barflow.operators.boosting import BoostSettings
from barflow.operators.model import fit
from barflow.plans import daily, replay
from barflow.plans.serving import validate_score_requests
from barflow.sources.schemas import MINUTE_BARS
from barflow.sources.tables import read_table
from barflow.streaming import daily_bars
from barflow.streaming.daily_bars_sql import CURRENT_DAILY_BARS_SQL
from tests.conftest import ODD, SF, assert_matches
from tests.test_streaming import land_in_parts


@pytest.fixture(scope="module")
def small_model(spark):
    settings = replace(BoostSettings(), max_iter=3)
    return fit(daily.feature_rows(daily.daily_bars(spark, SF)), settings), settings, ""


@pytest.mark.parametrize("tables", [SF, ODD])
def test_streamed_days_equal_all_arrivals(spark, duck, duck_odd, tmp_root, tables):
    land_in_parts(read_table(spark, tables, "minute_bars"), "polled_at", f"{tmp_root}/in", lambda: daily_bars.stream_daily_bars(
        spark, f"{tmp_root}/in", tmp_root, f"{tmp_root}/ck", available_now=True))
    assert_matches(daily_bars.current_daily_bars(spark, tmp_root), duck if tables == SF else duck_odd, CURRENT_DAILY_BARS_SQL,
                   ["symbol", "date"])


def bars(spark, *rows):
    """Bars made up for this test: minute, close, time of arrival and file."""
    return spark.createDataFrame(
        [("A", at, close, close, close, close, 1, polled, name) for at, close, polled, name in rows], MINUTE_BARS)


def test_late_bars_reopen_only_their_day(spark, tmp_root):
    one, two = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 2, 10)
    later = dt.datetime(2024, 6, 1)
    daily_bars.store_arrivals(bars(spark, (one, 5.0, one, "a"), (two, 6.0, two, "b")), tmp_root, 0)
    state = lambda: {r.date.day: (r.close, r.corrected_minutes, r.late_minutes)
                     for r in daily_bars.current_daily_bars(spark, tmp_root).collect()}
    files = lambda day: sorted(r[0] for r in spark.read.parquet(f"{tmp_root}/daily/date={day}").select(
        "_metadata.file_path").distinct().collect())
    assert state() == {1: (5.0, 0, 0), 2: (6.0, 0, 0)}
    untouched = files("2024-05-02")
    for _ in range(2):  # a replayed batch changes nothing
        daily_bars.store_arrivals(bars(spark, (one, 7.0, later, "c")), tmp_root, 1)
        assert state() == {1: (7.0, 1, 1), 2: (6.0, 0, 0)}
    assert files("2024-05-02") == untouched
    daily_bars.store_arrivals(bars(spark, (one, None, later, "d")), tmp_root, 2)
    assert state() == {2: (6.0, 0, 0)}
    daily_bars.store_arrivals(bars(spark, (one, 8.0, one - dt.timedelta(1), "e")), tmp_root, 3)  # older than what is known
    assert state() == {2: (6.0, 0, 0)}
    daily_bars.store_arrivals(bars(spark).limit(0), tmp_root, 4)
    assert state() == {2: (6.0, 0, 0)}


def test_lookups_see_only_what_had_arrived(spark, small_model, monkeypatch):
    monkeypatch.setattr(replay, "saved_model", lambda *_: small_model)
    out = replay.replay_scoring_service(spark, SF).cache()
    valid = validate_score_requests(spark, SF).where("valid").select("request_id", "symbol", F.date_trunc("minute", "date").alias("minute"))
    arrived = {}
    for r in valid.join(read_table(spark, SF, "score_requests").select("request_id", "received_at"), "request_id").collect():
        arrived.setdefault((r.symbol, r.minute), []).append((r.received_at, r.request_id))
    asked = {r.lookup_id: r for r in read_table(spark, SF, "lookup_requests").collect()}
    rows = out.collect()
    assert len(rows) == len(asked) and {r.status for r in rows} == {"invalid", "found", "not_found"}
    for r in rows:
        known = [x for x in arrived.get((asked[r.lookup_id].symbol, r.minute), []) if x[0] <= asked[r.lookup_id].asked_at]
        assert r.request_id == (min(known)[1] if known else None)
        assert r.status == ("invalid" if r.minute is None else "found" if known else "not_found")
        assert (r.signal is None) == (not known) and (r.score is None or 0 <= r.score <= 1)


def test_appended_days_show_under_the_table_name(spark, small_model, tmp_root):
    requests = read_table(spark, SF, "score_requests")
    history = daily.daily_bars(spark, SF, ("close",)).select("symbol", "bar_ts", "close")
    middle = requests.agg(F.percentile("request_id", 0.5)).first()[0]
    counts = []
    for k, part in enumerate([requests.where(F.col("request_id") <= middle), requests.where(F.col("request_id") > middle)]):
        replay.score_arrivals(part, history, *small_model[:2], "scores_in_two_parts", f"{tmp_root}/bad", f"{tmp_root}/scores")
        counts.append(spark.table("scores_in_two_parts").count())
    valid = validate_score_requests(spark, SF).where("valid").count()
    assert 0 < counts[0] < counts[1] == valid
    assert spark.read.parquet(f"{tmp_root}/bad").count() == requests.count() - valid
    spark.sql("DROP TABLE scores_in_two_parts")
