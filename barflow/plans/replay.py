"""Replays the scoring service: what would each lookup have been answered at the moment it was asked?"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.calendar import calendar_parts, parse_day_first_minute
from barflow.operators.asof import request_features_asof
from barflow.operators.boosting import BoostedTrees, BoostSettings
from barflow.operators.clean import earliest_per_key
from barflow.operators.indicators import SERVING_FEATURES
from barflow.operators.lookup import asked_days_filter
from barflow.operators.model import predict, threshold_signal
from barflow.operators.requests import parse_requests
from barflow.plans.daily import daily_bars
from barflow.plans.training import saved_model
from barflow.session import scratch_path
from barflow.sources.sinks import DAY_PARTITIONS, append_to_table
from barflow.sources.tables import read_table

ANSWER = ["request_id", *SERVING_FEATURES, "score", "signal"]


def score_arrivals(requests: DataFrame, history: DataFrame, model: BoostedTrees, settings: BoostSettings, table: str,
                   quarantine: str, path: str | None = None) -> None:
    """Append the scores of valid requests to a catalogued table, and invalid requests with their error to the quarantine."""
    parsed = parse_requests(requests, "body")
    parsed.where(~F.col("valid")).select("request_id", "received_at", "symbol", "body", "error").write.mode(
        "append").parquet(quarantine)
    valid = parsed.where("valid").select("request_id", "received_at", "symbol", "date", "close", "volume")
    scored = predict(model, request_features_asof(history, valid), settings.features)
    append_to_table(scored.select(
        "symbol", F.date_trunc("minute", "date").alias("minute"), "received_at", "request_id", *SERVING_FEATURES, "score",
        threshold_signal("score", 0.5).alias("signal"), *[x.alias(name) for name, x in calendar_parts(
            "date", tuple(DAY_PARTITIONS)).items()]), table, path)


def answer_lookups(lookups: DataFrame, table: str) -> DataFrame:
    """Answer each lookup from the requests that had arrived when it was asked.

    The first request to arrive for a minute answers all lookups asked from then on, so
    there is one candidate for each symbol and minute. Only the asked days are read.
    """
    asked = lookups.withColumn("minute", parse_day_first_minute("minute_text"))
    wanted = asked.where("minute IS NOT NULL").select("symbol", "minute").distinct()
    days = wanted.select(*[x.alias(name) for name, x in calendar_parts("minute", tuple(DAY_PARTITIONS)).items()])
    scored = lookups.sparkSession.table(table).where(asked_days_filter(days)).join(wanted, ["symbol", "minute"], "left_semi")
    first = earliest_per_key(scored.select("symbol", "minute", "received_at", *ANSWER), ["symbol", "minute"],
                             ["received_at", "request_id"])
    answers = first.select("symbol", "minute", "received_at", F.struct(*ANSWER).alias("answer"))
    joined = asked.join(answers, ["symbol", "minute"], "left")
    found = F.col("received_at") <= F.col("asked_at")
    status = F.when(F.col("minute").isNull(), "invalid").when(found, "found").otherwise("not_found")
    return joined.withColumn("answer", F.when(found, F.col("answer"))).select(
        "lookup_id", status.alias("status"), "minute", "answer.*")


def replay_scoring_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all requests into a new catalogued table under the shared folder, then answer all lookups from it."""
    model, settings, _ = saved_model(spark, tables_dir)
    table = f"scored_requests_{uuid.uuid4().hex[:12]}"
    score_arrivals(read_table(spark, tables_dir, "score_requests"), daily_bars(spark, tables_dir, ("close",)).select(
        "symbol", "bar_ts", "close"), model, settings, table, scratch_path(spark, "replay_quarantine"),
        scratch_path(spark, table))
    return answer_lookups(read_table(spark, tables_dir, "lookup_requests"), table)
