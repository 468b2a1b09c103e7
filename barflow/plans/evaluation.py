"""Evaluation of logged predictions against what the market did afterwards.

A logged prediction is judged by the documented label: did the price rise
5% within the next three daily bars of the day it was scored for. Requests
re-logged by a re-run count once (their first logging).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.clean import earliest_per_key
from barflow.operators.labels import label_forward
from barflow.operators.metrics import (
    classification_report,
    precision_recall,
    precision_recall_by_threshold,
    roc_auc,
    score_positions,
    score_quantiles,
)
from barflow.plans.daily import DAILY, daily_bars
from barflow.sources.tables import read_table

FIRST_LOGGING = ["scored_at", "log_id"]


def first_loggings(log: DataFrame) -> DataFrame:
    """Each request's first logged row (earliest scored_at, then log_id).

    ``scored_at`` is ``yyyy-MM-dd HH:mm:ss`` text, so text order is time
    order. Rows without a request id are all kept.
    """
    keyed = log.where(F.col("request_id").isNotNull())
    first = earliest_per_key(keyed, ["request_id"], FIRST_LOGGING).select(*log.columns)
    return first.unionByName(log.where(F.col("request_id").isNull()))


def realized_outcomes_of(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Attach the realized 3-day 5% rise to each first logging.

    The outcome comes from the daily bar of the row's symbol on the UTC date
    of ``bar_time``; NULL if that day has no bar or its future is unknown.
    """
    outcomes = bars.select("symbol", "date", label_forward(DAILY, 3).alias("target"))
    needed = log.select("log_id", "request_id", "symbol", "bar_time", "model_version", "score", "scored_at")
    logged = first_loggings(needed).withColumn("date", F.to_date("bar_time"))
    return (logged.join(outcomes, ["symbol", "date"], "left")
                  .select("log_id", "request_id", "symbol", "bar_time", "model_version",
                          F.year("bar_time").alias("year"), "score", "target"))


def realized_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "prediction_log")
    return realized_outcomes_of(log, daily_bars(spark, tables_dir, ("close",)))


def evaluated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realized outcomes with both a score and a known outcome."""
    return realized_outcomes(spark, tables_dir).where(F.col("score").isNotNull() & F.col("target").isNotNull())


def _with_pred(df: DataFrame) -> DataFrame:
    """``pred`` is the more likely class: score strictly above one half."""
    return df.withColumn("pred", F.when(F.col("score") > 0.5, 1).otherwise(0))


def logged_auc_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc_auc(evaluated_rows(spark, tables_dir), ["model_version", "year"])


def logged_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_report(_with_pred(evaluated_rows(spark, tables_dir)), ["model_version"])


def logged_precision_recall_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = precision_recall(_with_pred(evaluated_rows(spark, tables_dir)), ["model_version", "year"])
    return out.select("model_version", "year", "tp", "fp", "fn", "precision", "recall")


def logged_precision_recall_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return precision_recall_by_threshold(evaluated_rows(spark, tables_dir), ["model_version", "year"])


def logged_score_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = evaluated_rows(spark, tables_dir).select("log_id", "symbol", "target", "score", "bar_time")
    out = score_positions(rows, ["symbol", "target"], ["bar_time", "log_id"], F.to_date("bar_time"))
    return out.select("log_id", "symbol", "target", "score", "position")


def score_quantiles_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_quantiles(evaluated_rows(spark, tables_dir), ["model_version", "target"])
