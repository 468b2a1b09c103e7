"""Serving jobs: request validation, as-of features, lookups and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.records import to_json_records
from barflow.operators.asof import request_features_asof as features_asof
from barflow.operators.lookup import RESPONSE_VALUES, asked_days_filter, lookup_predictions
from barflow.operators.requests import parse_requests
from barflow.plans.daily import daily_bars
from barflow.plans.evaluation import first_loggings
from barflow.session import scratch_path
from barflow.sources.schemas import PREDICTION_LOG
from barflow.sources.sinks import DAY_PARTITIONS, overwrite_partitions
from barflow.sources.tables import read_table

PARSED_COLUMNS = ["request_id", "symbol", "valid", "date", "open", "high", "low", "close", "volume", "error"]
ASOF_COLUMNS = ["request_id", "symbol", "date", "earlier_bars", "volume", "log_return_1d", "zscore_7",
                "rolling_std_30", "momentum_3d", "rsi_14"]


def validate_requests(requests: DataFrame) -> DataFrame:
    return parse_requests(requests, "body").select(*PARSED_COLUMNS)


def validate_score_requests(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed request fields, or NULLs and the reason a body is invalid.

    With ``quarantine`` given, invalid requests are also appended there with
    their error.
    """
    parsed = validate_requests(read_table(spark, tables_dir, "score_requests"))
    if quarantine:
        parsed.where(~F.col("valid")).write.mode("append").parquet(quarantine)
    return parsed


def validate_and_quarantine_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``validate_score_requests`` that also quarantines invalid bodies under the shared folder."""
    return validate_score_requests(spark, tables_dir, scratch_path(spark, "request_quarantine"))


def asof_features(history: DataFrame, parsed: DataFrame) -> DataFrame:
    """Serving features of valid parsed requests against conformed daily history."""
    valid = parsed.where(F.col("valid")).select("request_id", "symbol", "date", "close", "volume")
    return features_asof(history.select("symbol", "bar_ts", "close"), valid).select(*ASOF_COLUMNS)


def request_features_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six serving features of each valid request, as the next bar of its history."""
    return asof_features(daily_bars(spark, tables_dir, ("close",)), validate_score_requests(spark, tables_dir))


def lookup_prediction_by_minute(spark: SparkSession, tables_dir: str, predictions: str | None = None) -> DataFrame:
    """Answer every typed lookup from the prediction log.

    ``predictions`` names a prediction table partitioned by year, month and
    day; the lookup then reads only the asked days' folders. Without it the
    log in ``tables_dir`` is read.
    """
    lookups = read_table(spark, tables_dir, "lookup_requests")
    log = (spark.read.schema(PREDICTION_LOG).parquet(predictions) if predictions
           else read_table(spark, tables_dir, "prediction_log"))
    return lookup_predictions(lookups, log).select("lookup_id", "status", "minute", "log_id", *RESPONSE_VALUES)


def deduplicate_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored request once, at its first logging; rows without a request id all stay."""
    log = read_table(spark, tables_dir, "prediction_log")
    return first_loggings(log).select(*log.columns)


def compact_prediction_table(spark: SparkSession, root: str, staging: str | None = None,
                             days: DataFrame | None = None) -> DataFrame:
    """Rewrite only the partitions of a prediction table that hold re-logged requests.

    A request logged on several days stays only where it was logged first; a day
    whose rows all go is left as an empty folder. With ``days`` (year, month, day rows, e.g. the
    days a scoring run appended to) only those folders are read and
    considered. The kept rows of changed partitions are staged in the shared
    folder first, because a table cannot be overwritten while it is being
    read. Running it again changes nothing. Returns the whole table.
    """
    whole = spark.read.schema(PREDICTION_LOG).parquet(root)
    table = whole if days is None else whole.where(asked_days_filter(days))
    kept = first_loggings(table)
    dropped = table.join(kept.select("log_id"), "log_id", "left_anti")
    changed = dropped.select(*DAY_PARTITIONS).distinct()
    rewrite = kept.join(changed, DAY_PARTITIONS, "left_semi")
    emptied = changed.join(kept.select(*DAY_PARTITIONS).distinct(), DAY_PARTITIONS, "left_anti").collect()  # days only
    staging = staging or scratch_path(spark, "prediction_compaction")
    rewrite.write.mode("overwrite").parquet(staging)
    overwrite_partitions(spark.read.schema(PREDICTION_LOG).parquet(staging), root, DAY_PARTITIONS)
    nothing = spark.createDataFrame([], PREDICTION_LOG).drop(*DAY_PARTITIONS)
    for day in emptied:
        folder = "/".join(f"{name}={day[name]}" for name in DAY_PARTITIONS)
        nothing.write.mode("overwrite").parquet(f"{root}/{folder}")
    return spark.read.schema(PREDICTION_LOG).parquet(root)


def prediction_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged prediction as the JSON record the lookup service returns."""
    log = read_table(spark, tables_dir, "prediction_log")
    fields = {"Volume": "volume", **{c: c for c in RESPONSE_VALUES if c != "volume"}}
    return log.select("log_id", to_json_records(fields).alias("record"))
