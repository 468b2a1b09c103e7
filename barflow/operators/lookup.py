"""Looking logged predictions up by symbol and minute."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.calendar import calendar_parts, parse_day_first_minute
from barflow.operators.clean import earliest_per_key

MINUTE_KEYS = ["year", "month", "day", "hour", "minute"]
RESPONSE_VALUES = ["volume", "log_return_1d", "zscore_7", "rolling_std_30", "momentum_3d", "rsi_14", "score"]


def _first_prediction_order() -> list:
    """Which logged row answers a lookup: earliest scored_at, then smallest
    request_id (NULL last), then smallest log_id."""
    return [F.col("scored_at"), F.col("request_id").isNull(), F.col("request_id"), F.col("log_id")]


def first_prediction(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """The first logged row per key (see ``_first_prediction_order``)."""
    cols = ["log_id", "request_id", "scored_at", *RESPONSE_VALUES]
    return earliest_per_key(predictions.select(*keys, *cols), keys, _first_prediction_order())


def lookup_predictions(lookups: DataFrame, predictions: DataFrame, text_col: str = "minute_text") -> DataFrame:
    """Answer each lookup with the first prediction logged for its symbol and minute.

    ``status`` is 'invalid' when the minute text does not parse, 'not_found'
    when nothing is logged for it, else 'found'. The prediction table is
    joined on its year/month/day/hour/minute keys, so a table partitioned by
    year, month and day is pruned to the asked days (dynamic partition
    pruning), and only logged rows whose keys were asked are aggregated.
    """
    asked = lookups.withColumn("_asked", parse_day_first_minute(text_col)).withColumns(
        calendar_parts("_asked"))
    keys = ["symbol", *MINUTE_KEYS]
    wanted = asked.where(F.col("_asked").isNotNull()).select(*keys).distinct()
    candidates = predictions.where(asked_days_filter(wanted)).join(wanted, keys, "left_semi")
    answers = first_prediction(candidates, keys)
    out = asked.join(answers, keys, "left").drop(*MINUTE_KEYS)
    status = (F.when(F.col("_asked").isNull(), F.lit("invalid"))
               .when(F.col("log_id").isNull(), F.lit("not_found"))
               .otherwise(F.lit("found")))
    return out.withColumn("status", status).withColumnRenamed("_asked", "minute")


def asked_days_filter(wanted: DataFrame) -> Column:
    """A filter on the year/month/day partition columns naming the asked days.

    The distinct days asked are bounded by the calendar, so they are gathered to
    build a static partition filter: the scan then lists and reads only those
    days' folders.
    """
    days = wanted.select("year", "month", "day").distinct().collect()
    if not days:
        return F.lit(False)
    names = ["-".join(part for part in r if part is not None) for r in days]  # as concat_ws skips NULLs
    return F.concat_ws("-", F.col("year"), F.col("month"), F.col("day")).isin(names)


def lookup_prediction(predictions: DataFrame, symbol: str, minute_text: str) -> DataFrame:
    """One lookup with literal keys: the filters reach the scan, so a table
    partitioned by year, month and day reads only that day's folder."""
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})", minute_text)
    if not m:
        return predictions.limit(0).select(*RESPONSE_VALUES)
    d, mo, y, h, mi = (int(g) for g in m.groups())
    cond = ((F.col("symbol") == symbol) & (F.col("year") == f"{y:04d}") & (F.col("month") == f"{mo:02d}")
            & (F.col("day") == f"{d:02d}") & (F.col("hour") == f"{h:02d}") & (F.col("minute") == f"{mi:02d}"))
    return first_prediction(predictions.where(cond), ["symbol"]).select("log_id", *RESPONSE_VALUES)


def prediction_response(df: DataFrame) -> DataFrame:
    """The lookup response: the six features and the score as doubles.

    A column missing from the logged rows answers 0.0, except ``volume``,
    which is required. A NULL value is returned as NULL, not defaulted.
    """
    if "volume" not in df.columns:
        raise ValueError("logged predictions need a volume column")
    return df.select(*[(F.col(c) if c in df.columns else F.lit(0.0)).cast("double").alias(c)
                       for c in RESPONSE_VALUES])
