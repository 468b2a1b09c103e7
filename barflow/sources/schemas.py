"""Declared schemas of every table the jobs read or write.

Nothing is inferred on read: a file with a different layout fails loudly
instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed one-minute bars, one row per landed file, in arrival order.
MINUTE_BARS = _schema(
    ("symbol", StringType()), ("bar_time", TimestampType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("polled_at", TimestampType()), ("source_file", StringType()),
)

# Vendor daily history exports, one row per symbol, day and export.
DAILY_HISTORY = _schema(
    ("symbol", StringType()), ("date", TimestampType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("dividends", DoubleType()), ("stock_splits", DoubleType()),
    ("exported_at", TimestampType()),
)

# Raw scoring requests: a JSON body per submitted request.
SCORE_REQUESTS = _schema(
    ("request_id", LongType()), ("received_at", TimestampType()),
    ("symbol", StringType()), ("body", StringType()),
)

# Append-only prediction log, as the scorer writes it.
PREDICTION_LOG = _schema(
    ("log_id", LongType()), ("request_id", LongType()), ("symbol", StringType()),
    ("bar_time", TimestampType()), ("volume", DoubleType()),
    ("log_return_1d", DoubleType()), ("zscore_7", DoubleType()), ("rolling_std_30", DoubleType()),
    ("momentum_3d", DoubleType()), ("rsi_14", DoubleType()), ("score", DoubleType()),
    ("scored_at", StringType()), ("model_version", StringType()),
    ("year", StringType()), ("month", StringType()), ("day", StringType()),
    ("hour", StringType()), ("minute", StringType()),
)

# Typed lookup keys sent to the prediction lookup.
LOOKUP_REQUESTS = _schema(
    ("lookup_id", LongType()), ("asked_at", TimestampType()),
    ("symbol", StringType()), ("minute_text", StringType()),
)

TABLES = {
    "minute_bars": MINUTE_BARS,
    "daily_history": DAILY_HISTORY,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "lookup_requests": LOOKUP_REQUESTS,
}

# The conformed raw daily bar layer.
DAILY_BARS = _schema(
    ("symbol", StringType()), ("date", DateType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("dividends", LongType()), ("stock_splits", LongType()),
)

# The raw minute bar layer, partitioned by the bar's own UTC date. Partition
# values are declared as text so that "09" stays "09" on read-back.
RAW_MINUTE_BARS = _schema(
    ("source_file", StringType()), ("symbol", StringType()), ("bar_time", TimestampType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("polled_at", TimestampType()),
    ("year", StringType()), ("month", StringType()), ("day", StringType()),
)

# The landing layer: minute bars exactly as delivered, in event-date folders.
LANDED_MINUTE_BARS = StructType(MINUTE_BARS.fields + [
    StructField(p, StringType(), True) for p in ("year", "month", "day")])

# Scoring request fields after validation.
PARSED_REQUESTS = _schema(
    ("request_id", LongType()), ("symbol", StringType()), ("valid", BooleanType()),
    ("date", TimestampType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("volume", LongType()), ("error", StringType()),
)

# What the scoring job appends to the prediction table.
SCORED_REQUESTS = _schema(
    ("request_id", LongType()), ("symbol", StringType()), ("volume", DoubleType()),
    ("log_return_1d", DoubleType()), ("zscore_7", DoubleType()), ("rolling_std_30", DoubleType()),
    ("momentum_3d", DoubleType()), ("rsi_14", DoubleType()), ("score", DoubleType()),
    ("signal", IntegerType()), ("scored_at", StringType()),
    ("year", StringType()), ("month", StringType()), ("day", StringType()),
    ("hour", StringType()), ("minute", StringType()),
)
