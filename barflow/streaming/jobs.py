"""Structured Streaming jobs: landing minute bars, de-duplicating the live
feed, daily maxima under a watermark, and scoring requests as they arrive.

Every job reads a folder of arriving files with a declared schema and keeps
its progress in a checkpoint folder, so a restart resumes without losing or
repeating input. Jobs that store single rows skip what a replayed batch has
already written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.calendar import calendar_parts
from barflow.functions.prices import conform_price
from barflow.operators.asof import request_features_asof
from barflow.operators.boosting import BoostedTrees, BoostSettings
from barflow.operators.clean import conform_bars, earliest_per_key
from barflow.operators.requests import parse_requests
from barflow.plans.minute import RAW_COLUMNS, store_minute_bars
from barflow.plans.serving import ASOF_COLUMNS, PARSED_COLUMNS
from barflow.plans.training import score_request_features
from barflow.sources.schemas import MINUTE_BARS, RAW_MINUTE_BARS, SCORE_REQUESTS, SCORED_REQUESTS
from barflow.sources.sinks import DAY_PARTITIONS, append_predictions, by_day, not_stored, write_raw_minute_bars
from barflow.sources.tables import read_options

MINUTE_KEY = ["symbol", "bar_time"]
PRODUCTION_TRIGGER = "2 minutes"


def _trigger(writer, available_now: bool, every: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


def read_landing(spark: SparkSession, source: str, schema=MINUTE_BARS, max_files: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Stream the files landing in ``source`` (Parquet, or CSV with a header) with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt).options(**read_options(fmt))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source)


# ------------------------------------------------------------------ ingest

def stream_ingest_ticks(spark: SparkSession, source: str, root: str, checkpoint: str, quarantine: str,
                        available_now: bool = False, every: str = PRODUCTION_TRIGGER,
                        max_files: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Continuously land cleaned minute bars by event date, and quarantine the rest.

    Each micro-batch is stored as the batch job would store it. What was
    landed before is looked up in the day folders the batch touches, so a file
    is stored once however late it lands or often it is replayed, and no state
    grows with the feed.
    """
    writer = (read_landing(spark, source, max_files=max_files, fmt=fmt).writeStream
              .foreachBatch(lambda batch, _: store_minute_bars(batch, root, quarantine))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, every).start()


# ---------------------------------------------------------- de-duplication

def stream_deduplicate_ticks(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             available_now: bool = False, every: str = PRODUCTION_TRIGGER,
                             max_files: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Keep the first arrival per (symbol, bar_time) of the live feed.

    Of several arrivals in one micro-batch the earliest polled stays, ties to
    the smallest file name. Minutes of former batches are looked up in the day
    folders the batch touches, so nothing is held between batches and a
    delivery can't be too late to be recognised.
    """
    def one_batch(batch: DataFrame, _: int) -> None:
        first = conform_bars(earliest_per_key(batch, MINUTE_KEY, ["polled_at", "source_file"]))
        parts = calendar_parts("bar_time", ("year", "month", "day"))
        rows = first.withColumns(parts).select(*RAW_COLUMNS)
        write_raw_minute_bars(not_stored(rows, sink, RAW_MINUTE_BARS, MINUTE_KEY), sink)

    writer = (read_landing(spark, source, max_files=max_files, fmt=fmt).writeStream
              .foreachBatch(one_batch).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, every).start()


# ----------------------------------------------------------- daily maxima

def stream_daily_max_close(spark: SparkSession, source: str, sink: str, checkpoint: str, delay: str = "3 days",
                           available_now: bool = False, every: str = PRODUCTION_TRIGGER,
                           max_files: int | None = None) -> StreamingQuery:
    """Each symbol's maximum close per UTC day, emitted once the day has closed.

    A day is final when the watermark (newest bar time minus ``delay``)
    passes its end; bars later than that are left to the batch refine job,
    which rewrites the day's partition.
    """
    bars = read_landing(spark, source, max_files=max_files).withWatermark("bar_time", delay)
    daily = (bars.groupBy("symbol", F.window("bar_time", "1 day").alias("w"))
                 .agg(F.max(conform_price("close")).alias("max_close"))
                 .select("symbol", F.to_date(F.col("w.start")).alias("date"), "max_close")
                 .repartition("date"))
    writer = (daily.writeStream.outputMode("append").format("parquet")
                   .option("checkpointLocation", checkpoint).option("path", sink))
    return _trigger(writer, available_now, every).start()


# ----------------------------------------------------------------- scoring

def utc_now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def stream_score_requests(spark: SparkSession, source: str, history: Callable[[], DataFrame], model: BoostedTrees,
                          settings: BoostSettings, table: str, checkpoint: str, quarantine: str,
                          logged: list[DataFrame] = (), clock: Callable[[], str] = utc_now,
                          available_now: bool = False, every: str = PRODUCTION_TRIGGER,
                          max_files: int | None = None) -> StreamingQuery:
    """Score requests as they arrive and log each request id once.

    Each micro-batch validates its requests (invalid ones go to quarantine),
    computes as-of features from the closes that ``history`` returns at that
    moment, skips request ids already in ``logged`` or in the prediction table
    (read only in the batch's days), scores with the saved model and appends
    to the table. Only the history of the batch's symbols is prepared, and
    nothing is held between batches. A replayed batch finds its rows already
    logged and appends nothing.
    """
    def one_batch(batch: DataFrame, _: int) -> None:
        parsed = parse_requests(batch.dropDuplicates(["request_id"]), "body").select(
            *PARSED_COLUMNS, "received_at").persist()
        fresh = parsed
        ids = parsed.agg(F.min("request_id"), F.max("request_id")).first()
        for log in logged:  # the range lets the scan skip row groups
            seen = log.select(F.col("request_id").cast("long")).where(F.col("request_id").between(*map(F.lit, ids)))
            fresh = fresh.join(seen, "request_id", "left_anti")
        bad = fresh.where(~F.col("valid")).withColumns(calendar_parts("received_at", ("year", "month", "day")))
        by_day(not_stored(bad, quarantine, bad.schema, ["request_id"])).write.mode("append").partitionBy(
            *DAY_PARTITIONS).parquet(quarantine)
        valid = fresh.where(F.col("valid")).withColumns(calendar_parts("date", ("year", "month", "day")))
        valid = not_stored(valid, table, SCORED_REQUESTS, ["request_id"]).select(
            "request_id", "symbol", "date", "close", "volume")
        closes = history().select("symbol", "bar_ts", "close").join(
            valid.select("symbol").distinct(), "symbol", "left_semi")
        feats = request_features_asof(closes, valid).select(*ASOF_COLUMNS)
        append_predictions(score_request_features(feats, model, settings, clock()), table)
        parsed.unpersist()

    requests = read_landing(spark, source, SCORE_REQUESTS, max_files)
    writer = requests.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()
