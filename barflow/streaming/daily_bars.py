"""Keeps daily bars current from the live minute feed, also for days that had closed.

For each minute only its first and its last arrival matter. Each batch is reduced to
these and added to the folders of the days it touches; then those days, and no others,
are rolled up anew from all that has arrived for them. So the result doesn't depend on
how the arrivals fall into batches, a bar may be late by any time, and a batch that is
replayed after a restart replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.prices import conform_price
from barflow.operators.clean import PRICE_COLUMNS, conform_bars
from barflow.plans.monitoring import daily_from_minutes
from barflow.streaming.jobs import PRODUCTION_TRIGGER, read_landing

ARRIVED = ("symbol string, bar_time timestamp, first struct<polled_at:timestamp,source_file:string,close:double>, "
           "last struct<polled_at:timestamp,source_file:string,open:double,high:double,low:double,close:double,volume:bigint>, "
           "date date, batch bigint")
DAILY = ("symbol string, minutes bigint, open double, high double, low double, close double, volume bigint, "
         "corrected_minutes bigint, late_minutes bigint, date date")
COLUMNS = ["symbol", "date", "minutes", *PRICE_COLUMNS, "volume", "corrected_minutes", "late_minutes"]


def first_and_last(arrivals: DataFrame) -> DataFrame:
    """The first and the last arrival of each minute; structs compare by time of arrival, then file name."""
    return arrivals.groupBy("symbol", "bar_time").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def rolled_up(arrived: DataFrame) -> DataFrame:
    """Daily bars with how many of their minutes were corrected, and how many came on a later day."""
    minutes = conform_bars(first_and_last(arrived).select(
        "symbol", "bar_time", "last.*", conform_price("first.close").alias("first_close")))
    corrected = ~F.col("close").eqNullSafe(F.col("first_close"))
    late = F.to_date("polled_at") > F.to_date("bar_time")
    return daily_from_minutes(minutes, F.count_if(corrected).alias("corrected_minutes"),
                              F.count_if(late).alias("late_minutes"))


def replace_folders(rows: DataFrame, root: str, folders: list[str]) -> None:
    """Write rows into the folders they belong to, in place of what these held."""
    rows.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *folders).parquet(root)


def store_arrivals(bars: DataFrame, root: str, batch: int) -> None:
    """Add a batch of minute bars to what has arrived and rewrite the days it touches."""
    spark = bars.sparkSession
    arrival = [F.col("polled_at"), F.col("source_file")]
    rows = first_and_last(bars.select(
        "symbol", "bar_time", F.struct(*arrival, "close").alias("first"),
        F.struct(*arrival, *PRICE_COLUMNS, "volume").alias("last")))
    rows = rows.select("*", F.to_date("bar_time").alias("date"), F.lit(batch).cast("long").alias("batch")).persist()
    days = rows.select("date").distinct()
    dates = [r.date for r in days.collect()]  # bounded by the calendar
    if dates:
        replace_folders(rows, f"{root}/arrived", ["date", "batch"])
        # Only the folders of these days are listed and read.
        arrived = spark.read.schema(ARRIVED).option("basePath", f"{root}/arrived").parquet(
            *[f"{root}/arrived/date={x}" for x in dates])
        # A row without symbol stands for each day, so that a day that lost its last bar is replaced too.
        whole = rolled_up(arrived).unionByName(days, allowMissingColumns=True)
        replace_folders(whole, f"{root}/daily", ["date"])
    rows.unpersist()


def stream_daily_bars(spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = False,
                      every: str = PRODUCTION_TRIGGER, max_files: int | None = None) -> StreamingQuery:
    """Roll the minute bars landing in ``source`` up to daily bars under ``root``, and correct days as bars arrive late."""
    writer = read_landing(spark, source, max_files=max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: store_arrivals(batch, root, number))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def current_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The daily bars as of the last batch, days still open included."""
    return spark.read.schema(DAILY).parquet(f"{root}/daily").where(F.col("symbol").isNotNull()).select(*COLUMNS)
