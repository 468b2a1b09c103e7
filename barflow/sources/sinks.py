"""Writers for the bar layers, the feature table and the prediction table.

Paths are always arguments. Writers only ever replace the folders they are
told to replace: snapshots by run date, refined tables by partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.operators.lookup import asked_days_filter
from barflow.sources.schemas import DAILY_BARS, RAW_MINUTE_BARS, SCORED_REQUESTS
from barflow.sources.tables import CSV_WRITE, read_options

DAY_PARTITIONS = ["year", "month", "day"]


def snapshot_path(root: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/snapshot_date={run_date}"


def write_history_snapshot(df: DataFrame, root: str, run_date: str) -> str:
    """Write all daily history as CSV with a header, one snapshot per run date.

    A rerun for the same run date replaces that snapshot and no other.
    """
    path = snapshot_path(root, run_date)
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)
    return path


def read_history_snapshot(spark: SparkSession, root: str, run_date: str,
                          schema: StructType = DAILY_BARS) -> DataFrame:
    return spark.read.schema(schema).options(**read_options("csv")).csv(snapshot_path(root, run_date))


def by_day(df: DataFrame) -> DataFrame:
    """Cluster rows by day before a write into day folders.

    Tasks are sized from the data at run time: a small day is one file, and a day
    that holds most of the rows is split over many tasks.
    """
    return df.hint("rebalance", *DAY_PARTITIONS)


def not_stored(rows: DataFrame, root: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` the table under ``root`` doesn't hold yet.

    Equal keys share a day, so only the day folders of ``rows`` are read. A
    table that doesn't exist yet holds nothing; any other failure is raised.
    """
    try:
        table = rows.sparkSession.read.schema(schema).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    stored = table.where(asked_days_filter(rows)).select(*(F.col(k).alias(f"_stored_{k}") for k in keys))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys))
    return rows.join(stored, same, "left_anti")


def write_raw_minute_bars(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Append bars to the raw layer, foldered ``year=/month=/day=`` by the bar's date.

    Spark names every file uniquely, so appends never overwrite each other.
    """
    options = CSV_WRITE if fmt == "csv" else {}
    by_day(df).write.mode("append").partitionBy(*DAY_PARTITIONS).format(fmt).options(**options).save(root)


def read_raw_minute_bars(spark: SparkSession, root: str, fmt: str = "parquet",
                         schema: StructType = RAW_MINUTE_BARS) -> DataFrame:
    """Read the raw minute layer. Partition columns are declared as text, so a
    zero-padded "09" reads back as "09", not 9."""
    return spark.read.schema(schema).format(fmt).options(**read_options(fmt)).load(root)


def overwrite_partitions(df: DataFrame, root: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; leave all others alone."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).format(fmt).save(root))


def write_feature_table(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Write the feature table as Parquet partitioned by calendar year."""
    (df.withColumn("year", F.year(date_col)).write.mode("overwrite")
       .partitionBy("year").parquet(path))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("year")


def append_predictions(df: DataFrame, root: str) -> None:
    """Append scored rows to the prediction table, partitioned by year, month and day.

    Rows are not de-duplicated here; the streaming scorer skips request ids
    that are already logged, and ``compact_prediction_table`` removes re-runs.
    """
    by_day(df).write.mode("append").partitionBy(*DAY_PARTITIONS).parquet(root)


def append_to_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append rows to a catalogued table partitioned by year, month and day, creating it at first.

    New rows and days show at once to everyone who reads the table by its name.
    ``path`` places a new table outside the warehouse.
    """
    writer = by_day(df).write.mode("append").partitionBy(*DAY_PARTITIONS).format("parquet")
    (writer.option("path", path) if path else writer).saveAsTable(table)


def read_predictions(spark: SparkSession, root: str, schema: StructType = SCORED_REQUESTS) -> DataFrame:
    return spark.read.schema(schema).parquet(root)
