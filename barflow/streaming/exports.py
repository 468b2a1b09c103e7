"""Keeps the daily bar layer current from vendor CSV exports as they arrive.

What has arrived is kept as it came, in folders by the bar's year. Each batch of files is added there, and then the
years it holds are worked out anew from all that has arrived for them. So the layer doesn't depend on the order of the
files, on how they fall into batches, or on a file that comes twice or late, and a batch replayed after a restart
replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from barflow.functions.prices import conform_price
from barflow.plans.daily import choose_daily_rows
from barflow.sources.schemas import DAILY_BARS, DAILY_HISTORY
from barflow.sources.tables import read_options

# Columns that a file may have, declared ones and others.
MOST_COLUMNS = 64
CELLS = StructType([StructField(f"c{i}", StringType()) for i in range(MOST_COLUMNS)])
LAYER_COLUMNS = [*DAILY_BARS.fieldNames(), "exported_at", "exports", "first_close"]


def columns_by_heading(cells: DataFrame, schema: StructType = DAILY_HISTORY) -> DataFrame:
    """Typed rows from the cells of CSV files (``c0``, ``c1``, ... and ``file``), whatever the order of their columns.

    Each file's heading row tells which cell holds which column; headings match in lower case with ``_`` for spaces.
    A file whose headings lack a declared column is an error. Cells that can't be read as their type are null.
    """
    names = schema.fieldNames()
    row = F.array(*[F.col(c) for c in CELLS.fieldNames()])
    heading = F.transform(row, lambda x: F.lower(F.regexp_replace(F.trim(x), r"\s+", "_")))
    is_heading = F.size(F.array_intersect(heading, F.array(*map(F.lit, names)))) == len(names)
    read = cells.select("file", row.alias("cells"), F.when(is_heading, heading).alias("heading"))
    headings = read.where(F.col("heading").isNotNull()).groupBy("file").agg(F.first("heading").alias("names"))
    # One row per file of the batch. Rows of a file without a full heading find none and raise.
    found = read.where(F.col("heading").isNull()).join(headings, "file", "left")
    known = F.when(F.col("names").isNotNull(), F.col("names")).otherwise(
        F.raise_error(F.concat(F.col("file"), F.lit(f" lacks a heading of {', '.join(names)}"))))
    return found.withColumn("names", known).select(*[
        F.get("cells", F.array_position("names", f.name).cast("int") - 1).try_cast(f.dataType).alias(f.name) for f in schema])


def merged_exports(arrived: DataFrame) -> DataFrame:
    """One row per symbol and day from all exports that hold it, with ``reason`` where the latest one is refused."""
    held = arrived.groupBy("symbol", F.to_date("date").alias("day")).agg(
        F.count_distinct("exported_at").alias("exports"),
        F.min_by(F.struct("close"), F.struct("exported_at", -F.unix_micros("date"))).alias("first"))
    whole = [F.when(F.col("reason").isNull(), F.col(c)).cast("long").alias(c) for c in ("dividends", "stock_splits")]
    return choose_daily_rows(arrived).join(held, ["symbol", "day"]).select(
        "symbol", F.col("day").alias("date"), *[conform_price(c).alias(c) for c in ("open", "high", "low", "close")],
        "volume", *whole, "exported_at", "exports", conform_price("first.close").alias("first_close"), "reason",
        F.struct("dividends", "stock_splits").alias("delivered"), F.year("day").alias("year"))


def store_exports(rows: DataFrame, root: str, batch: int) -> None:
    """Add a batch of export rows to what has arrived and rewrite the years it touches."""
    spark = rows.sparkSession
    place = f"{root}/arrived/batch={batch}"
    rows.withColumn("year", F.year("date")).hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(place)
    arrived = StructType([*DAILY_HISTORY.fields, *spark.range(0).selectExpr("1 AS year", "1L AS batch").schema.fields])
    # A few dozen years at most.
    years = [r.year for r in spark.read.schema(arrived).parquet(place).select("year").distinct().collect()]
    if years:
        touched = spark.read.schema(arrived).parquet(f"{root}/arrived").where(F.col("year").isin(years))
        merged_exports(touched).hint("rebalance", "year").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("year").parquet(f"{root}/layer")


def stream_daily_exports(spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = False,
                         every: str = "10 minutes", max_files: int | None = None) -> StreamingQuery:
    """Merge CSV exports landing in ``source`` into the layer under ``root``."""
    reader = spark.readStream.schema(CELLS).format("csv").options(**read_options("csv") | {"header": False})
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    cells = reader.load(source).select(*CELLS.fieldNames(), F.col("_metadata.file_path").alias("file"))
    writer = cells.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: store_exports(columns_by_heading(batch), root, number))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def daily_layer(spark: SparkSession, root: str) -> DataFrame:
    """The current daily bars; days whose latest export is refused are absent."""
    return spark.read.parquet(f"{root}/layer").where(F.col("reason").isNull()).select(*LAYER_COLUMNS)


def refused_exports(spark: SparkSession, root: str) -> DataFrame:
    """Days whose latest export has fractional dividends or splits, with the reason."""
    return spark.read.parquet(f"{root}/layer").where(F.col("reason").isNotNull()).select(
        "symbol", "date", "exported_at", "delivered.*", "reason")
