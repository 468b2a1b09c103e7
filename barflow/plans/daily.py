"""Daily bar jobs: backfill, labels, features, splits and folds.

Every job takes the session and the folder holding the source tables, and
returns a DataFrame. Jobs that write take their output folder as an argument
and default to a fresh folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.prices import conform_price
from barflow.operators.clean import latest_per_key, whole_number_check
from barflow.operators.indicators import INDICATOR_COLUMNS, SERVING_FEATURES, add_indicators_exact, add_serving_features
from barflow.operators.labels import label_centered, label_forward, label_next_day
from barflow.operators.series import Series
from barflow.operators.splits import chronological_split as split_rows
from barflow.operators.splits import split_date_range
from barflow.operators.splits import stratified_folds as fold_rows
from barflow.session import ensure_checkpoint_dir, scratch_path
from barflow.sources.schemas import DAILY_BARS, DAILY_HISTORY
from barflow.sources.sinks import read_feature_table, read_history_snapshot, write_feature_table, write_history_snapshot
from barflow.sources.tables import read_vendor_files

DAILY = Series(keys=("symbol",), order=("date",))
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]
FEATURE_TABLE_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS + ["target"]
BACKFILL_RUN_DATE = "2026-11-02"


# ---------------------------------------------------------------- daily bars

VALUE_COLUMNS = ("open", "high", "low", "close", "volume")


def read_exports(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The vendor's daily exports (``daily_history.parquet`` or ``.csv``), whatever the case of their headers."""
    return read_vendor_files(spark, f"{tables_dir.rstrip('/')}/daily_history.{fmt}", DAILY_HISTORY, fmt)


def choose_daily_rows(exports: DataFrame, values: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """One vendor row per symbol and UTC day: the one from the latest export.

    Exact repeats collapse. The chosen row keeps its original timestamp as
    ``bar_ts`` and gets ``reason``: NULL if it can be conformed, otherwise why
    it is refused. Only the listed ``values`` travel through the
    aggregation, so the scan reads no other price columns.
    """
    df = exports.select(
        "symbol", "date", "exported_at", "dividends", "stock_splits", *values).withColumn("day", F.to_date("date"))
    chosen = latest_per_key(df, ["symbol", "day"], ["exported_at", "date"])
    return chosen.withColumn("reason", whole_number_check())


def conform_daily(chosen: DataFrame) -> DataFrame:
    """Conformed daily bars of accepted rows: prices at cents, integer
    dividends and splits, plus the original timestamp ``bar_ts``."""
    values = [conform_price(c).alias(c) if c != "volume" else F.col(c)
              for c in VALUE_COLUMNS if c in chosen.columns]
    return (chosen.where(F.col("reason").isNull())
                  .select("symbol", F.col("day").alias("date"), *values,
                          F.col("dividends").cast("long").alias("dividends"),
                          F.col("stock_splits").cast("long").alias("stock_splits"),
                          F.col("date").alias("bar_ts")))


def daily_bars(spark: SparkSession, tables_dir: str, values: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """The conformed daily bar layer (with ``bar_ts``) from the vendor exports.

    ``values`` limits the price and volume columns carried, for jobs that
    need only some of them.
    """
    return conform_daily(choose_daily_rows(read_exports(spark, tables_dir), values))


def backfill_daily_history(spark: SparkSession, tables_dir: str, run_date: str = BACKFILL_RUN_DATE,
                           root: str | None = None, quarantine: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Conform the vendor exports and write one CSV history snapshot for ``run_date``.

    Refused rows are left out of the snapshot and written, per run date, to
    ``quarantine`` (by default ``<root>_quarantine``; see
    ``quarantined_daily_rows``). Returns the snapshot
    as read back from storage.
    """
    root = root or scratch_path(spark, "daily_history")
    chosen = choose_daily_rows(read_exports(spark, tables_dir, fmt)).persist(
        StorageLevel.MEMORY_AND_DISK)
    bars = conform_daily(chosen).select(*[f.name for f in DAILY_BARS.fields])
    write_history_snapshot(bars, root, run_date)
    refused = refused_daily_rows(chosen)
    quarantine = quarantine or f"{root}_quarantine"
    refused.write.mode("overwrite").parquet(f"{quarantine}/snapshot_date={run_date}")
    chosen.unpersist()
    return read_history_snapshot(spark, root, run_date)


def quarantined_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars refused because dividends or stock splits are not whole numbers."""
    return refused_daily_rows(choose_daily_rows(read_exports(spark, tables_dir)))


def refused_daily_rows(chosen: DataFrame) -> DataFrame:
    return (chosen.where(F.col("reason").isNotNull())
                  .select("symbol", F.col("day").alias("date"), "exported_at", "dividends", "stock_splits",
                          "reason"))


def sample_request_bars(spark: SparkSession, tables_dir: str, n: int = 1, seed: int = 0) -> DataFrame:
    """A reproducible random pick of n daily bars per symbol, shaped as a request.

    Rows are ranked by a hash of (seed, symbol, date), so the pick depends
    only on the seed and the data, never on partitioning.
    """
    bars = daily_bars(spark, tables_dir)
    w = Window.partitionBy("symbol").orderBy(F.xxhash64(F.lit(seed), "symbol", "date"), "date")
    picked = bars.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return picked.select(
        "symbol", F.date_format("date", "yyyy-MM-dd 00:00:00").alias("Date"),
        F.col("open").alias("Open"), F.col("high").alias("High"), F.col("low").alias("Low"),
        F.col("close").alias("Close"), F.col("volume").alias("Volume"))


# ------------------------------------------------------- labels and features

def price_rise_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coded centred label and the documented next-day and 3-day labels."""
    bars = daily_bars(spark, tables_dir, ("close",))
    return bars.select(
        "symbol", "date", "close",
        label_centered(DAILY).alias("label_as_coded"),
        label_next_day(DAILY).alias("label_next_day"),
        label_forward(DAILY, 3).alias("label_3d"))


def daily_serving_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six serving features for every day of history; warm-up rows keep NULLs."""
    bars = daily_bars(spark, tables_dir, ("close", "volume"))
    return add_serving_features(bars, DAILY).select("symbol", "date", *SERVING_FEATURES)


def model_inputs_and_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six model inputs and the label as coded, for days with complete inputs."""
    bars = daily_bars(spark, tables_dir, ("close", "volume"))
    out = add_serving_features(bars, DAILY).withColumn("target", label_centered(DAILY))
    cols = ["symbol", "date", *SERVING_FEATURES, "target"]
    return out.select(*cols).dropna(how="any")


def feature_rows(bars: DataFrame, label: str = "forward", series: Series = DAILY,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """All 26 indicators and a label, with incomplete rows dropped.

    ``label`` is 'forward' (the documented 3-day rise) or 'centered' (as
    coded, which leaks ``log_return_1d``). Prices are whole cents, so the
    O(n) exact-cents indicators apply. ``carry`` names further columns of
    ``bars`` to keep; they may be NULL without dropping the row.
    """
    if label == "forward":
        target = label_forward(series, 3)
    elif label == "centered":
        target = label_centered(series)
    else:
        raise ValueError(f"unknown label {label!r}")
    out = add_indicators_exact(bars, series).withColumn("target", target)
    return out.select(*FEATURE_TABLE_COLUMNS, *carry).dropna(how="any", subset=FEATURE_TABLE_COLUMNS)


def build_feature_table(spark: SparkSession, tables_dir: str, label: str = "forward",
                        path: str | None = None) -> DataFrame:
    """Write the feature table partitioned by year and return it as stored."""
    path = path or scratch_path(spark, "feature_table")
    write_feature_table(feature_rows(daily_bars(spark, tables_dir), label), path)
    return read_feature_table(spark, path).select(*FEATURE_TABLE_COLUMNS)


def build_feature_table_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with the centred, leaking label of the original code."""
    return feature_rows(daily_bars(spark, tables_dir), "centered")


def feature_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per calendar year, total rows and column count of the feature table."""
    table = feature_rows(daily_bars(spark, tables_dir))
    per_year = table.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("rows_in_year"))
    # One row per year: the unpartitioned window below runs over a tiny table.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_year.select("year", "rows_in_year", F.sum("rows_in_year").over(everything).alias("total_rows"),
                           F.lit(len(table.columns)).alias("total_columns"))


def split_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows tagged 'train' (first 80% of each symbol) or 'test'."""
    return split_rows(feature_rows(daily_bars(spark, tables_dir)))


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and date range of each symbol's train and test split."""
    return split_date_range(split_feature_rows(spark, tables_dir), keys=["symbol"])


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five unshuffled stratified folds over the pooled training rows.

    The fold rule reads the training rows three times (class sizes, bucket
    counts and the rows themselves). Their keys and labels are checkpointed
    to the shared folder once, so the indicators behind "complete row" are
    computed once rather than in every branch.
    """
    ensure_checkpoint_dir(spark)
    train = (split_feature_rows(spark, tables_dir).where(F.col("split") == "train")
             .select("symbol", "date", "target").checkpoint())
    return fold_rows(train, k=k).select("symbol", "date", "target", "fold")
