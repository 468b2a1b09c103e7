"""Readers for the source tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from barflow.operators.clean import column_name
from barflow.sources.schemas import TABLES

# Text survives a CSV file unchanged: spaces, quotes and line breaks are kept, and
# an empty text ("") differs from a missing one (nothing between the commas).
CSV_WRITE = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
             "escape": '"', "nullValue": "", "emptyValue": '""'}
CSV_READ = CSV_WRITE | {"nullValue": "\0", "emptyValue": "", "multiLine": True}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the source tables (``minute_bars``, ``daily_history``, ...).

    Only the columns a job later selects are read: Catalyst prunes the
    declared schema down to them and pushes filters into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_options(fmt: str) -> dict[str, object]:
    return CSV_READ if fmt == "csv" else {}


def read_vendor_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read files that carry a vendor's own headers, with the declared types.

    Headers match whatever their case and spacing. A declared column that no
    header matches is an error; columns that aren't declared are left out.
    """
    headers = spark.read.format(fmt).options(**read_options(fmt)).load(path).columns
    types = {field.name: field.dataType for field in schema}
    missing = types.keys() - set(map(column_name, headers))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    # CSV columns go by position, so the undeclared ones are read as text and dropped after.
    read = StructType([StructField(h, types.get(column_name(h), StringType())) for h in headers])
    files = spark.read.format(fmt).options(**read_options(fmt))
    if fmt != "csv":
        read = StructType([field for field in read if column_name(field.name) in types])
    return files.schema(read).load(path).toDF(*(column_name(field.name) for field in read)).select(*types)
