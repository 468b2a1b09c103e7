"""Cleaning, conforming and de-duplicating bars."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.prices import conform_price, is_whole

PRICE_COLUMNS = ("open", "high", "low", "close")


def column_name(header: str) -> str:
    """A vendor's header in lower case with ``_`` for spaces: ``Stock Splits`` is ``stock_splits``."""
    return re.sub(r"\s+", "_", header.strip()).lower()


def normalize_columns(df: DataFrame, time_index: str | None = None) -> DataFrame:
    """Lower-case column names, turn spaces into ``_`` and call the time index ``date``."""
    out = df.toDF(*map(column_name, df.columns))
    if time_index and time_index.lower() in out.columns and time_index.lower() != "date":
        out = out.withColumnRenamed(time_index.lower(), "date")
    return out


def flatten_quote_columns(df: DataFrame, fields: tuple[str, ...] = ("open", "high", "low", "close", "volume"),
                          time_col: str = "date") -> DataFrame:
    """Turn per-ticker quote structs into one row per (ticker, time).

    A multi-ticker download arrives as one column per ticker, each a struct of
    the bar fields. The ticker becomes ``symbol`` and the struct is flattened.
    """
    tickers = [c for c in df.columns if c != time_col]
    rows = F.array(*[
        F.struct(F.lit(t).alias("symbol"), *[F.col(f"`{t}`.{f}").alias(f) for f in fields]) for t in tickers
    ])
    return df.select(F.col(time_col), F.inline(rows)).select("symbol", time_col, *fields)


def conform_bars(df: DataFrame, prices: tuple[str, ...] = PRICE_COLUMNS) -> DataFrame:
    """Prices become doubles at cents (NaN -> NULL, half-even); other columns stay."""
    return df.withColumns({c: conform_price(F.col(c).cast("double")) for c in prices if c in df.columns})


def latest_per_key(df: DataFrame, keys: list[str], ordering: list[str | Column]) -> DataFrame:
    """Keep, per key, the row that is largest in ``ordering`` (compared left to right).

    ``max_by`` combines map-side before the shuffle, so a key repeated many
    times ships one row per task. Whole rows don't fit a hash aggregation: each
    task sorts its rows by key first.
    """
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in ordering])
    best = F.max_by(F.struct(*payload), order).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, "_row.*")


def earliest_per_key(df: DataFrame, keys: list[str], ordering: list[str | Column]) -> DataFrame:
    """Keep, per key, the row that is smallest in ``ordering``."""
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in ordering])
    best = F.min_by(F.struct(*payload), order).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, "_row.*")


def whole_number_check(dividends: str = "dividends", stock_splits: str = "stock_splits") -> Column:
    """Reason a daily bar is refused, or NULL when dividends and splits are whole.

    NaN counts as not whole; NULL counts as whole (it is kept as NULL).
    """
    div_ok = F.coalesce(is_whole(dividends), F.lit(True))
    split_ok = F.coalesce(is_whole(stock_splits), F.lit(True))
    return (F.when(~div_ok, F.lit("fractional_dividends"))
             .when(~split_ok, F.lit("fractional_stock_splits")))
