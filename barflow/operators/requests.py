"""Validation of scoring request bodies.

A request body is JSON text with Date, Open, High, Low, Close and Volume.
Every field is first read as text, whatever its JSON type, and then checked
and typed JVM-side, so malformed bodies never stop a job: they come out
flagged with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.calendar import parse_request_timestamp

REQUEST_FIELDS = ("Date", "Open", "High", "Low", "Close", "Volume")
PRICE_FIELDS = ("Open", "High", "Low", "Close")

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_LONG_MAX = 9223372036854775807


def _number(text: Column) -> Column:
    """A finite double from numeric text, else NULL."""
    v = F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


# A number without an exponent whose decimals are all zero.
PLAIN_WHOLE = r"^\s*([+-]?[0-9]*)(?:\.0*)?\s*\z"


def _whole_number(text: Column) -> tuple[Column, Column]:
    """(value as BIGINT or NULL, is the text a number at all).

    Plain numbers are checked as text, since a decimal type would round long fractions first.
    """
    is_num = text.rlike(NUMBER)
    plain = F.when(text.rlike(r"^\s*[+-]?\.0+\s*\z"), F.lit(0)).otherwise(
        F.regexp_extract(text, PLAIN_WHOLE, 1).try_cast("long"))
    dec = F.trim(text).try_cast("decimal(38,18)")
    lost = (dec == 0) & text.rlike(r"[1-9].*[eE]")  # a small fraction that the type rounds to 0
    whole = ~lost & (dec == F.floor(dec)) & (F.abs(dec) <= F.lit(_LONG_MAX))
    scaled = F.when(text.rlike("[eE]") & whole, dec.try_cast("long"))
    return F.when(is_num, F.when(text.rlike(PLAIN_WHOLE), plain).otherwise(scaled)), is_num


def parse_requests(df: DataFrame, json_col: str = "body") -> DataFrame:
    """Type the six request fields and flag invalid rows.

    Adds ``valid``, ``date`` (UTC), ``open``, ``high``, ``low``, ``close``,
    ``volume`` and ``error``. Numbers may arrive as JSON numbers or numeric
    strings; Volume must be whole (``2.0`` and ``"2"`` are, ``2.5`` is not).
    Extra fields are ignored. On an invalid row every typed field is NULL and
    ``error`` names the first problem found.
    """
    body = F.col(json_col)
    names = [f"_field_{f}" for f in REQUEST_FIELDS]
    # The parser stops at the end of the first value. Only a body that is one whole
    # JSON value parses both inside an object and inside an array.
    df = df.withColumn("_inside", F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))).withColumn(
        "_is_object", F.col("_inside").isNotNull() & body.rlike(r"^\s*\{")
        & F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull())
    df = df.select("*", *(F.try_variant_get("_inside", f"$.body.{f}", "string").alias(n)
                          for f, n in zip(REQUEST_FIELDS, names)))
    is_object = F.col("_is_object")
    fields = {f: F.col(n) for f, n in zip(REQUEST_FIELDS, names)}
    prices = {f: _number(fields[f]) for f in PRICE_FIELDS}
    volume, volume_is_number = _whole_number(fields["Volume"])
    date = parse_request_timestamp(fields["Date"])

    error = F.when(body.isNull() | ~is_object, F.lit("body is not a JSON object"))
    for f in REQUEST_FIELDS:
        error = error.when(fields[f].isNull(), F.lit(f"missing {f}"))
    for f in PRICE_FIELDS:
        error = error.when(prices[f].isNull(), F.lit(f"{f} is not a finite number"))
    error = (error.when(~volume_is_number, F.lit("Volume is not a number"))
                  .when(volume.isNull(), F.lit("Volume is not a whole number"))
                  .when(date.isNull(), F.lit("Date is not yyyy-MM-dd HH:mm:ss")))

    out = df.withColumn("error", error)
    ok = F.col("error").isNull()
    typed = {"date": date, "open": prices["Open"], "high": prices["High"], "low": prices["Low"],
             "close": prices["Close"], "volume": volume}
    return out.withColumns({"valid": ok, **{k: F.when(ok, v) for k, v in typed.items()}}).drop(*names, "_is_object", "_inside")
