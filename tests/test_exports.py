"""Vendor exports merged as they arrive: any order, batching, column order or repeat gives the same layer."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from barflow.streaming.exports import daily_layer, refused_exports, stream_daily_exports
from barflow.streaming.exports_sql import MERGED_DAILY_EXPORTS_SQL
from tests.conftest import SF, assert_matches, duck_for

HEADINGS = ["Symbol", "Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits", "Exported At"]
# Made-up symbols with everything that could get lost in a CSV file.
SYMBOLS = ["ABC-USD", " abc-usd ", 'A,"B"', "two\nlines", ""]


def made_rows() -> list[dict[str, str]]:
    rows = []
    for i, symbol in enumerate(SYMBOLS):
        for day in ("2025-12-31", "2026-01-01"):
            for export, close in (("2026-01-02 08:00:00.000001", 10.125 + i), ("2026-01-05 08:00:00", 11.375 + i)):
                split = "0.5" if i == 1 and day == "2026-01-01" and "05" in export else "0.0"
                rows.append(dict(zip(HEADINGS, [symbol, f"{day} 05:00:00", "", "12", "9", str(close), "7000000000", "0.0",
                                                split, export])))
    return rows


def land(rows: list[dict[str, str]], folder: str, name: str, headings: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.{name}", "w", newline="", encoding="utf-8") as f:
        # Text is quoted, so that an empty symbol isn't a missing one; numbers aren't, so that missing ones are.
        f.write(",".join(headings) + "\n")
        for row in rows:
            symbol = '"' + row["Symbol"].replace('"', '""') + '"'
            f.write(",".join(symbol if h == "Symbol" else row[h] for h in headings) + "\n")
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


def merged(spark, root: str, arrivals: list[list[tuple[list, str, list]]]) -> list:
    for files in arrivals:
        for rows, name, headings in files:
            land(rows, f"{root}/landing", name, headings)
        stream_daily_exports(spark, f"{root}/landing", root, f"{root}/checkpoint", True, max_files=2).awaitTermination()
    return sorted(daily_layer(spark, root).collect())


def test_order_batches_and_repeats_change_nothing(spark, tmp_root):
    rows = made_rows()
    once = merged(spark, f"{tmp_root}/a", [[(rows, "all.csv", HEADINGS)]])
    assert len(once) == 9 and {r.symbol for r in once} == set(SYMBOLS)
    first = next(r for r in once if r.symbol == "ABC-USD")
    assert (first.open, first.close, first.first_close, first.exports, first.volume) == (None, 11.38, 10.12, 2, 7 * 10**9)
    refused = refused_exports(spark, f"{tmp_root}/a").collect()
    assert [(r.symbol, r.stock_splits, r.reason) for r in refused] == [(" abc-usd ", 0.5, "fractional_stock_splits")]
    draw = random.Random(3)
    draw.shuffle(rows)
    parts = [rows[i::4] for i in range(4)]
    turned = [draw.sample([*HEADINGS, "Note"], 11) for _ in parts]
    noted = [[row | {"Note": "x"} for row in part] for part in parts]
    files = [(part, f"{i}.csv", own) for i, (part, own) in enumerate(zip(noted, turned))]
    again = merged(spark, f"{tmp_root}/b", [files[:1], files[1:], [(noted[0], "late.csv", turned[0])]])
    assert again == once


def test_file_without_a_heading_is_an_error(spark, tmp_root):
    with pytest.raises(StreamingQueryException, match="lacks a heading"):
        merged(spark, tmp_root, [[(made_rows(), "bad.csv", HEADINGS[:-1])]])


def test_layer_equals_sql(spark, tmp_root):
    con = duck_for(SF)
    os.makedirs(f"{tmp_root}/landing")
    columns = ", ".join(f"{x} AS \"{h}\"" for h, x in zip(HEADINGS, [
        "symbol", "date", *[f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" for c in ("open", "high", "low", "close")],
        "volume", "dividends", "stock_splits", "exported_at"]))
    for i in range(2):
        con.execute(f"COPY (SELECT {columns} FROM daily_history WHERE hash(date) % 2 = {i}) "
                    f"TO '{tmp_root}/landing/{i}.csv' (HEADER, FORCE_QUOTE (\"Symbol\"))")
    stream_daily_exports(spark, f"{tmp_root}/landing", tmp_root, f"{tmp_root}/checkpoint", True).awaitTermination()
    assert_matches(daily_layer(spark, tmp_root), con, MERGED_DAILY_EXPORTS_SQL, ["symbol", "date"])
