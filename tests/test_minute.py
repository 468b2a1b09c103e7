"""Minute jobs against their SQL statements, plus storage and block-mode checks."""

from __future__ import annotations

import pytest


def test_an_infinite_price_counts_as_missing_in_indicators(spark):
    from barflow.operators.indicators import add_indicators_exact
    from barflow.operators.series import Series
    rows = spark.range(60).selectExpr("'A' AS symbol", "date_add(date'2024-01-01', int(id)) AS date", "id AS volume",
                                      "IF(id = 5, double('inf'), double(id + 1)) AS close")
    out = add_indicators_exact(rows, Series(("symbol",), ("date",))).collect()
    assert len(out) == 60 and sum(r.rolling_mean_7 is None for r in out) == 6 + 6
