"""Monitoring jobs: SQL statement, brute force and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pytest

from barflow.operators.drift import distribution_gap
from barflow.operators.metrics import roc_auc


def gap(spark, ours, base):
    values = spark.createDataFrame([("g", x) for x in ours], "g string, value double")
    found = distribution_gap(values, spark.createDataFrame([(x,) for x in base], "value double"), ["g"]).collect()
    return found[0].rows, found[0].drift


@pytest.mark.parametrize("ours,base,want", [
    ([1.0, 2.0, 2.0, 5.0], [2.0, 3.0, 4.0, 5.0], (4, 0.5)),
    ([1.0, 2.0], [1.0, 2.0], (2, 0.0)),
    ([1.0], [2.0, float("nan"), None], (1, 1.0)),
    ([None, float("nan")], [2.0], (0, None)),
    ([3.0], [None], (1, None)),
])
def test_distribution_gap_worked_cases(spark, ours, base, want):
    assert gap(spark, ours, base) == want


def test_distribution_gap_equals_brute_force(spark):
    rng = random.Random(3)
    ours = [round(rng.gauss(0.2, 1), 2) for _ in range(900)]
    base = [round(rng.gauss(0, 1.3), 2) for _ in range(1500)]
    want = max(abs(sum(v <= x for v in ours) / len(ours) - sum(v <= x for v in base) / len(base))
               for x in {*ours, *base})
    assert gap(spark, ours, base)[1] == pytest.approx(want, abs=1e-12)


def test_auc_of_crowded_scores_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(1, rng.choice([1e-7, 1e-5]) * rng.randint(1, 40), int(rng.random() < 0.3)) for _ in range(600)]
    pos, neg = [s for _, s, t in rows if t], [s for _, s, t in rows if not t]
    want = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)
    got = roc_auc(spark.createDataFrame(rows, "g int, score double, target int"), ["g"]).first()
    assert got.auc == pytest.approx(want, abs=1e-12)
