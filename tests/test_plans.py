"""Physical plans: no Python evaluation, few shuffles, pruned scans."""

from __future__ import annotations

import re

import pytest

from barflow.plans import daily, evaluation
from tests.conftest import SF, plan_text


def _count(plan: str, op: str) -> int:
    head = plan.split("\n\n")[0]
    return len(re.findall(rf"\b{op}\b", head))


def test_feature_rows_shuffle_twice(spark):
    """Once to pick each day's export, once to lay out each series."""
    plan = plan_text(daily.feature_rows(daily.daily_bars(spark, SF)))
    assert _count(plan, "Exchange") == 2
