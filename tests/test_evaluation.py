"""Evaluation of logged predictions: SQL statements, hand-worked cases and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barflow.operators.metrics import classification_report, precision_recall_by_threshold, roc_auc
from barflow.plans import evaluation, evaluation_sql
from tests.conftest import ODD, SF, assert_matches

CASES = [
    ("realized_outcomes", evaluation_sql.REALIZED_OUTCOMES_SQL, ["log_id"]),
    ("logged_auc_by_year", evaluation_sql.LOGGED_AUC_BY_YEAR_SQL, ["model_version", "year"]),
    ("logged_classification_report", evaluation_sql.LOGGED_CLASSIFICATION_REPORT_SQL, ["model_version", "label"]),
    ("logged_precision_recall_by_year", evaluation_sql.LOGGED_PRECISION_RECALL_BY_YEAR_SQL,
     ["model_version", "year"]),
    ("logged_precision_recall_by_threshold", evaluation_sql.LOGGED_PRECISION_RECALL_BY_THRESHOLD_SQL,
     ["threshold", "model_version", "year"]),
    ("logged_score_positions", evaluation_sql.LOGGED_SCORE_POSITIONS_SQL, ["log_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_evaluation_matches_sql(spark, duck, name, sql, key):
    assert_matches(getattr(evaluation, name)(spark, SF), duck, sql, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_evaluation_matches_sql_on_odd_rows(spark, duck_odd, name, sql, key):
    assert_matches(getattr(evaluation, name)(spark, ODD), duck_odd, sql, key)


PAIRS = [(1, .9), (0, .6), (1, .5), (0, .3), (1, .3), (0, .2), (0, .1), (0, .1)]


@pytest.fixture
def pairs(spark):
    return spark.createDataFrame([("m", t, s) for t, s in PAIRS], "g string, target int, score double")


def test_auc_of_worked_example(pairs):
    row = roc_auc(pairs, ["g"]).collect()[0]
    assert (row.rows, row.positives) == (8, 3)
    assert math.isclose(row.auc, 12.5 / 15)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([("m", 1, .2), ("m", 1, .4)], "g string, target int, score double")
    assert roc_auc(df, ["g"]).collect()[0].auc is None


def test_auc_across_many_buckets_equals_pair_count(spark):
    rows = [("m", i % 3 == 0, (i * 37 % 101) / 101.0) for i in range(400)]
    df = spark.createDataFrame([(g, int(t), s) for g, t, s in rows], "g string, target int, score double")
    pos = [s for _, t, s in rows if t]
    neg = [s for _, t, s in rows if not t]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(roc_auc(df, ["g"]).collect()[0].auc, want)


def test_classification_report_of_worked_example(pairs):
    df = pairs.withColumn("pred", F.when(F.col("score") > 0.5, 1).otherwise(0))
    rep = {r.label: r for r in classification_report(df, ["g"]).collect()}
    assert math.isclose(rep["0"].precision, 2 / 3) and math.isclose(rep["0"].recall, 4 / 5)
    assert math.isclose(rep["0"].f1, 8 / 11) and rep["0"].support == 5
    assert math.isclose(rep["1"].precision, 1 / 2) and math.isclose(rep["1"].recall, 1 / 3)
    assert math.isclose(rep["1"].f1, 2 / 5) and rep["1"].support == 3
    assert math.isclose(rep["accuracy"].f1, 0.625) and rep["accuracy"].precision is None
    assert math.isclose(rep["macro avg"].f1, 0.563636, abs_tol=1e-6)
    assert math.isclose(rep["weighted avg"].f1, 0.604545, abs_tol=1e-6)


def test_thresholds_of_worked_example(pairs):
    got = {r.threshold: r for r in precision_recall_by_threshold(pairs, ["g"]).collect()}
    assert (got[0.5].tp, got[0.5].fp) == (2, 1) and math.isclose(got[0.5].recall, 2 / 3)
    assert (got[0.3].tp, got[0.3].fp) == (3, 2) and math.isclose(got[0.3].precision, 3 / 5)


def test_score_quantiles_are_group_scores_within_rank_error(spark, duck):
    got = evaluation.score_quantiles_by_class(spark, SF).collect()
    scores = duck.sql(f"SELECT model_version, target, score FROM ({evaluation_sql.EVALUATED_SQL})").fetchall()
    for r in got:
        group = sorted(s for m, t, s in scores if m == r.model_version and t == r.target)
        assert r.rows == len(group)
        qs = [r.p10, r.p25, r.p50, r.p75, r.p90]
        assert qs == sorted(qs)
        for q, v in zip((0.1, 0.25, 0.5, 0.75, 0.9), qs):
            want_rank = math.ceil(q * len(group))
            ranks = [i + 1 for i, s in enumerate(group) if s == v]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= max(1, 0.01 * len(group))


def test_positions_do_not_depend_on_partitioning(spark):
    a = evaluation.logged_score_positions(spark, SF)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = evaluation.logged_score_positions(spark, SF)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
