"""Model properties with a small, fast model; selection and stopping rules."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from barflow.operators.boosting import BoostSettings
from barflow.operators.model import fit, load_model, persist_model, predict, rank_features, split_counts
from barflow.operators.splits import chronological_split, stratified_folds
from barflow.plans import daily, training
from tests.conftest import SF

SMALL = replace(BoostSettings(), max_iter=5)


@pytest.fixture(scope="module")
def rows(spark):
    table = daily.feature_rows(daily.daily_bars(spark, SF))
    return chronological_split(table).cache()


@pytest.fixture(scope="module")
def small_model(rows):
    return fit(rows.where("split = 'train'"), SMALL)


def test_scores_are_probabilities_and_pred_agrees(rows, small_model):
    out = predict(small_model, rows, SMALL.features)
    bad = out.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()
                    | (F.col("pred") != F.when(F.col("score") > 0.5, 1).otherwise(0)))
    assert out.count() == rows.count() and bad.count() == 0


def test_missing_input_gives_missing_score(spark, rows, small_model):
    holed = rows.limit(5).withColumn("rsi_14", F.lit(None).cast("double"))
    assert predict(small_model, holed, SMALL.features).where(F.col("score").isNotNull()).count() == 0


def test_reloaded_model_scores_the_same(spark, rows, small_model, tmp_root):
    persist_model(spark, small_model, SMALL, tmp_root)
    again, settings = load_model(spark, tmp_root)
    assert settings == SMALL
    a = predict(small_model, rows, SMALL.features).select("symbol", "date", "score").collect()
    b = predict(again, rows, settings.features).select("symbol", "date", "score").collect()
    assert sorted(a) == sorted(b)


def test_model_is_saved_and_read_without_arrow(spark, small_model, tmp_root):
    name = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        persist_model(spark, small_model, SMALL, tmp_root)
        again, _ = load_model(spark, tmp_root)
    finally:
        spark.conf.set(name, before)
    for a, b in zip(small_model.trees, again.trees, strict=True):
        assert all((getattr(a, x) == getattr(b, x)).all() for x in ("feature", "threshold", "left", "right", "value"))


def test_model_does_not_depend_on_input_order(spark, rows, small_model):
    shuffled = rows.where("split = 'train'").orderBy(F.rand(7)).repartition(5)
    other = fit(shuffled, SMALL)
    a = predict(small_model, rows, SMALL.features).select("symbol", "date", "score").collect()
    b = predict(other, rows, SMALL.features).select("symbol", "date", "score").collect()
    assert sorted(a) == sorted(b)


def test_split_shares_sum_to_one_and_ranks_have_no_gaps(spark, small_model, tmp_root):
    persist_model(spark, small_model, SMALL, tmp_root)
    ranked = rank_features(split_counts(spark, tmp_root, SMALL)).collect()
    assert sorted(r.feature for r in ranked) == sorted(SMALL.features)
    assert abs(sum(r.importance for r in ranked) - 1.0) < 1e-12
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(SMALL.features) + 1))
    counts = small_model.split_counts()
    total = sum(counts.values())
    for r in ranked:
        assert abs(r.importance - counts[r.feature] / total) < 1e-12


def test_planted_signal_is_learned(spark):
    """A label that is a threshold of one input is learned almost perfectly."""
    rows = spark.range(400).select(
        F.lit("S").alias("symbol"), F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
        *[((F.col("id") * (7 + i)) % 97).cast("double").alias(c) for i, c in enumerate(SMALL.features)])
    rows = rows.withColumn("target", (F.col("rsi_14") > 50).cast("int"))
    model = fit(rows, replace(SMALL, max_iter=10, min_instances_per_node=1))
    from barflow.operators.metrics import roc_auc
    auc = roc_auc(predict(model, rows, SMALL.features).withColumn("g", F.lit(1)), ["g"]).first().auc
    assert auc > 0.99


def test_stratified_folds_worked_example(spark):
    labels = [0, 0, 1, 0, 1, 0, 1, 1]
    df = spark.createDataFrame([("S", i, t) for i, t in enumerate(labels)], "symbol string, date int, target int")
    got = [r.fold for r in stratified_folds(df, k=3).orderBy("date").collect()]
    assert got == [0, 0, 0, 1, 1, 2, 1, 2]


def test_chronological_split_of_21_rows(spark):
    df = spark.createDataFrame([("S", i) for i in range(21)], "symbol string, date int")
    counts = {r.split: r["count"] for r in chronological_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 16, "test": 5}


def test_elimination_drops_least_split_first_in_order():
    feats = ["a", "b", "c", "d"]
    assert training.eliminate({"a": 3, "b": 0, "c": 0, "d": 1}, feats, 1, 2) == ["a", "c", "d"]
    assert training.eliminate({"a": 3, "b": 0, "c": 0, "d": 1}, feats, 3, 2) == ["a", "d"]


def test_feature_search_ranks_every_candidate(spark):
    found = training.select_features_rfecv(spark, SF, k=2, min_features=29, settings=replace(
        training.SELECTION_SETTINGS, max_iter=2)).collect()
    assert [r.feature for r in found] == list(training.CANDIDATES)
    kept = [r for r in found if r.selected]
    assert len(kept) == found[0].n_selected and 29 <= len(kept) <= 31
    assert sorted(r.ranking for r in found if not r.selected) == list(range(2, 2 + len(found) - len(kept)))
    assert 0 <= found[0].mean_auc <= 1


def test_early_stopped_model_keeps_the_trees_up_to_its_best_round(spark):
    rounds = training.train_early_stopping(spark, SF, max_rounds=8, patience=3, settings=SMALL).collect()
    best = min(rounds, key=lambda r: (r.valid_loss, r.round)).round
    model, settings = load_model(spark, f"{training.model_path(spark, SF, SMALL)}-early-stopping")
    assert {r.best_round for r in rounds} == {best} and settings.max_iter == best
    assert len(model.trees) == best


def test_training_saves_its_reports(spark, tmp_root):
    scored = training.train_and_evaluate(spark, SF, SMALL, tmp_root)
    split = {r.split: r["count"] for r in scored.groupBy("split").count().collect()}
    assert 0.75 < split["train"] / sum(split.values()) < 0.85
    reports = {name: spark.read.parquet(f"{tmp_root}/reports/{name}").count()
               for name in ("test_auc", "test_report", "auc_by_year", "split_dates")}
    assert reports["test_auc"] == 1 and reports["split_dates"] == 2 and reports["test_report"] >= 2
    assert reports["auc_by_year"] == scored.select("year").distinct().count()


def test_interrupted_growth_goes_on_from_the_saved_trees(spark, rows, tmp_root):
    marked = rows.withColumn("_valid", F.col("split") == "test")
    whole = training.boost_in_steps(spark, marked, SMALL, 50, f"{tmp_root}/whole")
    training.boost_in_steps(spark, marked, replace(SMALL, max_iter=2), 50, f"{tmp_root}/cut", trees_per_step=2)
    again = training.boost_in_steps(spark, marked, SMALL, 50, f"{tmp_root}/cut", trees_per_step=2)
    assert again.valid_loss == whole.valid_loss and len(again.trees) == SMALL.max_iter
    assert all((a.threshold == b.threshold).all() for a, b in zip(again.trees, whole.trees))


def test_whole_run_with_both_switches_keeps_its_choices(spark, tmp_root):
    few = replace(SMALL, max_iter=2)
    scored = training.training_pipeline(spark, SF, True, True, SMALL, few, min_features=30, max_rounds=6, patience=2,
                                        path=tmp_root)
    model, settings = load_model(spark, f"{tmp_root}/model")
    assert settings.features == training.selected_inputs(spark, f"{tmp_root}/selection")
    assert settings.max_iter == len(model.trees) and 30 <= len(settings.features) <= 31
    table = training.split_table(spark, SF)
    again = {(r.symbol, r.date): r.score for r in predict(model, table, settings.features).collect()}
    assert again == {(r.symbol, r.date): r.score for r in scored.collect()}
    # A second run with the same path reads the stored choices.
    repeated = training.training_pipeline(spark, SF, True, True, SMALL, few, min_features=30, max_rounds=6, patience=2,
                                          path=tmp_root)
    assert again == {(r.symbol, r.date): r.score for r in repeated.collect()}
