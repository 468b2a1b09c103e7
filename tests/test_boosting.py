"""Leaf-wise growth against brute force, in one block and spread over partitions."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.operators import boosting
from barflow.operators.boosting import BoostSettings, best_split, boost_block, boost_each, slopes
from barflow.session import ensure_checkpoint_dir

NAMES = ("a", "b", "c")


def made_rows(n: int, seed: int) -> pd.DataFrame:
    """Random rows with many ties and a label that depends on two of the inputs."""
    draw = np.random.default_rng(seed)
    rows = pd.DataFrame({name: draw.integers(0, 12, n).astype(float) for name in NAMES})
    rows["target"] = ((rows.a > 5) ^ (rows.b > 3) ^ (draw.random(n) < 0.15)).astype(int)
    rows["_valid"] = draw.random(n) < 0.2
    return rows


def leaves_by_brute_force(rows: pd.DataFrame, settings: BoostSettings) -> list[set[int]]:
    """Row sets of the leaves of the first tree, trying every value of every input at every step."""
    p = rows.target.mean()
    g, h = slopes(np.full(len(rows), np.log(p / (1 - p))), rows.target.to_numpy(dtype=float))
    x = rows[list(NAMES)].to_numpy()

    def gain(part):
        return g[part].sum() ** 2 / h[part].sum()

    leaves = [np.arange(len(rows))]
    while len(leaves) < settings.max_leaves:
        options = [(gain(own[low]) + gain(own[~low]) - gain(own), i, own[low], own[~low])
                   for i, own in enumerate(leaves) for f in range(len(NAMES)) for v in np.unique(x[own, f])
                   for low in [x[own, f] <= v]
                   if min(low.sum(), (~low).sum()) >= settings.min_instances_per_node]
        if not options or max(o[0] for o in options) <= 1e-12:
            break
        _, i, low, high = max(options, key=lambda o: o[0])
        leaves[i:i + 1] = [low, high]
    return [set(map(int, own)) for own in leaves]


@pytest.mark.parametrize("seed", range(5))
def test_leaves_equal_brute_force(seed):
    rows = made_rows(200, seed).assign(_valid=False)
    settings = BoostSettings(NAMES, max_iter=1, step_size=1.0, max_leaves=7, min_instances_per_node=5)
    tree = boost_block(rows, settings).trees[0]
    values = np.zeros(len(rows))
    tree.add_to(values, rows[list(NAMES)].to_numpy().T)
    wanted = leaves_by_brute_force(rows, settings)
    assert (tree.feature < 0).sum() == len(wanted) <= 7
    for own in wanted:
        assert len({values[i] for i in own}) == 1


def test_no_split_without_enough_rows():
    assert best_split(np.ones((3, 2, 4)), 3) is None


def test_spread_model_equals_model_of_one_block(spark):
    ensure_checkpoint_dir(spark)
    rows = spark.createDataFrame(made_rows(300, 9).assign(_model="m")).repartition(3)
    settings = {"m": BoostSettings(NAMES, max_iter=2, step_size=0.3, max_leaves=5, min_instances_per_node=5)}
    near, far = boost_each(rows, settings)["m"], boost_each(rows, settings, block_rows=100)["m"]
    for a, b in zip(near.trees, far.trees, strict=True):
        assert (a.feature == b.feature).all() and (a.threshold == b.threshold).all() and (a.value == b.value).all()
    assert near.valid_loss == pytest.approx(far.valid_loss, rel=1e-12)


def test_spread_models_grown_at_once_and_checkpointed_equal_models_of_one_block(spark, monkeypatch):
    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 2)
    rows = spark.createDataFrame(pd.concat([made_rows(300, 9).assign(_model="x"), made_rows(250, 3).assign(_model="y")]))
    settings = {x: BoostSettings(NAMES, max_iter=5, step_size=0.3, max_leaves=4, min_instances_per_node=5) for x in "xy"}
    near, far = boost_each(rows, settings), boost_each(rows, settings, block_rows=100)
    for name in settings:
        for a, b in zip(near[name].trees, far[name].trees, strict=True):
            assert (a.feature == b.feature).all() and (a.threshold == b.threshold).all() and (a.value == b.value).all()
        assert near[name].valid_loss == pytest.approx(far[name].valid_loss, rel=1e-12)


def test_large_models_are_binned_first_and_each_grown_by_one_task(spark, monkeypatch):
    rows = spark.createDataFrame(pd.concat([made_rows(300, 9).assign(_model="x"), made_rows(250, 3).assign(_model="y")]))
    settings = {x: BoostSettings(NAMES, max_iter=5, step_size=0.3, max_leaves=4, min_instances_per_node=5) for x in "xy"}
    plain = boost_each(rows, settings)
    monkeypatch.setattr(boosting, "PLAIN_ROWS", 100)
    monkeypatch.setattr(boosting, "boost_partitions", None)
    first = boost_each(rows, {x: replace(own, max_iter=2) for x, own in settings.items()})
    for large in boost_each(rows, settings), boost_each(rows, settings, start=first):
        for name in settings:
            for a, b in zip(plain[name].trees, large[name].trees, strict=True):
                assert (a.feature == b.feature).all() and (a.threshold == b.threshold).all() and (a.value == b.value).all()
            assert plain[name].valid_loss == pytest.approx(large[name].valid_loss, rel=1e-12)


def test_histogram_is_exact_over_several_steps():
    draw = np.random.default_rng(5)
    bins = draw.integers(0, 3, (2, 70_000)).astype(np.uint8)
    first, second = slopes(np.zeros(70_000), draw.integers(0, 2, 70_000))
    members = np.flatnonzero(draw.random(70_000) < 0.9)
    for own in None, members:
        part = slice(None) if own is None else own
        wanted = [[[w[part][x[part] == b].sum() for b in range(3)] for x in bins]
                  for w in (first, second, np.ones(70_000))]
        assert (boosting.histogram(bins, first, second, 3, own) == np.array(wanted)).all()


def test_models_side_by_side_equal_models_alone(spark):
    rows = spark.createDataFrame(made_rows(300, 4)).withColumn("_model", F.explode(F.array(F.lit("x"), F.lit("y"))))
    settings = {"x": BoostSettings(NAMES, max_iter=3), "y": BoostSettings(NAMES[:2], max_iter=4, max_leaves=3)}
    both = boost_each(rows, settings)
    for name, own in settings.items():
        alone = boost_each(rows.where(F.col("_model") == name), {name: own})[name]
        assert alone.valid_loss == both[name].valid_loss and len(alone.trees) == own.max_iter


def test_growth_stops_when_patience_runs_out():
    rows = made_rows(120, 2).assign(target=lambda r: (r.index * 7 % 5 < 2).astype(int))
    model = boost_block(rows, BoostSettings(NAMES, max_iter=400, step_size=0.5, min_instances_per_node=2), patience=6)
    assert len(model.trees) == model.best_round() + 6 < 400


def test_rows_without_an_input_and_missing_classes(spark):
    rows = spark.createDataFrame([("m", False, 1.0, 1), ("m", False, None, 0), ("m", False, 2.0, 1)],
                                 "_model string, _valid boolean, a double, target int")
    model = boost_each(rows, {"m": BoostSettings(("a",), max_iter=2), "none": BoostSettings(("a",), max_iter=2)})
    assert set(model) == {"m"} and model["m"].margins(np.array([[1.0]]))[0] > 10
