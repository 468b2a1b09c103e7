"""Classifiers of boosted trees: settings, fits, scores, storage and input importance.

The trees grow in ``barflow.operators.boosting``. A fitted model is small and travels with the scoring tasks.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.operators.boosting import TREES, BoostedTrees, BoostSettings, boost_each, models_of, tree_rows

# Rows scored at a time: their places in all trees stay in the processor's cache.
SCORED_ROWS = 4096


def fit(df: DataFrame, settings: BoostSettings) -> BoostedTrees:
    """One model from all complete rows; it doesn't depend on their order or layout."""
    rows = df.withColumns({"_model": F.lit("model"), "_valid": F.lit(False)})
    return boost_each(rows, {"model": settings}).get("model", BoostedTrees(settings.features, 0.0, ()))


def score_rows(models: dict[str, BoostedTrees], df: DataFrame, by: Column) -> DataFrame:
    """Add ``score``: the probability of class 1 by the model that ``by`` names; NULL without a model or an input."""
    columns = sorted({c for m in models.values() for c in m.features})

    @F.pandas_udf("double")
    def score(name: pd.Series, inputs: pd.DataFrame) -> pd.Series:
        out = pd.Series(float("nan"), index=name.index)
        for key, rows in inputs.groupby(name):
            for i in range(0, len(rows) if key in models else 0, SCORED_ROWS):
                part = rows.iloc[i:i + SCORED_ROWS]
                margins = models[key].margins(part[list(models[key].features)].to_numpy(dtype=float).T)
                out[part.index] = 1 / (1 + np.exp(-margins))
        return out

    inputs = F.struct(*[F.col(c).cast("double").alias(c) for c in columns])
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    return df.withColumn("score", F.when(complete, score(by, inputs)))


def predict(model: BoostedTrees, df: DataFrame, features: tuple[str, ...] | list[str]) -> DataFrame:
    """Add ``score`` (probability of class 1) and ``pred`` (score > 0.5).

    The score is NULL exactly when a model input is NULL; ``pred`` is then 0.
    """
    return score_rows({"model": model}, df, F.lit("model")).withColumn(
        "pred", F.when(F.col("score") > 0.5, 1).otherwise(0))


def threshold_signal(score: Column | str, threshold: float) -> Column:
    """1 if score >= threshold, otherwise 0 (also for a missing score)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= F.lit(threshold), 1).otherwise(0)


# ----------------------------------------------------------- persistence

def persist_model(spark: SparkSession, model: BoostedTrees, settings: BoostSettings, path: str) -> None:
    """Save the trees, one row each, and beside them the input list and settings."""
    spark.createDataFrame(tree_rows("model", model), TREES).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
    meta = spark.createDataFrame([(json.dumps(asdict(settings), sort_keys=True),)], "settings string")
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/settings")


def load_model(spark: SparkSession, path: str) -> tuple[BoostedTrees, BoostSettings]:
    """Load a model saved by ``persist_model`` together with its settings."""
    raw = json.loads(spark.read.json(f"{path}/settings").first()["settings"])
    settings = BoostSettings(**{**raw, "features": tuple(raw["features"])})
    trees = spark.read.schema(TREES).parquet(f"{path}/trees").toPandas()
    return models_of(trees, {"model": settings.features})["model"], settings


def try_load_model(spark: SparkSession, path: str) -> tuple[BoostedTrees, BoostSettings] | None:
    try:
        return load_model(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # never saved


# ------------------------------------------------------------ importance

def split_counts(spark: SparkSession, path: str, settings: BoostSettings) -> DataFrame:
    """Share of splits, over all saved trees, that test each input.

    Unused inputs get 0; the shares add up to 1 (or are all 0).
    """
    nodes = spark.read.schema(TREES).parquet(f"{path}/trees").select(F.explode("feature").alias("number"))
    splits = nodes.where(F.col("number") >= 0).groupBy("number").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame(list(enumerate(settings.features)), "number int, feature string")
    counted = names.join(splits, "number", "left").fillna(0, ["n"])
    # One row per model input: the unpartitioned window runs over a tiny table.
    total = F.sum("n").over(Window.partitionBy())
    share = F.coalesce(F.try_divide(F.col("n").cast("double"), total), F.lit(0.0))
    return counted.select("feature", share.alias("importance"))


def rank_features(importance: DataFrame) -> DataFrame:
    """Rank 1 for the largest importance, ties broken by name; no gaps.

    One row per model input, so the single ordered window is tiny.
    """
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return importance.withColumn("rank", F.row_number().over(w))


# --------------------------------------------------------- cross-validation

def rows_by_left_out_fold(train: DataFrame, k: int, everything: bool = False) -> DataFrame:
    """Each row once for every fold but its own: ``_model`` f trains on all folds but f, and 'all' on every row."""
    names = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f.cast("string"))
    others = F.array_remove(names, F.col("fold").cast("string"))
    if everything:
        others = F.array_append(others, F.lit("all"))
    return train.withColumns({"_model": F.explode(others), "_valid": F.lit(False)})


def out_of_fold_scores(train: DataFrame, models: dict[str, BoostedTrees]) -> DataFrame:
    """Every row scored by the model that didn't see its fold."""
    return score_rows(models, train, F.col("fold").cast("string"))


def fold_models(train: DataFrame, k: int, settings: BoostSettings) -> dict[str, BoostedTrees]:
    """One model per fold, fitted on the other folds."""
    return boost_each(rows_by_left_out_fold(train, k), {str(f): settings for f in range(k)})
