"""Training, evaluation, selection and scoring with the 5% rise classifier.

The production model is fitted on the pooled chronological train split of
every symbol and saved, with its feature list and settings, under the shared
folder. Scoring jobs load that saved model; if it is not there yet, they
train it first.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.calendar import calendar_parts, run_stamps
from barflow.operators.backtest import SIGNAL_THRESHOLDS, forward_returns, signal_returns
from barflow.operators.boosting import BoostedTrees, BoostSettings, boost_each
from barflow.operators.indicators import INDICATOR_COLUMNS
from barflow.operators.metrics import classification_report, roc_auc
from barflow.operators.model import (
    fit,
    fold_models,
    load_model,
    out_of_fold_scores,
    persist_model,
    predict,
    rank_features,
    rows_by_left_out_fold,
    split_counts,
    threshold_signal,
    try_load_model,
)
from barflow.operators.splits import chronological_split, split_date_range, stratified_folds
from barflow.plans.daily import DAILY, build_feature_table, daily_bars, feature_rows
from barflow.plans.serving import asof_features, validate_requests
from barflow.session import ensure_checkpoint_dir, scratch_path, shared_dir
from barflow.sources.sinks import append_predictions, read_predictions
from barflow.sources.tables import read_table

MODEL_SETTINGS = BoostSettings()
# Cross-validation fits the production model with 100 trees.
CV_SETTINGS = replace(MODEL_SETTINGS, max_iter=100)
# Feature selection ranks inputs with 100 trees at the learner's default rate.
SELECTION_SETTINGS = replace(MODEL_SETTINGS, max_iter=100, step_size=0.1)
# The 31 candidate inputs: the bar's five values and the 26 indicators.
CANDIDATES = ("open", "high", "low", "close", "volume", *INDICATOR_COLUMNS)
SCORED_AT = "2026-11-05 12:00:00"


def model_path(spark: SparkSession, tables_dir: str, settings: BoostSettings = MODEL_SETTINGS) -> str:
    """Where the model trained from ``tables_dir`` with ``settings`` is kept."""
    return f"{shared_dir(spark)}/barflow/models/leafwise-{settings.fingerprint(tables_dir)}"


def split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feature table with each symbol's 80/20 split, cached once.

    The table is written and read back (which cuts the lineage of the window
    jobs), then cached because every boosting round scans it again.
    """
    table = build_feature_table(spark, tables_dir)
    return chronological_split(table).withColumn("year", F.year("date")).cache()


def train_and_evaluate(spark: SparkSession, tables_dir: str, settings: BoostSettings = MODEL_SETTINGS,
                       path: str | None = None) -> DataFrame:
    """Fit on all train rows, save the model and its reports, score every row."""
    path = path or model_path(spark, tables_dir, settings)
    ensure_checkpoint_dir(spark)
    rows = split_table(spark, tables_dir)
    return save_and_evaluate(spark, rows, fit(rows.where(F.col("split") == "train"), settings), settings, path)


def save_and_evaluate(spark: SparkSession, rows: DataFrame, model: BoostedTrees, settings: BoostSettings,
                      path: str) -> DataFrame:
    """Save a model with its reports and score every row of the feature table.

    Reports written beside the model: test AUC, the test class report, AUC
    per year over both splits, and each split's first and last date.
    """
    persist_model(spark, model, settings, path)
    predict(model, rows, settings.features).select(
        "symbol", "date", "split", "year", "target", "score", "pred").write.mode("overwrite").parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    test = scored.where(F.col("split") == "test")
    roc_auc(test, ["split"]).write.mode("overwrite").parquet(f"{path}/reports/test_auc")
    classification_report(test, ["split"]).write.mode("overwrite").parquet(f"{path}/reports/test_report")
    roc_auc(scored, ["year"]).write.mode("overwrite").parquet(f"{path}/reports/auc_by_year")
    split_date_range(rows).write.mode("overwrite").parquet(f"{path}/reports/split_dates")
    return scored


def train_and_evaluate_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_evaluate(spark, tables_dir)


def saved_model(spark: SparkSession, tables_dir: str, settings: BoostSettings = MODEL_SETTINGS
                ) -> tuple[BoostedTrees, BoostSettings, str]:
    """The saved production model for these tables, training it if needed."""
    path = model_path(spark, tables_dir, settings)
    loaded = try_load_model(spark, path)
    if loaded is None:
        train_and_evaluate(spark, tables_dir, settings, path)
        loaded = load_model(spark, path)
    return loaded[0], loaded[1], path


def feature_importance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tree splits per model input, ranked."""
    _, settings, path = saved_model(spark, tables_dir)
    return rank_features(split_counts(spark, path, settings)).select("feature", "importance", "rank")


def score_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every complete history row with the saved model, with both signals."""
    model, settings, _ = saved_model(spark, tables_dir)
    rows = feature_rows(daily_bars(spark, tables_dir))
    scored = predict(model, rows, settings.features)
    return scored.select("symbol", "date", "score", "pred",
                         threshold_signal("score", 0.3).alias("signal_03"),
                         threshold_signal("score", 0.5).alias("signal_05"))


def signal_backtest_returns(spark: SparkSession, tables_dir: str,
                            thresholds: tuple[float, ...] = SIGNAL_THRESHOLDS) -> DataFrame:
    """Back-test the saved model's signals per symbol and calendar year.

    Every complete history row is scored as in ``score_feature_table``; the
    3-row forward return and best forward close are computed in the same
    per-symbol window pass as the indicators, so no join is needed. Rows
    whose future is not yet known are already left out by the label.
    """
    model, settings, _ = saved_model(spark, tables_dir)
    bars = daily_bars(spark, tables_dir).withColumns(forward_returns(DAILY))
    rows = feature_rows(bars, carry=("return_3d", "peak_return_3d"))
    scored = predict(model, rows, settings.features).withColumn("year", F.year("date"))
    return signal_returns(scored, ["symbol", "year"], thresholds)


# ----------------------------------------------------------- scoring requests

SCORED_COLUMNS = ["request_id", "symbol", "volume", "log_return_1d", "zscore_7", "rolling_std_30", "momentum_3d",
                  "rsi_14", "score", "signal", "scored_at", "year", "month", "day", "hour", "minute"]


def score_request_features(features: DataFrame, model: BoostedTrees, settings: BoostSettings,
                           scored_at: str) -> DataFrame:
    """Score as-of request features and add the 0.5 signal, run time and calendar keys."""
    scored = predict(model, features, settings.features)
    return (scored.withColumns({"signal": threshold_signal("score", 0.5),
                                "scored_at": run_stamps(scored_at)["scored_at"],
                                **calendar_parts("date")})
                  .select(*SCORED_COLUMNS))


def score_requests(spark: SparkSession, history: DataFrame, requests: DataFrame, model: BoostedTrees,
                   settings: BoostSettings, scored_at: str, quarantine: str | None = None) -> DataFrame:
    """Validate raw requests, quarantine invalid ones, and score the valid ones."""
    parsed = validate_requests(requests)
    if quarantine:
        parsed.where(~F.col("valid")).write.mode("append").parquet(quarantine)
    return score_request_features(asof_features(history, parsed), model, settings, scored_at)


def score_requests_batch(spark: SparkSession, tables_dir: str, scored_at: str = SCORED_AT,
                         table: str | None = None) -> DataFrame:
    """Score all requests and append them to a prediction table; return what was appended."""
    model, settings, _ = saved_model(spark, tables_dir)
    table = table or scratch_path(spark, "prediction_table")
    out = score_requests(spark, daily_bars(spark, tables_dir, ("close",)),
                         read_table(spark, tables_dir, "score_requests"),
                         model, settings, scored_at, quarantine=f"{table}_quarantine")
    append_predictions(out, table)
    return read_predictions(spark, table).where(F.col("scored_at") == scored_at).select(*SCORED_COLUMNS)


# ------------------------------------------------------ cross-validation

def training_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Pooled train rows of every symbol, with their stratified fold, cached."""
    train = split_table(spark, tables_dir).where(F.col("split") == "train")
    return stratified_folds(train, k=k).cache()


def cross_validated_auc(spark: SparkSession, tables_dir: str, k: int = 5,
                        settings: BoostSettings = CV_SETTINGS) -> DataFrame:
    """Held-out AUC of a 100-tree model on each of k stratified folds."""
    ensure_checkpoint_dir(spark)
    folds = training_folds(spark, tables_dir, k)
    return roc_auc(out_of_fold_scores(folds, fold_models(folds, k, settings)), ["fold"])


# ------------------------------------------------------- early stopping

def boost_in_steps(spark: SparkSession, rows: DataFrame, settings: BoostSettings, patience: int, path: str,
                   trees_per_step: int = 250) -> BoostedTrees:
    """Grow one model until the loss on ``_valid`` rows stays above its lowest for ``patience`` trees.

    The model is saved under ``path`` after every step. A later call with the same path goes on from the last saved
    tree, so an interrupted run loses one step at most. Returns all trees grown; ``best_round`` tells how many to keep.
    """
    model = None
    for upto in range(trees_per_step, settings.max_iter + trees_per_step, trees_per_step):
        step = replace(settings, max_iter=min(upto, settings.max_iter))
        saved = try_load_model(spark, f"{path}/trees-{step.max_iter}")
        if saved:
            model = saved[0]
        else:
            model = boost_each(rows.withColumn("_model", F.lit("model")), {"model": step}, patience,
                               {"model": model} if model else None)["model"]
            persist_model(spark, model, step, f"{path}/trees-{step.max_iter}")
        if len(model.trees) < step.max_iter:
            break
    return model


def train_early_stopping(spark: SparkSession, tables_dir: str, max_rounds: int = 1000, patience: int = 50,
                         settings: BoostSettings = MODEL_SETTINGS, path: str | None = None) -> DataFrame:
    """Boost until 50 rounds pass without a better validation loss, up to 1,000.

    Validation is the last 20% (by date) of each symbol's train rows, never the test split. The model keeps the
    trees up to the best round and is saved with that count. Returns the validation loss per round with the decision.
    """
    path = path or scratch_path(spark, "early_stopping")
    ensure_checkpoint_dir(spark)
    train = split_table(spark, tables_dir).where(F.col("split") == "train").drop("split")
    rows = chronological_split(train, fraction=0.8, out="part").withColumn("_valid", F.col("part") == "test")
    model = boost_in_steps(spark, rows, replace(settings, max_iter=max_rounds), patience, path)
    best = model.best_round()
    persist_model(spark, model.first(best), replace(settings, max_iter=best),
                  f"{model_path(spark, tables_dir, settings)}-early-stopping")
    losses = [(i + 1, loss, best, len(model.trees)) for i, loss in enumerate(model.valid_loss)]
    return spark.createDataFrame(losses, "round int, valid_loss double, best_round int, stopped_round int")


# --------------------------------------------------------- feature selection

def eliminate(importance: dict[str, int], features: list[str], step: int, keep: int) -> list[str]:
    """Drop the ``step`` least important features, never going below ``keep``.

    Ties go to the feature listed first, as in recursive feature elimination.
    """
    n_drop = min(step, len(features) - keep)
    order = sorted(range(len(features)), key=lambda i: (importance.get(features[i], 0), i))
    dropped = {features[i] for i in order[:n_drop]}
    return [f for f in features if f not in dropped]


def elimination_search(folds: DataFrame, k: int, step: int, min_features: int, settings: BoostSettings
                       ) -> tuple[dict[int, float | None], dict[int, tuple[str, ...]]]:
    """Mean held-out AUC by number of inputs, and the inputs that all rows together keep at each number.

    Each fold has its own chain of models, fitted on the other folds; one more chain uses all rows. All chains drop
    their least-split input(s) round by round, and the models of a round are fitted at the same time. A fold with one
    class only has no AUC and is left out of the mean.
    """
    ensure_checkpoint_dir(folds.sparkSession)
    copies = rows_by_left_out_fold(folds, k, everything=True).cache()
    chains = {name: settings for name in (*map(str, range(k)), "all")}
    held, kept = [], {}
    while True:
        size = len(chains["all"].features)
        models = boost_each(copies, chains)
        kept[size] = chains["all"].features
        held.append(out_of_fold_scores(folds, models).select(F.lit(size).alias("size"), "fold", "target", "score"))
        if size <= min_features:
            break
        chains = {name: replace(own, features=tuple(eliminate(
            models[name].split_counts() if name in models else {}, list(own.features), step, min_features)))
            for name, own in chains.items()}
    found = roc_auc(reduce(DataFrame.unionByName, held).checkpoint(), ["size", "fold"])
    means = {r[0]: r[1] for r in found.groupBy("size").agg(F.avg("auc")).collect()}
    copies.unpersist()
    return {size: means.get(size) for size in kept}, kept


def best_size(means: dict[int, float | None]) -> int | None:
    """The number of inputs with the largest mean AUC, the smaller on a tie; None if no AUC is known."""
    known = {size: auc for size, auc in means.items() if auc is not None}
    return max(known, key=lambda size: (known[size], -size)) if known else None


def select_features_rfecv(spark: SparkSession, tables_dir: str, k: int = 5, step: int = 1, min_features: int = 5,
                          settings: BoostSettings = SELECTION_SETTINGS) -> DataFrame:
    """Every candidate's elimination rank (1 = selected), with the chosen number of inputs and its mean AUC."""
    means, kept = elimination_search(training_folds(spark, tables_dir, k), k, step, min_features,
                                     replace(settings, features=CANDIDATES))
    best = best_size(means) or len(CANDIDATES)
    sizes = sorted(size for size in kept if size >= best)
    rank = {name: 1 + min(i for i, size in enumerate(sizes) if name in kept[size]) for name in CANDIDATES}
    rows = [(name, rank[name], rank[name] == 1, best, means[best]) for name in CANDIDATES]
    return spark.createDataFrame(rows, "feature string, ranking int, selected boolean, n_selected int, "
                                       "mean_auc double")


def select_features_by_size(spark: SparkSession, tables_dir: str, k: int = 5, min_features: int = 5,
                            settings: BoostSettings = SELECTION_SETTINGS, path: str | None = None) -> DataFrame:
    """Mean AUC for every number of inputs, with the chosen number and its inputs; saved for later training runs."""
    path = path or f"{model_path(spark, tables_dir, settings)}-selection"
    means, kept = elimination_search(training_folds(spark, tables_dir, k), k, 1, min_features,
                                     replace(settings, features=CANDIDATES))
    best = best_size(means)
    rows = [(size, auc, size == best, list(kept[size]) if size == best else None) for size, auc in means.items()]
    spark.createDataFrame(rows, "n_features int, mean_auc double, chosen boolean, features array<string>").coalesce(
        1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ whole training run

def selected_inputs(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """Inputs that ``select_features_by_size`` saved at ``path``, or None if it has not run."""
    try:
        chosen = spark.read.parquet(path).where("chosen").first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return tuple(chosen.features) if chosen else CANDIDATES


def training_pipeline(spark: SparkSession, tables_dir: str, run_selector: bool = False,
                      generate_new_model: bool = False, settings: BoostSettings = MODEL_SETTINGS,
                      selection: BoostSettings = SELECTION_SETTINGS, min_features: int = 5, max_rounds: int = 1000,
                      patience: int = 50, path: str | None = None) -> DataFrame:
    """The whole training run, with the two switches of the production config.

    ``run_selector`` chooses the model inputs anew instead of using the saved list; ``generate_new_model`` finds the
    tree count by early stopping on the test split, as production does, so test figures flatter that model. Chosen
    inputs and grown trees are stored under ``path`` between the steps; a run that was interrupted goes on from there
    if it gets the same path. Returns the scored evaluation table.
    """
    path = path or scratch_path(spark, "training_run")
    ensure_checkpoint_dir(spark)
    if run_selector:
        inputs = selected_inputs(spark, f"{path}/selection")
        if inputs is None:
            select_features_by_size(spark, tables_dir, min_features=min_features, settings=selection,
                                    path=f"{path}/selection")
            inputs = selected_inputs(spark, f"{path}/selection")
        settings = replace(settings, features=inputs)
    if not generate_new_model:
        return train_and_evaluate(spark, tables_dir, settings, f"{path}/model")
    rows = split_table(spark, tables_dir)
    grown = boost_in_steps(spark, rows.withColumn("_valid", F.col("split") == "test"),
                           replace(settings, max_iter=max_rounds), patience, f"{path}/growth")
    best = grown.best_round() if grown.valid_loss else len(grown.trees)
    return save_and_evaluate(spark, rows, grown.first(best), replace(settings, max_iter=best), f"{path}/model")


def retrain_from_scratch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the production model from history: choose its inputs and its tree count, fit, save, evaluate, score."""
    return training_pipeline(spark, tables_dir, run_selector=True, generate_new_model=True)
