"""Boosted trees grown leaf by leaf, many models at once.

Every tree splits the leaf with the largest gain until it has ``max_leaves``. Inputs are binned once per fit, and a
split is chosen from histograms: per input and bin, the sums of gradients and second derivatives and the number of rows.

Spark deals the rows out by model. A model whose rows fill no more than one block (``BLOCK_ROWS``) is grown by the task
that holds the block, so hundreds of models train side by side. Beyond ``PLAIN_ROWS`` the rows are binned before they are
dealt out, at one byte for each input. The rows of a still larger model stay spread over the cluster: each step sums the
histograms of all partitions in one job, and only those sums reach the driver. Several such models grow at the same time.
Both ways run the same growth and give the same trees: gradients are multiples of 2**-24, so their sums are exact in
any order, and neither input order nor partitioning changes a model.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barflow.operators.indicators import SERVING_FEATURES

# Rows that one task may take as they are: at 31 inputs of 8 bytes, about 50 MB.
PLAIN_ROWS = 200_000
# Binned rows that one task may hold: at 31 inputs of one byte, about 60 MB.
BLOCK_ROWS = 2_000_000
# Bins counted at a time: they and their weights stay in the processor's cache.
COUNTED_BINS = 1 << 16
# Trees between two checkpoints of the scores of a model that is spread over the cluster.
CHECKPOINT_TREES = 25
# Models of more than PLAIN_ROWS rows that grow at the same time.
LARGE_AT_ONCE = 8
KEPT = StorageLevel.MEMORY_AND_DISK
SMALLEST_CURVATURE = 1e-3
GRAIN = 2.0 ** 24
# Stands for one row in sums that hold second derivatives too: 2**14 rows of both fill 52 bits in steps of 1 / GRAIN.
ROW = 2.0 ** 14

TREES = ("model string, tree int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
         "value array<double>, base double, valid_loss double")
# Bins by input and row, and each row's target, validation mark and score.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostSettings:
    """Settings of the boosted-tree classifier.

    The defaults are the production model: 358 trees of at most 31 leaves with at least 20 rows each, learning
    rate 0.01. Rows and columns are never sampled, so no seed enters.
    """

    features: tuple[str, ...] = tuple(SERVING_FEATURES)
    max_iter: int = 358
    step_size: float = 0.01
    max_leaves: int = 31
    min_instances_per_node: int = 20
    max_bins: int = 255
    label: str = "target"

    def fingerprint(self, *parts: str) -> str:
        text = json.dumps({"settings": asdict(self), "parts": parts}, sort_keys=True)
        return hashlib.sha1(text.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Tree:
    """Nodes in the order they were made; a leaf has feature -1 and is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def add_to(self, scores: np.ndarray, inputs: np.ndarray) -> None:
        """Add each row's leaf value; ``inputs`` has one row per input."""
        at = np.zeros(scores.size, dtype=np.int64)
        moving = np.arange(scores.size) if self.feature[0] >= 0 else np.arange(0)
        while moving.size:
            node = at[moving]
            low = inputs[self.feature[node], moving] <= self.threshold[node]
            at[moving] = np.where(low, self.left[node], self.right[node])
            moving = moving[self.feature[at[moving]] >= 0]
        scores += self.value[at]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model. ``valid_loss`` holds the log loss on the validation rows after each tree, if there were any."""

    features: tuple[str, ...]
    base: float
    trees: tuple[Tree, ...]
    valid_loss: tuple[float, ...] = ()

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Log odds of class 1; ``inputs`` has one row per input."""
        scores = np.full(inputs.shape[1], self.base)
        for tree in self.trees:
            tree.add_to(scores, inputs)
        return scores

    def first(self, trees: int) -> BoostedTrees:
        """The model as it was after so many trees."""
        return replace(self, trees=self.trees[:trees], valid_loss=self.valid_loss[:trees])

    def best_round(self) -> int:
        """Trees at the lowest validation loss, the fewest on a tie."""
        return int(np.argmin(self.valid_loss)) + 1

    def split_counts(self) -> dict[str, int]:
        """How many splits test each input."""
        used = np.concatenate([t.feature for t in self.trees]) if self.trees else np.zeros(0, dtype=int)
        return {name: int((used == i).sum()) for i, name in enumerate(self.features)}


# ------------------------------------------------------------- growth of one tree

def best_split(sums: np.ndarray, least_rows: int) -> tuple[float, int, int] | None:
    """(gain, input, bin) of the best split "bin or lower", or None; ties go to the first input and bin.

    ``sums`` holds gradients, second derivatives and row counts by input and bin.
    """
    low = sums.cumsum(axis=2)
    total = low[:, :1, -1:]
    high = total - low
    fits = (np.minimum(low[2], high[2]) >= least_rows) & (np.minimum(low[1], high[1]) >= SMALLEST_CURVATURE)
    if not fits.any():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(fits, low[0] ** 2 / low[1] + high[0] ** 2 / high[1], -np.inf)
    place = int(gain.argmax())
    best = float(gain.flat[place] - total[0, 0, 0] ** 2 / total[1, 0, 0])
    return (best, *divmod(place, fits.shape[1])) if best > 1e-12 else None


def grow(root: np.ndarray, lower_sums: Callable[[dict[int, tuple[int, int]]], dict[int, np.ndarray]],
         bounds: list[np.ndarray], max_leaves: int, least_rows: int, rate: float, ahead: int) -> Tree:
    """Split the leaf of largest gain, again and again.

    ``lower_sums`` takes the splits of some leaves and returns the histograms of their lower parts; the upper part is
    what remains. It is asked for up to ``ahead`` leaves at once, the likeliest next ones. Leaf i has children 2i, 2i+1.
    """
    sums, queue, parts, made = {1: root}, [], {}, {}

    def offer(leaf: int) -> None:
        found = best_split(sums[leaf], least_rows)
        if found:
            heapq.heappush(queue, (-found[0], leaf, found[1:]))

    offer(1)
    while queue and len(made) + 1 < max_leaves:
        if queue[0][1] not in parts:
            waiting = [x for x in heapq.nsmallest(max_leaves - len(made) - 1, queue) if x[1] not in parts]
            parts |= lower_sums({leaf: split for _, leaf, split in waiting[:ahead]})
        _, leaf, split = heapq.heappop(queue)
        made[leaf] = split
        lower = parts.pop(leaf)
        sums[2 * leaf], sums[2 * leaf + 1] = lower, sums[leaf] - lower
        offer(2 * leaf)
        offer(2 * leaf + 1)
    order = {leaf: i for i, leaf in enumerate(sums)}
    total = {leaf: s[:2, 0].sum(axis=1) for leaf, s in sums.items()}
    return Tree(
        np.array([made[x][0] if x in made else -1 for x in order], dtype=np.int32),
        np.array([bounds[made[x][0]][made[x][1]] if x in made else 0.0 for x in order]),
        np.array([order[2 * x] if x in made else i for x, i in order.items()], dtype=np.int32),
        np.array([order[2 * x + 1] if x in made else i for x, i in order.items()], dtype=np.int32),
        np.array([-rate * g / h if h > 0 else 0.0 for g, h in total.values()]))


def slopes(scores: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the log loss, rounded so that their sums are exact."""
    p = 1 / (1 + np.exp(-scores))
    return np.rint((p - target) * GRAIN) / GRAIN, np.maximum(np.rint(p * (1 - p) * GRAIN), 1) / GRAIN


def log_losses(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, np.where(target == 1, -scores, scores))


def bin_bounds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Upper bounds of bins that hold about equally many rows each; bounds are values that occur."""
    steps = np.arange(1, max_bins + 1) / max_bins
    return np.unique(np.quantile(values, steps, method="inverted_cdf"))


def base_score(positives: float, rows: float) -> float:
    """Log odds of the share of positives, kept finite where a class is missing."""
    share = min(max(positives / rows, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def patience_ran_out(losses: list[float], patience: int | None) -> bool:
    return bool(patience and losses) and len(losses) - 1 - int(np.argmin(losses)) >= patience


# ------------------------------------------------------------- models of one block

def histogram(bins: np.ndarray, first: np.ndarray, second: np.ndarray, width: int,
              members: np.ndarray | None = None) -> np.ndarray:
    """Sums of gradients, of second derivatives and of rows, by input and bin; of all rows or of some members.

    Derivatives and rows are summed as one number, rows above ``ROW`` and derivatives below it. The few rows taken at a
    time keep both exact: a second derivative is 1/4 at most.
    """
    count, rows = len(bins), first.size if members is None else members.size
    sums, starts = np.zeros((3, count * width)), np.arange(count)[:, None] * width
    step = min(max(COUNTED_BINS // count, 1), int(ROW))
    for i in range(0, rows, step):
        part = slice(i, i + step) if members is None else members[i:i + step]
        cells = (bins[:, part] + starts).ravel()
        sums[0] += np.bincount(cells, np.tile(first[part], count), count * width)
        both = np.bincount(cells, np.tile(second[part] + ROW, count), count * width)
        counted = np.floor(both / ROW)
        sums[1] += both - counted * ROW
        sums[2] += counted
    return sums.reshape(3, count, width)


def boost_block(rows: pd.DataFrame, settings: BoostSettings, patience: int | None = None,
                start: BoostedTrees | None = None) -> BoostedTrees:
    """Fit one model to rows that are all at hand; ``_valid`` marks those that only measure the loss."""
    valid = rows["_valid"].to_numpy(dtype=bool)
    inputs = rows[list(settings.features)].to_numpy(dtype=float).T
    target = rows[settings.label].to_numpy(dtype=float)
    train = target[~valid]
    if not train.size:
        return BoostedTrees(settings.features, 0.0, ())
    bounds = [bin_bounds(x[~valid], settings.max_bins) for x in inputs]
    start = start or BoostedTrees(settings.features, base_score(train.sum(), train.size), ())
    return boost_bins((binned(inputs, bounds), target, valid, start.margins(inputs)), bounds, settings, patience, start)


def binned(inputs: np.ndarray, bounds: list[np.ndarray]) -> np.ndarray:
    """Bin numbers by input and row. A validation row may lie above all training rows: it is one beyond the last bin."""
    kind = np.uint8 if max(map(len, bounds)) < 256 else np.uint16
    return np.stack([np.searchsorted(b, x).astype(kind) for b, x in zip(bounds, inputs)])


def boost_bins(block: Block, bounds: list[np.ndarray], settings: BoostSettings, patience: int | None,
               start: BoostedTrees) -> BoostedTrees:
    """Go on from ``start`` with binned rows that are all at hand."""
    bins, target, valid, scores = block
    held, held_target, held_scores = bins[:, valid], target[valid], scores[valid]
    bins, target, scores = np.ascontiguousarray(bins[:, ~valid]), target[~valid], scores[~valid]
    width, edges = max(map(len, bounds)), [np.arange(len(b)) for b in bounds]
    first, second = np.empty(target.size), np.empty(target.size)
    trees, losses = list(start.trees), list(start.valid_loss)
    while len(trees) < settings.max_iter and not patience_ran_out(losses, patience):
        for i in range(0, target.size, COUNTED_BINS):
            part = slice(i, i + COUNTED_BINS)
            first[part], second[part] = slopes(scores[part], target[part])
        members = {1: np.arange(target.size)}
        whole = {1: histogram(bins, first, second, width)}

        def lower_sums(splits: dict[int, tuple[int, int]]) -> dict[int, np.ndarray]:
            found = {}
            for leaf, (feature, upto) in splits.items():
                own, total = members.pop(leaf), whole.pop(leaf)
                low = bins[feature][own] <= upto
                below, above = members[2 * leaf], members[2 * leaf + 1] = own[low], own[~low]
                if below.size <= above.size:
                    found[leaf] = histogram(bins, first, second, width, below)
                else:
                    found[leaf] = total - histogram(bins, first, second, width, above)
                whole[2 * leaf], whole[2 * leaf + 1] = found[leaf], total - found[leaf]
            return found

        # One leaf at a time, so that the members left at the end are the tree's leaves, in the order of its nodes.
        tree = grow(whole[1], lower_sums, edges, settings.max_leaves, settings.min_instances_per_node,
                    settings.step_size, ahead=1)
        for own, value in zip(members.values(), tree.value[tree.feature < 0], strict=True):
            scores[own] += value
        trees.append(on_values(tree, bounds))
        if held_target.size:
            tree.add_to(held_scores, held)
            losses.append(float(log_losses(held_scores, held_target).mean()))
    return BoostedTrees(settings.features, start.base, tuple(trees), tuple(losses))


def on_values(tree: Tree, bounds: list[np.ndarray]) -> Tree:
    """A tree that was grown on bin numbers, with the bins' bounds as thresholds."""
    return replace(tree, threshold=np.array([
        bounds[f][int(t)] if f >= 0 else 0.0 for f, t in zip(tree.feature, tree.threshold)]))


def tree_rows(name: str, model: BoostedTrees) -> pd.DataFrame:
    """One row per tree, as ``TREES`` declares them; a model without trees gives one row with an empty tree."""
    losses = model.valid_loss or [None] * len(model.trees)
    # Lists of plain numbers: without Arrow, Spark takes no numpy values inside arrays.
    rows = [(name, i, *(x.tolist() for x in (t.feature, t.threshold, t.left, t.right, t.value)), model.base, loss)
            for i, (t, loss) in enumerate(zip(model.trees, losses))]
    return pd.DataFrame(rows or [(name, -1, [], [], [], [], [], model.base, None)],
                        columns=[c.split()[0] for c in TREES.split(", ")])


def models_of(rows: pd.DataFrame, features: dict[str, tuple[str, ...]]) -> dict[str, BoostedTrees]:
    """Models from the rows of ``tree_rows``."""
    models = {}
    for name, own in rows.sort_values(["model", "tree"]).groupby("model"):
        kept = own[own.tree >= 0]
        trees = tuple(Tree(np.asarray(r.feature, dtype=np.int32), np.asarray(r.threshold, dtype=float),
                           np.asarray(r.left, dtype=np.int32), np.asarray(r.right, dtype=np.int32),
                           np.asarray(r.value, dtype=float)) for r in kept.itertuples())
        losses = tuple(kept.valid_loss.astype(float)) if kept.valid_loss.notna().any() else ()
        models[name] = BoostedTrees(features[name], float(own.base.iloc[0]), trees, losses)
    return models


# ------------------------------------------------------------- larger models

def boost_large(rows: DataFrame, settings: BoostSettings, patience: int | None = None,
                start: BoostedTrees | None = None, partitions: int = 1) -> BoostedTrees:
    """``boost_block`` for rows that Spark bins first; one task grows the model, or all partitions together."""
    names, label = list(settings.features), settings.label
    steps = [i / settings.max_bins for i in range(1, settings.max_bins + 1)]
    train = rows.where(~F.col("_valid"))
    found = train.agg(F.sum(label), F.count(F.lit(1)),
                      *[F.percentile_approx(x, steps, 100 * settings.max_bins) for x in names]).first()
    if not found[1]:
        return BoostedTrees(settings.features, 0.0, ())
    bounds = [np.unique(x) for x in found[2:]]
    start = start or BoostedTrees(settings.features, base_score(float(found[0]), found[1]), ())

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inputs = batch[names].to_numpy(dtype=float).T
            yield pd.DataFrame({"bins": [binned(inputs, bounds).tobytes()],
                                "target": [batch[label].to_numpy(dtype=float).tobytes()],
                                "valid": [batch["_valid"].to_numpy(dtype=bool).tobytes()],
                                "score": [start.margins(inputs).tobytes()]})

    layout = "bins binary, target binary, valid binary, score binary"
    if partitions > 1:
        blocks = rows.repartition(partitions).mapInPandas(packed, layout).rdd.mapPartitions(
            lambda parts: unpacked(parts, bounds))
        return boost_partitions(blocks, bounds, settings, patience, start, partitions)

    def fit_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in unpacked((part for batch in batches for part in batch.itertuples()), bounds):
            yield tree_rows("model", boost_bins(block, bounds, settings, patience, start))

    trees = rows.mapInPandas(packed, layout).repartition(1).mapInPandas(fit_block, TREES).toPandas()
    return models_of(trees, {"model": settings.features})["model"]


def unpacked(parts: Iterable[Row], bounds: list[np.ndarray]) -> Iterator[Block]:
    """The packed rows of a partition as one block; none if it is empty."""
    kind = binned(np.empty((len(bounds), 0)), bounds).dtype
    blocks = [(np.frombuffer(r.bins, kind).reshape(len(bounds), -1), np.frombuffer(r.target),
               np.frombuffer(r.valid, bool), np.frombuffer(r.score)) for r in parts]
    if blocks:
        yield tuple(np.concatenate(x, axis=-1) for x in zip(*blocks))


def boost_partitions(blocks: RDD, bounds: list[np.ndarray], settings: BoostSettings, patience: int | None,
                     start: BoostedTrees, partitions: int) -> BoostedTrees:
    """``boost_bins`` for rows that are too many for one task: every step is one sum over all partitions.

    Each partition keeps its bins and scores packed in arrays, cached between the steps, and adds every new tree to its
    scores. The scores are checkpointed every few trees, so a lost executor costs few of them.
    """
    width, state = max(map(len, bounds)), blocks.persist(KEPT)
    trees, losses = list(start.trees), list(start.valid_loss)

    def collect_sums(splits: dict[int, tuple[int, int]], wanted: list[int]) -> dict[int, np.ndarray]:
        """Histograms of the wanted leaves after the splits so far; for leaf 0, the validation loss and its rows."""
        def partial(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
            for bins, target, valid, scores in blocks:
                leaf = np.where(valid, 0, 1)
                for node in sorted(splits):
                    here = np.flatnonzero(leaf == node)
                    leaf[here] = 2 * node + (bins[splits[node][0], here] > splits[node][1])
                first, second = slopes(scores, target)
                for node in wanted:
                    here = np.flatnonzero(leaf == node)
                    yield node, (histogram(bins, first, second, width, here) if node else
                                 np.array([log_losses(scores[here], target[here]).sum(), here.size]))

        return state.mapPartitions(partial).reduceByKey(np.add, min(len(wanted), partitions)).collectAsMap()

    edges = [np.arange(width) for _ in bounds]
    older = None
    while True:
        root = collect_sums({}, [0, 1])
        if older:
            older.unpersist()
        if len(trees) > len(losses) and root[0][1]:
            losses.append(float(root[0][0] / root[0][1]))
        if len(trees) >= settings.max_iter or patience_ran_out(losses, patience):
            break
        known: dict[int, tuple[int, int]] = {}

        def lower_sums(splits: dict[int, tuple[int, int]]) -> dict[int, np.ndarray]:
            known.update(splits)
            found = collect_sums(known, [2 * leaf for leaf in splits])
            return {leaf: found[2 * leaf] for leaf in splits}

        # Grown on bin numbers, so that it can be applied to binned rows.
        tree = grow(root[1], lower_sums, edges, settings.max_leaves, settings.min_instances_per_node,
                    settings.step_size, ahead=settings.max_leaves)
        trees.append(on_values(tree, bounds))

        def brought_up(block: Block, tree: Tree = tree) -> Block:
            scores = block[3].copy()
            tree.add_to(scores, block[0])
            return *block[:3], scores

        older, state = state, state.map(brought_up).persist(KEPT)
        if len(trees) % CHECKPOINT_TREES == 0:
            state.checkpoint()
    state.unpersist()
    return BoostedTrees(settings.features, start.base, tuple(trees), tuple(losses))


# ------------------------------------------------------------- many models

def boost_each(rows: DataFrame, settings: dict[str, BoostSettings], patience: int | None = None,
               start: dict[str, BoostedTrees] | None = None, block_rows: int = BLOCK_ROWS) -> dict[str, BoostedTrees]:
    """Fit the models named in ``settings`` at the same time, each to the rows with its name in ``_model``.

    With ``patience``, growth ends after so many trees without a lower loss on the rows marked ``_valid``. ``start``
    has models to go on from. Rows with a missing input are left out; a model without rows is left out of the result.
    """
    start = start or {}
    columns = sorted({c for own in settings.values() for c in (*own.features, own.label)})
    rows = rows.select("_model", "_valid", *columns).dropna(how="any")
    sizes = {r[0]: r[1] for r in rows.groupBy("_model").count().collect()}
    # The longest fits begin first.
    large = sorted((x for x, n in sizes.items() if n > min(PLAIN_ROWS, block_rows)), key=lambda x: (-sizes[x], x))
    numbers = {name: i for i, name in enumerate(sorted(sizes))}

    def fit_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if held:
            name = held[0]["_model"].iloc[0]
            yield tree_rows(name, boost_block(pd.concat(held), settings[name], patience, start.get(name)))

    def large_model(name: str) -> BoostedTrees:
        return boost_large(rows.where(F.col("_model") == name), settings[name], patience, start.get(name),
                           partitions=1 if sizes[name] <= block_rows else -(-2 * sizes[name] // min(PLAIN_ROWS, block_rows)))

    models = {}
    if large:
        with ThreadPool(min(len(large), LARGE_AT_ONCE)) as pool:
            run = inheritable_thread_target(rows.sparkSession)(large_model)
            models = dict(zip(large, pool.map(run, large, chunksize=1)))
    if len(large) < len(sizes):
        # One partition for each model: hashing would put several of these long fits into one task.
        number = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("_model")]
        dealt = rows.where(~F.col("_model").isin(large)).repartitionById(len(numbers), number)
        trees = dealt.mapInPandas(fit_blocks, TREES).toPandas()
        models |= models_of(trees, {name: s.features for name, s in settings.items()})
    return models
