"""Finds stretches of a text that repeat themselves over and over, and collapses each to its first turn.

A run is a stretch of words that equals itself moved on by its period, at least three times as long as the period, and
as long as it can be. Two suffixes that start a period apart share a prefix (their LCP) as long as the rest of the run.
So pairs of neighbouring suffixes are united from the longest LCP down, and every class keeps its positions in order:
two positions that become neighbours in a class, no further apart than their LCP, are the start of a run.

Only suffixes with a long LCP can matter. Texts without two equal stretches of that length, which is nearly all of
them, are told by hashes of whole batches and pass as they are.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.shingles import hashed_spans, mixed, parts, word_spans

LEAST_WORDS = 24
LEAST_TURNS = 3
RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeating_texts(texts: list[bytes], stretch: int) -> np.ndarray:
    """Numbers of the texts in which two stretches of so many words are equal, by hashes of the stretches."""
    data, starts, ends, owner = word_spans(texts)
    hashes = hashed_spans(data, starts, ends)
    size = 1
    while 2 * size <= stretch:
        hashes = mixed(hashes[:-size] * np.uint64(3) + hashes[size:]) if len(hashes) > size else hashes[:0]
        size *= 2
    whole = owner[:len(hashes)] == owner[size - 1:size - 1 + len(hashes)]
    hashes, owner = hashes[whole], owner[:len(hashes)][whole]
    keys = np.sort(hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1)))
    twice = np.unique(keys[1:][keys[1:] == keys[:-1]])
    return np.unique(owner[np.isin(hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1)), twice)])


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and the LCP of each with the next one."""
    n, ranks, size = len(words), [np.unique(words, return_inverse=True)[1] + 1], 1
    while size < n and ranks[-1].max() < n:
        behind = np.zeros(n, np.int64)
        behind[:-size] = ranks[-1][size:]
        ranks.append(np.unique(ranks[-1] * (n + 1) + behind, return_inverse=True)[1] + 1)
        size *= 2
    order = np.argsort(ranks[-1], kind="stable")
    one, two = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        # Ranks tell the end of the text from any word, so equal ranks mean that many equal words.
        rank = np.append(ranks[level], np.zeros(2, np.int64))
        same = (one < n) & (two < n) & (rank[np.minimum(one, n)] == rank[np.minimum(two, n)])
        for place in (shared, one, two):
            place[same] += 1 << level
    return order, shared


def periodic_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_turns: int = LEAST_TURNS
                  ) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, by start and period."""
    if len(words) < least_words:
        return []
    order, shared = sorted_suffixes(words)
    least = least_words - least_words // least_turns
    pairs = np.flatnonzero(shared >= least)
    pairs = pairs[np.argsort(-shared[pairs], kind="stable")]
    ranks = np.unique(np.concatenate([pairs, pairs + 1]))
    top = {rank: rank for rank in ranks.tolist()}
    places = {rank: [place] for rank, place in zip(ranks.tolist(), order[ranks].tolist())}
    runs = []

    def root(rank: int) -> int:
        while top[rank] != rank:
            top[rank] = top[top[rank]]
            rank = top[rank]
        return rank

    for rank, lcp in zip(pairs.tolist(), shared[pairs].tolist()):
        few, many = sorted((root(rank), root(rank + 1)), key=lambda x: len(places[x]))
        new, old = places.pop(few), places[many]
        top[few] = many
        for i, place in enumerate(new):
            at = bisect(old, place)
            neighbours = []
            if at and (i == 0 or new[i - 1] < old[at - 1]):
                neighbours.append((old[at - 1], place))
            if at < len(old) and (i == len(new) - 1 or new[i + 1] > old[at]):
                neighbours.append((place, old[at]))
            for one, two in neighbours:
                period = two - one
                long_enough = lcp + period >= max(least_words, least_turns * period)
                if long_enough and (one == 0 or words[one - 1] != words[two - 1]):
                    runs.append((one, lcp + period, period))
        for place in new:
            insort(old, place)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_turns: int = LEAST_TURNS) -> DataFrame:
    """Adds to each row of ``docs`` the runs of its text and the text without their repeats.

    Returns the other columns as ``row``, so their names can't clash, ``runs`` (start and length in words, period) and
    ``collapsed``: the kept words, joined by one space. A null text, or one without words, has no runs and an empty
    ``collapsed``. Repeated rows are worked on each for itself. ``least_turns`` is 3 or more: a shorter run needn't
    begin at neighbouring positions.
    """
    if least_turns < 3 or least_words < least_turns:
        raise ValueError("a run has three turns and a word in each at least")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[list[dict[str, int]]] = []
            collapsed: list[str] = []
            for _, texts in parts(batch.column(1).to_pylist()):
                repeating = set(repeating_texts(texts, least_words - least_words // least_turns).tolist())
                for i, text in enumerate(texts):
                    words, own = text.split(), []
                    if i in repeating:
                        number = {word: k for k, word in enumerate(dict.fromkeys(words))}
                        own = periodic_runs(np.array([number[word] for word in words]), least_words, least_turns)
                        words = without_repeats(words, own)
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                    collapsed.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, RUN_TYPE), pa.array(collapsed, pa.string())], ["row", "runs", "collapsed"])

    rows = docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"row {kind}, {RUNS}")


def strongest_run(runs: Column) -> Column:
    """The run with the most turns (length / period, exactly), the earliest and then the shortest period on a tie."""
    def order(a: Column, b: Column) -> Column:
        one, two = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(one > two, -1).when(one < two, 1).when(a["start"] < b["start"], -1)
                .when(a["start"] > b["start"], 1).when(a["period"] < b["period"], -1)
                .when(a["period"] > b["period"], 1).otherwise(0))
    return F.get(F.array_sort(runs, order), F.lit(0))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the strongest of them, and digests of all runs and of the kept text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
