"""Language of a text by a small convolutional network over its bytes.

The network looks at windows of a fixed number of bytes. Filters of several widths
slide over a window, each keeps its strongest answer, and a softmax over those names
the language. It is trained in numpy on a bounded number of labelled texts. A
text's prediction is the mean over all its windows, so the whole text counts.

A filter of width w is a sum of w tables that are looked up by byte. Neighbouring
bytes are looked up together, which gives the same sums with half the look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 128
WIDTHS, FILTERS = (2, 4), 24
#: Labelled texts that the network learns from, for each language about, and the pieces read of each.
TEXTS_PER_LANGUAGE, PIECES_PER_TEXT = 600, 5
ROUNDS, BATCH, STEP = 6, 64, 0.03
NO_LANGUAGE = "und"
#: Windows that are scored together; they bound the memory of a task.
WINDOWS_AT_ONCE = 256


class ByteNetwork:
    """Filters over bytes, max pooling and softmax. ``tables[w][i, b]`` is what byte b at place i adds to each filter."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _answers(self, windows: np.ndarray, width: int) -> np.ndarray:
        n = windows.shape[1] - width + 1
        return sum(self.tables[width][i][windows[:, i:i + n]] for i in range(width))

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 7) -> None:
        """Stochastic descent on the cross-entropy, each parameter with its own step (Adagrad)."""
        rng = np.random.default_rng(seed)
        parts = [*self.tables.values(), self.out, self.bias]
        seen = [np.full_like(x, 1e-6) for x in parts]
        for _ in range(ROUNDS):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                rows = order[at:at + BATCH]
                x, slopes, best, pooled = windows[rows], [], [], []
                for w in WIDTHS:
                    answers = self._answers(x, w)
                    best.append(answers.argmax(axis=1))
                    pooled.append(np.take_along_axis(answers, best[-1][:, None], 1)[:, 0])
                top = np.concatenate(pooled, axis=1)
                hidden = np.maximum(top, 0)
                wrong = softmax(hidden @ self.out + self.bias)
                wrong[np.arange(len(rows)), labels[rows]] -= 1
                wrong /= len(rows)
                back = (wrong @ self.out.T) * (top > 0)
                for k, w in enumerate(WIDTHS):
                    slope, own = np.zeros_like(self.tables[w]), back[:, k * FILTERS:(k + 1) * FILTERS]
                    for i in range(w):
                        np.add.at(slope[i], (np.take_along_axis(x, best[k] + i, 1), np.arange(FILTERS)), own)
                    slopes.append(slope)
                for part, past, slope in zip(parts, seen, [*slopes, hidden.T @ wrong, wrong.sum(axis=0)]):
                    past += slope**2
                    part -= STEP * slope / np.sqrt(past)

    def joined(self) -> dict[int, list[np.ndarray]]:
        """For each width, the tables of two neighbouring bytes at a time."""
        return {w: [(t[i][:, None] + t[i + 1][None]).reshape(65536, FILTERS) for i in range(0, w, 2)]
                for w, t in self.tables.items()}

    def shares(self, windows: np.ndarray, joined: dict[int, list[np.ndarray]]) -> np.ndarray:
        """The probability of each language for each window."""
        pairs = (windows[:, :-1].astype(np.int32) << 8) | windows[:, 1:]
        pooled = []
        for w in WIDTHS:
            n = windows.shape[1] - w + 1
            answers = joined[w][0][pairs[:, :n]]
            for k in range(1, w // 2):
                answers += joined[w][k][pairs[:, 2 * k:2 * k + n]]
            pooled.append(answers.max(axis=1))
        return softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.out + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def text_windows(raw: bytes) -> np.ndarray:
    """All of a text as windows; the last one starts earlier where it would run over the end."""
    data = np.frombuffer(raw, np.uint8)
    if len(data) < WINDOW:
        return np.pad(data, (0, WINDOW - len(data)), constant_values=32)[None]
    starts = np.minimum(np.arange(0, len(data), WINDOW), len(data) - WINDOW)
    return np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_network(examples: DataFrame) -> ByteNetwork | None:
    """Trains on about TEXTS_PER_LANGUAGE texts of each language, chosen by a hash of the text; None without any.

    From each text come PIECES_PER_TEXT pieces as long as a window, from places all over it that a hash chooses.
    """
    known = examples.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select(
        "lang", "text")
    counts = {r.lang: r["count"] for r in examples.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return None
    parts = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, TEXTS_PER_LANGUAGE / n)))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < parts[F.col("lang")] * 1_000_000
    places = F.greatest(F.length("text") - WINDOW + 1, F.lit(1))
    pieces = F.array(*(F.substring(F.col("text"), 1 + F.pmod(F.xxhash64("text", F.lit(k)), places).cast("int"), F.lit(WINDOW))
                       for k in range(PIECES_PER_TEXT)))
    rows = sorted((r.lang, r.pieces) for r in known.where(chosen).select("lang", pieces.alias("pieces")).distinct().collect())
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return None
    rng = np.random.default_rng(7)
    windows, labels = [], []
    for lang, (*longer, last) in rows:
        own = np.concatenate([text_windows(piece.encode()[:WINDOW]) for piece in longer])
        short = text_windows(last.encode()[:int(rng.integers(8, 64))])  # so that very short texts are known too
        windows += [own, short]
        labels += [languages.index(lang)] * (len(own) + len(short))
    network = ByteNetwork(languages)
    network.train(np.concatenate(windows), np.array(labels))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The input's columns as ``row``, with the predicted language and its mean probability.

    A null text, or one without a letter, is ``und`` with score 0, and so is every text
    if there was nothing to learn from. Repeated rows get equal predictions.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = network.joined() if network else {}
        for batch in batches:
            means = np.zeros((len(batch), len(network.languages) if network else 1))
            waiting: list[np.ndarray] = []
            owners: list[int] = []

            def settle(windows: np.ndarray) -> None:
                for i in range(0, len(windows), WINDOWS_AT_ONCE):
                    np.add.at(means, owners[i:i + WINDOWS_AT_ONCE], network.shares(windows[i:i + WINDOWS_AT_ONCE], joined))

            for k, text in enumerate(batch.column(1).to_pylist()):
                if text is None or not network:
                    continue
                own = text_windows(text.encode())
                waiting.append(own)
                owners += [k] * len(own)
                if len(owners) >= 32 * WINDOWS_AT_ONCE:
                    settle(np.concatenate(waiting))
                    waiting, owners = [], []
            if waiting:
                settle(np.concatenate(waiting))
            total = means.sum(axis=1)
            best = means.argmax(axis=1)
            scores = np.where(total > 0, means[np.arange(len(means)), best] / np.maximum(total, 1e-12), 0.0)
            names = [network.languages[k] if t > 0 else NO_LANGUAGE for k, t in zip(best, total)] if network else (
                [NO_LANGUAGE] * len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))],
                ["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias("row"),
                       F.when(has_letter(F.col("text")), F.col("text")).alias("text"))
    return rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicts the language of every document; a fifth of them, by a checksum of the id, is never learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    network = train_language_network(docs.where(~held_out).select("text", "lang"))
    return predict_languages(docs.select("doc_id", "text"), network).select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
