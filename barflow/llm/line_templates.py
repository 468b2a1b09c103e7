"""Drops lines that recur across documents, by templates as in log parsing.

A line goes down a tree of fixed depth: first by its number of words, then by its
leading words. Words with a digit are variable fields. At the leaf, lines belong to
one template if they are equal, or equal but for one quarter of the remaining words.
Each of these five views of a line is a hash, so templates are counted like words,
without ever holding the lines of a leaf together.

The lines of a document that has copies recur as well, but they are its content. So a
text that consists mostly of recurring lines keeps them if it is nearly the same as another
one, as MinHash bands of its word runs tell. Finding copies is another operator's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.shingles import hashed_spans, mixed, parts, word_runs, word_spans
from barflow.session import ensure_checkpoint_dir

#: Documents that a template must occur in to count as recurring.
LEAST_DOCUMENTS = 5
#: Shorter lines are never templates; below GENERAL_WORDS, all words but the variable fields must agree.
LEAST_WORDS, GENERAL_WORDS = 3, 10
LEADING_WORDS, QUARTERS = 2, 4
#: Share of a text's words in recurring lines from which on it may be a copy.
COPY_SHARE = 0.5
#: Two texts that have 0.8 of their word runs in common share one of these bands with probability 0.992, at 0.3 with 0.012.
BANDS, ROWS = 16, 6
FIELD = np.uint64(0x2545F4914F6CDD1D)
LINES = "node long, words int, bands array<long>, lines array<struct<line:int,words:int,templates:array<long>>>"


def copy_bands(words: np.ndarray, owner: np.ndarray, texts: int) -> pa.ListArray:
    """The bands of each text; a text without words has none."""
    runs, owner = word_runs(words, owner)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][:len(owner)])
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(first), axis=0)
    for k, seed in enumerate(mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) if len(first) else ()):
        least = np.minimum.reduceat((runs ^ seed) * (seed | np.uint64(1)), first)
        bands[:, k % BANDS] = mixed(bands[:, k % BANDS] * np.uint64(31) + least)
    ends = np.searchsorted(owner[first], np.arange(texts + 1)) * BANDS
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))


def line_templates(texts: list[bytes]) -> tuple:
    """For each line long enough: its text, its number there, its words, and the hashes of its templates.

    Then, for each text, its words and its bands.
    """
    data, starts, ends, owner = word_spans(texts)
    words = hashed_spans(data, starts, ends)
    bands = copy_bands(words, owner, len(texts))
    digits = np.r_[0, np.cumsum((data >= 48) & (data <= 57))]
    words[digits[ends] > digits[starts]] = FIELD
    breaks = np.cumsum(data == 10)
    line = breaks[starts]
    first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]][:len(line)])
    length = np.diff(np.r_[first, len(line)])
    place = np.arange(len(line)) - np.repeat(first, length)
    length_here = np.repeat(length, length)
    words = mixed(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    quarter = np.where(place < LEADING_WORDS, -1,
                       (place - LEADING_WORDS) * QUARTERS // np.maximum(length_here - LEADING_WORDS, 1))
    total = np.add.reduceat(words, first) if len(first) else words[:0]
    tag = length.astype(np.uint64) * np.uint64(QUARTERS + 1)
    templates = np.zeros((len(first), QUARTERS + 1), np.uint64)
    templates[:, 0] = mixed(total + tag)
    for k in range(QUARTERS):
        open_part = np.add.reduceat(np.where(quarter == k, words, np.uint64(0)), first) if len(first) else total
        templates[:, k + 1] = mixed(total - open_part + tag + np.uint64(k + 1))
    text = owner[first]
    text_breaks = breaks[np.cumsum([0] + [len(x) + 1 for x in texts])]
    kept = length >= LEAST_WORDS
    return text[kept], (line[first] - text_breaks[text])[kept], length[kept], templates[kept], np.bincount(
        owner, minlength=len(texts)), bands


def templated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in parts(batch.column(1).to_pylist()):
            text, line, words, templates, total, bands = line_templates(texts)
            each = np.where(words >= GENERAL_WORDS, QUARTERS + 1, 1)
            used = np.arange(QUARTERS + 1) < each[:, None]
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(each)], pa.int32()),
                                             pa.array(templates[used].view(np.int64)))
            rows = pa.StructArray.from_arrays(
                [pa.array(line, pa.int32()), pa.array(words, pa.int32()), lists], ["line", "words", "templates"])
            starts = np.searchsorted(text, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:first + len(texts)], pa.array(total, pa.int32()), bands,
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), rows)], ["node", "words", "bands", "lines"])


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` less its recurring lines, and all other columns as they are.

    Lines are cut at line breaks only. A null or empty text stays as it is; equal rows
    get equal results, and every row counts as a document. A text of recurring lines only
    becomes empty, unless it has copies.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    node = F.xxhash64("text")
    lines = docs.where("text is not null").select(node.alias("node"), "text").mapInArrow(templated, LINES).checkpoint()
    views = lines.select("node", "words", F.explode("lines").alias("line")).select(
        "node", "words", F.col("line.line").alias("line"), F.col("line.words").alias("line_words"),
        F.explode("line.templates").alias("template"))
    in_text = lines.select(F.explode(F.array_distinct(F.flatten("lines.templates"))).alias("template"))
    recurring = in_text.groupBy("template").count().where(F.col("count") >= LEAST_DOCUMENTS).select("template")
    found = views.join(recurring, "template").groupBy("node", "words").agg(
        F.collect_set(F.struct("line", "line_words")).alias("found"))
    share = F.aggregate("found", F.lit(0), lambda n, x: n + x["line_words"]) / F.col("words")
    found = found.select("node", F.col("found.line").alias("_dropped"), (share >= COPY_SHARE).alias("mostly")).checkpoint()
    banded = lines.join(found.where("mostly"), "node", "left_semi").select("node", F.explode("bands").alias("band"))
    copies = banded.join(banded.groupBy("band").count().where("count > 1"), "band", "left_semi").select("node").distinct()
    dropped = found.join(copies, "node", "left_anti").select(F.col("node").alias("_node"), "_dropped")
    rows = docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("row"), node.alias("node"))
    joined = rows.join(dropped, F.col("node") == F.col("_node"), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda x, i: ~F.array_contains("_dropped", i)), "\n")
    text = F.when(F.col("_dropped").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(*(text.alias(x) if x == "text" else F.col(f"row.`{x}`") for x in docs.columns))


def documents_without_recurring_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The text of every document less the lines whose template recurs across documents."""
    return drop_recurring_lines(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
