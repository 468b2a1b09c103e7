r"""Quality rules for documents: plain counts, and how much a text reads like trusted ones.

Words, and words with the one that follows, are hashed into a fixed number of cells. The share of each
cell among trusted documents against its share in the whole corpus gives a log
ratio, and a document's score is the mean ratio of its own words and pairs. As
it is a mean, long and short texts are held to the same threshold.

Everything is a Spark SQL expression; only the cell counts, whose number is
fixed, pass through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cells for hashed words and pairs; the counts that the driver gathers have this many rows at most.
CELLS = 1 << 14
#: Evidence, in expected occurrences, below which a cell's ratio stays near 0.
PRIOR = 20.0
#: Least mean log ratio of a document that is kept.
LEAST_SCORE = -0.06
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def next_word(i: Column, by: int = 1) -> Column:
    """The hash of a word further on; null after the last one."""
    return F.get("hashes", i + by)


def cell_of(*hashes: Column) -> Column:
    return F.pmod(F.xxhash64(*hashes) if len(hashes) > 1 else hashes[0], F.lit(CELLS)).cast("int")


def hashed_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of the input), its text, its words and their hashes; a null text counts as empty."""
    rows = docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.withColumn("words", words_of(F.col("text"))).withColumn(
        "hashes", F.transform("words", lambda w: F.xxhash64(w)))


def cell_weights(docs: DataFrame, labels: DataFrame) -> list[float]:
    """The log ratio of each cell between trusted documents and all of them.

    Trusted are documents labelled as good and not toxic. Without any, or without
    documents, all ratios are 0 and nothing is told apart.
    """
    trusted = labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good"), (F.max("toxic") == 0).alias("clean")).where("good and clean").select(
        "doc_id", F.lit(1).alias("trusted"))
    # explode() would first filter empty arrays, and compute them again for that
    cells = hashed_words(docs.select("doc_id", "text").join(trusted.hint("shuffle_hash"), "doc_id", "left")).select(
        F.explode_outer(F.concat(F.transform("hashes", lambda h: cell_of(h)),
                                 F.transform("hashes", lambda h, i: cell_of(h, next_word(i))))).alias("cell"),
        F.col("row.trusted").alias("trusted"))
    cells = cells.where("cell is not null")
    counts = {r.cell: (r.seen, r.trusted) for r in cells.groupBy("cell").agg(
        F.count("*").alias("seen"), F.count("trusted").alias("trusted")).collect()}
    share = sum(t for _, t in counts.values()) / max(1, sum(n for n, _ in counts.values()))
    if not share:
        return [0.0] * CELLS
    return [math.log((t + PRIOR) / (n * share + PRIOR)) for n, t in (counts.get(x, (0, 0)) for x in range(CELLS))]


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``repeated``: the words in three-word windows that stand in the text more than once.

    Each window becomes one number, its hash above and its place in the low bits, so
    that sorting the numbers brings equal windows together.
    """
    others = F.greatest(F.size("hashes") - 2, F.lit(0))
    above = F.expr("shiftleft(-1L, length(bin(size(hashes))))")
    windows = F.transform(F.slice("hashes", 1, others), lambda h, i: F.xxhash64(
        h, next_word(i), next_word(i, 2)).bitwiseAND(F.col("above")).bitwiseOR(i))
    equal = lambda x, i: x.bitwiseXOR(F.get("windows", i)).bitwiseAND(F.col("above")) == 0
    places = F.transform(F.filter("windows", lambda x, i: equal(x, i + 1) | equal(x, i - 1)),
                         lambda x: x.bitwiseAND(F.bitwise_not("above")).cast("int"))
    inside = F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))
    return rows.withColumn("above", above).withColumn("windows", F.sort_array(windows)).withColumn(
        "repeated", F.size(F.array_distinct(inside)))


def assess_quality(docs: DataFrame, weights: list[float]) -> DataFrame:
    """The input's columns as ``row``, with the counts, the score and the verdict on each document.

    A document fails the base rules with under 50 words or with over half of them in
    repeated windows; a null text has no words. Repeated rows are judged each for
    itself, and all get the same verdict.
    """
    ratio = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda x: x.cast("long")
    measured = with_repeated_words(hashed_words(docs)).withColumn("lines", lines)
    counted = measured.select(
        "row", long(F.size("words")).alias("n_words"), long(F.length(F.array_join("words", ""))).alias("word_chars"),
        long(F.regexp_count("text", F.lit(SYMBOLS))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(F.col("repeated")).alias("n_repeat_words"),
        (F.aggregate(F.transform("hashes", lambda h, i: F.get(ratio, cell_of(h)) + F.get(ratio, cell_of(h, next_word(i)))),
                     F.lit(0.0), lambda total, x: total + x)
         / F.greatest(2 * F.size("hashes"), F.lit(1))).alias("score"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, unchanged."""
    judged = assess_quality(docs, cell_weights(docs, labels))
    # a filter on kept would be moved below the counts, and compute each of them once more for every use
    good = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("row"))).alias("row"))
    return good.where("row is not null").select("row.*")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    weights = cell_weights(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return assess_quality(docs, weights).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "score")
