"""Groups spelling variants: rare words that are one edit away from a frequent one.

Words one edit apart agree in their beginning or in their end. So every word is listed twice, once by its first
letters and once, written backwards, by its last ones, and only words of one list are compared. A list is sorted, and
words that share a prefix form a range of it. For each word the rows of its edit matrix (a band of three cells, as
more than one edit never counts) are worked out once for a whole range, handed on to the ranges within, and dropped
together with the range as soon as the shared prefix takes more than one edit.

A long list is cut into blocks by a hash of the word, and each pair of blocks is a task of its own, so a frequent
beginning neither fills a task nor loses a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import ensure_checkpoint_dir

RUNS = "[A-Za-zÀ-ÿ]+"
#: Words of a list in one block; a task holds two blocks.
BLOCK_WORDS = 30_000
#: Words whose matrices grow together; bounds the memory of a task.
WORDS_AT_ONCE = 2_000
#: Hops from a word to its root: each form is at least twice as frequent, so 2**6 hops outlast any count.
DOUBLINGS = 6


def lower_case_runs(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """Each run of letters (columns ``doc_id``, ``run``) of at least so many, with A-Z in lower case; null has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate("text", upper, upper.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        text, F.lit(f"{RUNS[:-1]}{{{least_letters},}}"), F.lit(0))).alias("run"))


def pairs_one_edit_apart(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: np.ndarray, asks: np.ndarray,
                         listed: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking word, listed word) one edit apart, as numbers of words.

    ``codes`` holds the letters of all words from ``starts`` on. The words come in lists that begin where ``first`` is
    set; those of a list are sorted and share their first ``shared`` letters. A word that both asks and is listed
    meets only words after itself, so that a pair comes once.
    """
    n = len(sizes)
    lists = np.flatnonzero(first)
    own_list = np.cumsum(first) - 1
    bounds = np.append(lists, n)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def letter(word: np.ndarray, at: int) -> np.ndarray:
        """The letter there, or 0 behind the end."""
        inside = sizes[word] > at
        return np.where(inside, codes[np.where(inside, starts[word] + at, 0)], 0)

    everyone = np.arange(n)
    askers = np.flatnonzero(asks)
    for cut in range(0, len(askers), WORDS_AT_ONCE):
        word = askers[cut:cut + WORDS_AT_ONCE]
        after = np.where(listed, everyone, -1)
        low, high = bounds[own_list[word]], bounds[own_list[word] + 1]
        # Cells of the row left of, on and right of the diagonal.
        left, on, right = np.ones(len(word), np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        begins, depth = first.copy(), shared
        while len(word):
            letters = letter(everyone, depth)
            begins[1:] |= letters[1:] != letters[:-1]
            number, opening = np.cumsum(begins) - 1, np.flatnonzero(begins)
            closing = np.append(opening[1:], n)
            inner = number[high - 1] - number[low] + 1
            parent = np.repeat(np.arange(len(word)), inner)
            part = np.arange(len(parent)) - np.repeat(np.cumsum(inner) - inner, inner) + number[low][parent]
            c, asker = letters[opening[part]], word[parent]
            before, here, behind = (letter(asker, depth + k) for k in (-1, 0, 1))
            ends = c == 0
            # Where an edit has been spent, only a letter that goes on in step can stay within one.
            going = ~ends & ((on[parent] == 0) | (c == before) | (c == here) | (c == behind))
            going &= closing[part] - 1 > after[asker]
            ahead = sizes[asker] - depth
            cost = np.select([ahead == -1, ahead == 0, ahead == 1], [left[parent], on[parent], right[parent]], 9)
            hit = ends & (cost == 1) & listed[opening[part]] & (opening[part] > after[asker])
            found.append((asker[hit], opening[part][hit]))
            parent, part, c, before, here, behind, ahead = (
                x[going] for x in (parent, part, c, before, here, behind, ahead))
            new_left = np.where(ahead >= 0, np.minimum(left[parent] + (c != before), on[parent] + 1), 9)
            new_on = np.where(ahead >= 1, np.minimum(np.minimum(on[parent] + (c != here), right[parent] + 1),
                                                     new_left + 1), 9)
            new_right = np.where(ahead >= 2, np.minimum(right[parent] + (c != behind), new_on + 1), 9)
            near = np.minimum(np.minimum(new_left, new_on), new_right) <= 1
            word, low, high = word[parent[near]], opening[part[near]], closing[part[near]]
            left, on, right = (x[near].astype(np.int8) for x in (new_left, new_on, new_right))
            depth += 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def compare_lists(batches: Iterator[pd.DataFrame], shared: int) -> Iterator[pd.DataFrame]:
    """Near pairs of the lists in a partition; rows come sorted, and only whole lists are worked on."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        text = rows["spelling"].str.cat()
        sizes = rows["spelling"].str.len().to_numpy(dtype=np.int64)
        codes = np.frombuffer((text + "\0").encode("utf-32-le"), np.uint32)
        names = rows[["list", "one", "two"]]
        first = (names != names.shift()).any(axis=1).to_numpy()
        block = rows["block"].to_numpy()
        a, b = pairs_one_edit_apart(codes, np.cumsum(sizes) - sizes, sizes, first, block == rows["one"].to_numpy(),
                                    block == rows["two"].to_numpy(), shared)
        words, counts = rows["word"].to_numpy(), rows["n"].to_numpy()
        # Words that agree at both ends are in two common lists; the one by first letters has their pair.
        heads = rows["word"].str[:shared].to_numpy()
        once = (rows["list"].str[0] == ">").to_numpy()[a] | (heads[a] != heads[b])
        a, b = a[once], b[once]
        return pd.DataFrame({"a": words[a], "n_a": counts[a], "b": words[b], "n_b": counts[b]})

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < 2 * BLOCK_WORDS:
            continue
        rows = pd.concat(held, ignore_index=True)
        last = rows[["list", "one", "two"]].iloc[-1]
        open_list = (rows[["list", "one", "two"]] == last).all(axis=1).to_numpy()
        if not open_list.all():
            yield compare(rows[~open_list].reset_index(drop=True))
        held = [rows[open_list]]
    if held and sum(map(len, held)):
        yield compare(pd.concat(held, ignore_index=True))


def near_words(words: DataFrame, shared: int) -> DataFrame:
    """Pairs (a, n_a, b, n_b) of different words one edit apart, each pair once; ``shared`` letters at one end agree."""
    lists = words.select("word", "n", F.inline(F.array(
        F.struct(F.concat(F.lit(">"), F.substring("word", 1, shared)).alias("list"), F.col("word").alias("spelling")),
        F.struct(F.concat(F.lit("<"), F.substring(F.reverse("word"), 1, shared)).alias("list"),
                 F.reverse("word").alias("spelling")))))
    blocks = lists.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks"))
    # Each word goes to all pairs of blocks (one <= two) that its own block is in.
    own = lists.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(k, "block").alias("one"), F.greatest(k, "block").alias("two")))
    dealt = own.select("list", "spelling", "word", "n", "block", F.inline(others)).repartition(
        "list", "one", "two").sortWithinPartitions("list", "one", "two", "spelling")
    return dealt.mapInPandas(lambda x: compare_lists(x, shared), "a string, n_a long, b string, n_b long")


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The form that each word is a variant of.

    ``words`` has one row per occurrence in column ``word``; nulls and words that are too short or too rare are left
    out. ``form`` is the most frequent word one edit away (on a tie the first in code-point order), if it is ``ratio``
    times as frequent or more, else null. ``root`` is reached by going from form to form. Returns word, form, root, n,
    n_near (words one edit away) and form_n. ``least_letters`` is 3 or more and ``ratio`` 2 or more.
    """
    if least_letters < 3 or ratio < 2:
        raise ValueError("words need 3 letters and forms twice the count at least")
    ensure_checkpoint_dir(words.sparkSession)
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count).checkpoint()
    pairs = near_words(counted, (least_letters - 1) // 2)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))).alias("x")).select("x.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(
        (-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    fits = -F.col("best.order") >= F.col("n") * ratio
    found = counted.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.order")).alias("form_n")).checkpoint()
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of all documents, as they are written."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return spelling_variants(lower_case_runs(docs, 7).select(F.col("run").alias("word")))
