"""Byte-pair encoding and decoding of whole documents with a published vocabulary.

A document is cut at white space into chunks. Words repeat, so each task merges
every distinct chunk once and then writes documents by looking chunks up. The
merging keeps a pair occurrence index over all new chunks of a batch: for each
mergeable pair the list of places where it stands. The active pair of lowest
rank is applied at all its places at once, and the places next to a merge are
filed under their new pairs.

The vocabulary file is read on the driver and broadcast; it is a fixed file of
about 2 MB and doesn't grow with the data.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
#: Distinct chunks that a Python worker keeps before it starts its table anew; bounds its memory.
MOST_CHUNKS = 800_000
#: Characters of text whose new chunks are merged together.
BATCH_CHARS = 8_000_000
#: Rows that are decoded together.
DECODED_ROWS = 500
#: Chunks whose ids are written out together.
PART_CHUNKS = 200_000
#: Python's split() also cuts at these four, which are no white space to the vocabulary.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def split_chunks(text: str) -> list[str]:
    if SEPARATORS.search(text):
        return [x for x in WHITE_SPACE.split(text) if x]
    return text.split()


class PairIndexEncoder:
    """Encodes texts to ids; keeps what it has learned about chunks between calls."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self._rules = Tokenizer.from_str(vocabulary_json)  # its normaliser and word splitter
        self._added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self._added_pattern = re.compile("|".join(map(re.escape, self._added)) or r"(?!)")
        self._size = max([*vocab.values(), *self._added.values()]) + 1
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._left = [vocab[a] for a, _ in merges]
        self._right = [vocab[b] for _, b in merges]
        self._made = [vocab[a + b] for a, b in merges]
        keys = np.array(self._left, np.int64) * self._size + np.array(self._right, np.int64)
        self._rank_of_key = np.argsort(keys, kind="stable")
        self._keys = keys[self._rank_of_key]
        letters = byte_letters()
        self._inner = np.array([vocab[x] for x in letters], np.int32)
        self._last = np.array([vocab[x + suffix] for x in letters], np.int32)
        self._forget()

    def _forget(self) -> None:
        self._chunks: defaultdict[str, int] = defaultdict(count().__next__)
        self._ids = np.zeros(0, np.int32)
        self._starts = np.zeros(1, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; -1 where the vocabulary has no such merge."""
        keys = left.astype(np.int64) * self._size + right
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        return np.where(self._keys[at] == keys, self._rank_of_key[at], -1)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and where each word starts."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        codes = np.frombuffer(("\n".join(words) + "\n").encode(), np.uint8)
        breaks = codes == 10  # no word holds a line break
        ends = np.flatnonzero(breaks) - np.arange(len(words))
        codes = codes[~breaks]
        symbol = self._inner[codes]
        symbol[ends - 1] = self._last[codes[ends - 1]]
        after = np.arange(1, len(symbol) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(symbol) - 1)
        before[ends[:-1]] = -1

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file_under_pairs(at: np.ndarray) -> None:
            rank = self._ranks(symbol[at], symbol[after[at]])
            known = rank >= 0
            at, rank = at[known], rank[known]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
            for r, i, j in zip(rank[cuts[:-1]].tolist(), cuts[:-1], cuts[1:]):
                if r not in places:
                    places[r] = []
                    heapq.heappush(active, r)
                places[r].append(at[i:j])

        file_under_pairs(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            left, right, made = self._left[rank], self._right[rank], self._made[rank]
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            following = after[at]
            stands = (symbol[at] == left) & (following >= 0) & (symbol[following] == right)
            at, following = at[stands], following[stands]
            if left == right and len(at) > 1:  # in a run such as aaa only every other pair merges
                order = np.argsort(at)
                at, following = at[order], following[order]
                number = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.r_[False, following[:-1] == at[1:]], 0, number))
                odd = (number - first) % 2 == 0
                at, following = at[odd], following[odd]
            if not len(at):
                continue
            symbol[at], symbol[following] = made, -1
            beyond = after[following]
            after[at] = beyond
            inner = beyond >= 0
            before[beyond[inner]] = at[inner]
            previous = before[at]
            previous = previous[previous >= 0]
            file_under_pairs(np.concatenate([previous[symbol[previous] != made], at[inner]]))
        kept = symbol >= 0
        starts = np.r_[0, np.cumsum(kept)[ends - 1]]
        return symbol[kept], starts

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks without white space, one after the other, and where each chunk starts."""
        words: defaultdict[str, int] = defaultdict(count().__next__)
        word = np.full(len(chunks), -1, np.int64)
        mixed = []
        for k, x in enumerate(chunks):
            if x.isalpha() and max(x) < "\u0100":  # one word, and lower() is all there is to do
                word[k] = words[x.lower()]
            else:
                mixed.append(k)
        special = {k: chunks[k] for k in mixed if self._added_pattern.search(chunks[k])}
        plain = self._rules.normalizer.normalize_str(" ".join("." if k in special else chunks[k] for k in mixed))
        ends = np.cumsum([len(x) + 1 for x in plain.split(" ")])
        if mixed and len(ends) != len(mixed):
            raise ValueError("a chunk holds white space")
        spans = [at for _, at in self._rules.pre_tokenizer.pre_tokenize_str(plain)]
        owner = np.array(mixed, np.int64)[np.searchsorted(ends, [i for i, _ in spans], "right")] if mixed else word[:0]
        single = np.flatnonzero(word >= 0)
        owner = np.r_[single, owner]
        order = np.argsort(owner, kind="stable")
        word = np.r_[word[single], np.fromiter((words[plain[i:j]] for i, j in spans), np.int64, len(spans))][order]
        ids, starts = gathered(*self.merge_words(list(words)), word)
        starts = starts[np.searchsorted(owner[order], np.arange(len(chunks) + 1))]
        if not special:
            return ids, starts
        parts = np.split(ids, starts[1:-1])
        for k, text in special.items():
            parts[k] = self._with_added(text)
        return np.concatenate(parts), np.r_[0, np.cumsum([len(x) for x in parts])]

    def _with_added(self, text: str) -> np.ndarray:
        """A chunk that spells out special tokens."""
        out, at = [], 0
        for found in self._added_pattern.finditer(text):
            if found.start() > at:
                out.append(self._encode_chunks([text[at:found.start()]])[0])
            out.append(np.array([self._added[found[0]]], np.int32))
            at = found.end()
        if at < len(text):
            out.append(self._encode_chunks([text[at:]])[0])
        return np.concatenate(out)

    def chunk_rows(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text as numbers of its chunks, after learning the chunks that are new. Null counts as empty."""
        if len(self._chunks) > MOST_CHUNKS:
            self._forget()
        known, number = len(self._chunks), self._chunks.__getitem__
        rows = [np.fromiter(map(number, x), np.int32, len(x)) for x in (split_chunks(t) if t else () for t in texts)]
        new = islice(self._chunks, known, None)
        while some := list(islice(new, 100_000)):
            ids, starts = self._encode_chunks(some)
            self._starts = np.concatenate([self._starts, starts[1:] + self._starts[-1]])
            self._ids = np.concatenate([self._ids, ids])
        return rows

    def ids_of(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given by their chunks, one after the other, and where each text starts."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        ids, starts = gathered(self._ids, self._starts, np.concatenate([*rows, np.zeros(0, np.int32)]))
        return ids, starts[np.r_[0, np.cumsum(lengths)]]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text starts."""
        return self.ids_of(self.chunk_rows(texts))


@cache
def encoder_for(vocabulary_json: str) -> PairIndexEncoder:
    """One encoder for each Python worker, so that tasks that follow each other share what it has learned."""
    return PairIndexEncoder(vocabulary_json)


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where it prints, else the next one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = count(256)
    return [chr(x if x in prints else next(spare)) for x in range(256)]


def gathered(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a table of runs, one after the other, and where each starts."""
    lengths = (starts[1:] - starts[:-1])[rows]
    to = np.r_[0, np.cumsum(lengths)]
    return values[np.repeat(starts[rows] - to[:-1], lengths) + np.arange(to[-1])], to


def cuts_of(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about ``most``."""
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(sizes)]
    return (slice(i, j) for i, j in zip(cuts[:-1], cuts[1:]) if j > i)


def encoded_parts(encoder: PairIndexEncoder, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Encodes a column in parts: (rows, ids, where each row's ids start).

    New chunks are learned for BATCH_CHARS characters at once, and ids are written
    out for PART_CHUNKS chunks at a time, so that neither grows with the column.
    """
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    for batch in cuts_of(sizes, BATCH_CHARS):
        rows = encoder.chunk_rows(texts[batch].to_pylist())
        for part in cuts_of(np.fromiter(map(len, rows), np.int64, len(rows)), PART_CHUNKS):
            yield slice(batch.start + part.start, batch.start + part.stop), *encoder.ids_of(rows[part])


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                     ids: str = "token_ids") -> DataFrame:
    """Adds nothing to the ids the vocabulary gives: returns ``key`` and the array ``ids``, a row for each row.

    A null or empty text has no ids. Other columns are dropped, so their names can't clash.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shipped.value)
        for batch in batches:
            for rows, values, starts in encoded_parts(encoder, batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], lists], [key, ids])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, `{ids}` array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Replaces the array ``ids`` by the text that the vocabulary's library decodes it to.

    The vocabulary names no decoder, so tokens are written out with a space between
    them. Ids outside the vocabulary are left out; null gives an empty text.
    """
    shipped = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    rest = [x for x in encoded.columns if x not in (ids, text)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = Tokenizer.from_str(shipped.value)
        tokens = pa.array([rules.id_to_token(i) for i in range(max(rules.get_vocab(True).values()) + 1)])
        for whole in batches:
            for first in range(0, len(whole), DECODED_ROWS):
                batch = whole[first:first + DECODED_ROWS]
                lists = batch.column(len(rest))
                at, starts = lists.flatten(), np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))]
                inside = pc.and_(pc.greater_equal(at, 0), pc.less(at, len(tokens)))
                words = tokens.take(pc.if_else(inside, at, None))
                if words.null_count:
                    kept = np.r_[0, np.cumsum(words.is_valid().to_numpy(zero_copy_only=False))]
                    words, starts = words.drop_null(), kept[starts]
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words), " ")
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], joined], [*rest, text])

    schema = ", ".join(f"`{x}` {encoded.schema[x].dataType.simpleString()}" for x in rest)
    return encoded.select(*rest, ids).mapInArrow(decode, f"{schema}, `{text}` string")


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes and decodes every document: its number of tokens and digests of its ids and decoded text."""
    path = vocabulary_path()
    encoded = encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), path)
    numbered = encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "token_ids")
    return decode_documents(numbered, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
