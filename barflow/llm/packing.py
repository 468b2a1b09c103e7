"""Packs tokenised documents into as few sequences of one capacity as possible.

Only lengths decide how documents fit together, and there are at most as many
lengths as the capacity. So the packing is planned on the histogram of lengths,
which has a fixed bound however many documents there are, and every piece then
finds its place by its rank among the pieces of its length.

The plan first fixes small sets that dominate every other choice for the longest
piece left (Martello and Toth's reduction), and packs the rest best fit,
longest first. Equal sequences are planned together, as one group.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.bpe import encoded_parts, encoder_for, read_vocabulary, vocabulary_path
from barflow.session import ensure_checkpoint_dir

CAPACITY = 4096
END_ID = 1
#: Cells that the pieces of one length are ranked in, at least; a cell holds about CELL_ROWS of them at most.
CELLS, CELL_ROWS = 256, 100_000
PLAN = ("length long, first_rank long, pieces long, each long, first_sequence long, first_offset long")


class Plan:
    """Where the pieces of each length go; a row of ``places`` holds for a run of ranks."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n > 0}
        self.ranked: defaultdict[int, int] = defaultdict(int)
        self.places: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0
        self._fix_dominating_sets()
        self._fit_best()

    def _place(self, length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        """Puts ``pieces`` pieces into sequences from ``sequence`` on, ``each`` in every one."""
        self.places.append((length, self.ranked[length], pieces, each, sequence, offset))
        self.ranked[length] += pieces
        self.left[length] -= pieces
        if not self.left[length]:
            del self.left[length]

    def _fix(self, members: list[int]) -> None:
        """Fixes a set of lengths as a whole sequence, as often as its pieces last."""
        times = min(self.left[x] // members.count(x) for x in set(members))
        offset = 0
        for x in sorted(set(members), reverse=True):
            each = members.count(x)
            self._place(x, times * each, each, self.sequences, offset)
            offset += each * x
        self.sequences += times

    def _fix_dominating_sets(self) -> None:
        """A set with the longest piece dominates if the pieces of any other such set fit into its pieces' room."""
        lengths = sorted(self.left)
        for longest in reversed(lengths):
            while self.left.get(longest):
                room = self.capacity - longest
                others = dict(self.left)
                others[longest] -= 1
                if others.get(room):  # it fills the sequence: all else that fits takes this piece's room
                    self._fix([longest, room])
                    continue
                least = smallest(self.left, lengths, longest, 2)
                if not least or least[0] > room:
                    self._fix([longest])
                elif len(least) == 1 or sum(least) > room:  # only one more fits: the longest that does
                    at = bisect_left(lengths, room + 1) - 1
                    while not others.get(lengths[at]):
                        at -= 1
                    self._fix([longest, lengths[at]])
                else:
                    break

    def _fit_best(self) -> None:
        """Each piece, longest first, goes where the least room stays; equal sequences are one group."""
        groups: dict[int, list[tuple[int, int]]] = {}
        rooms: list[int] = []

        def keep(room: int, first: int, n: int) -> None:
            if room and n:
                if room not in groups:
                    groups[room] = []
                    insort(rooms, room)
                groups[room].append((first, n))

        for length in sorted(self.left, reverse=True):
            while n := self.left.get(length, 0):
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, sequences = groups[room].pop()
                    if not groups[room]:
                        del groups[room], rooms[at]
                else:
                    room = self.capacity
                    first, sequences = self.sequences, -(-n // (room // length))
                    self.sequences += sequences
                each = min(room // length, n)
                used = min(sequences, n // each)
                self._place(length, used * each, each, first, self.capacity - room)
                keep(room - each * length, first, used)
                keep(room, first + used, sequences - used)


def smallest(left: dict[int, int], lengths: list[int], longest: int, n: int) -> list[int]:
    """The n smallest pieces left besides one of the longest."""
    out: list[int] = []
    for x in lengths:
        have = left.get(x, 0) - (x == longest)
        out += [x] * min(max(have, 0), n - len(out))
        if len(out) == n:
            break
    return out


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cuts each document's ids, ended by ``end_id``, into pieces of ``capacity``; a null text counts as empty."""
    shipped = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shipped.value)
        for batch in batches:
            for rows, ids, starts in encoded_parts(encoder, batch.column(1)):
                n = len(starts) - 1
                ids = np.insert(ids.astype("<u4"), starts[1:], end_id)
                starts = starts + np.arange(n + 1)
                pieces = -(-np.diff(starts) // capacity)
                row = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(starts[row + 1] - starts[row] - start, capacity)
                at, whole = (starts[row] + start).tolist(), memoryview(ids)
                sums = [zlib.crc32(whole[i:i + k]) for i, k in zip(at, length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(sums, pa.int64())], names)

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """A row for each piece of each document, with its sequence and its place in there.

    Repeated rows are packed each for itself; an empty table gives an empty result.
    Only ``doc_id`` and ``text`` of the documents are read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = document_pieces(docs, vocabulary, capacity, end_id).checkpoint()
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = spark.createDataFrame(Plan(counts, capacity).places, PLAN)
    cells = max(CELLS, -(-max(counts.values(), default=0) // CELL_ROWS))

    pieces = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(cells)))
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy("length", "cell").count().select(
        "length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("within", F.row_number().over(within)).join(offsets, ["length", "cell"]).withColumn(
        "rank", F.col("before") + F.col("within") - 1)
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), "length").where((nth >= 0) & (nth < F.col("pieces"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).alias("offset"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary_path())
