"""Near copies among documents, by the probability Jaccard similarity of their word runs.

A document is its runs of five words, each weighted by how often it occurs. ProbMinHash
draws arrivals for every run, more for heavier ones, and each register keeps the run
that arrives first; two documents agree in a register with the probability of their
similarity. Registers are joined in bands, documents that share a band are candidates,
and a candidate pair counts only if its similarity, computed in full, is 0.8 or more.

Texts that are equal are one node. A band shared by many nodes isn't turned into all
of its pairs: its nodes are first held against one leader, the most central of them.
Where that leaves several groups in a band, further nodes lead it, until every two of
its nodes are in one group or have been compared. In a large family most of these pairs
are just short of the similarity, so its nodes get more registers, which tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.shingles import PART_BYTES, mixed, parts, weighted_shingles
from barflow.session import checkpointed, ensure_checkpoint_dir

SIMILARITY = 0.8
#: 32 bands of 6 registers find a pair of similarity 0.8 with probability 0.9999.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
#: Four bits of each register. At similarity 0.8 they differ in 36 registers, and in over 56 with probability 0.0001.
BITS, MOST_DIFFERENT = 4, 56
#: Nodes of bands with more than SMALL_BAND of them get one bit of each of 1024 more registers. At similarity 0.8 they
#: differ in 102 bits, and in over 138 with probability 0.0001.
FINE_REGISTERS, MOST_FINE_DIFFERENT, SMALL_BAND = 1024, 138, 32
#: Texts that get their further registers together; they bound the memory of a task.
FINE_TEXTS = 500
#: Pairs of texts, and nodes of bands, in a partition: small tables in many partitions take more time than their work.
PART_PAIRS, PART_MEMBERS = 1_000, 10_000
#: Pairs whose nodes are broadcast to the texts.
FEW_PAIRS = 50_000
#: Text of a family that is compared together with as much again.
BLOCK_BYTES = 1 << 20
#: Nodes that lead a band at once in the first round after the first leaders, and the factor by which they grow.
LEADERS, MORE_LEADERS = 8, 64
SKETCHES = "node long, bands array<long>, sketch array<long>"
FINE_SKETCHES = "node long, fine array<long>"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, shuffle files go as soon as their query ends, so that the disk doesn't fill up from round to round."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def first_arrivals(runs: np.ndarray, weights: np.ndarray, starts: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The registers of each text (ProbMinHash): the run that arrives first in each.

    A run's arrivals are a Poisson process with its weight as rate, and each arrival
    falls into one register. Arrivals are drawn only up to the time by which a text's
    registers are full, as later ones can't be first anywhere.
    """
    texts = len(starts) - 1
    owner = np.repeat(np.arange(texts), np.diff(starts))
    total = np.bincount(owner, weights, texts)
    until = registers * (np.log(registers) + 3) / np.maximum(total, 1)
    first = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, np.uint64)
    seeds, times, waiting = runs.copy(), np.zeros(len(runs)), np.arange(len(runs))

    def draw(at: np.ndarray) -> None:
        seeds[at] = mixed(seeds[at] + np.uint64(0x632BE59BD9B4E019))
        share = ((seeds[at] >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        times[at] -= np.log(share) / weights[at]

    draw(waiting)
    while len(waiting):
        live = waiting[times[waiting] <= until[owner[waiting]]]
        while len(live):
            place = owner[live] * registers + (mixed(seeds[live] ^ np.uint64(0x5851F42D4C957F2D))
                                               % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, place, times[live])
            wins = first[place] == times[live]
            kept[place[wins]] = runs[live[wins]]
            draw(live)
            live = live[times[live] <= until[owner[live]]]
        short = np.isinf(first.reshape(texts, registers)).any(axis=1)
        until[short] *= 2
        waiting = np.flatnonzero(short[owner])
    return kept.reshape(texts, registers)


def lists(rows: np.ndarray) -> pa.ListArray:
    """Each row of a matrix as a list."""
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(np.ascontiguousarray(rows).reshape(-1)))


def one_bit(registers: np.ndarray, k: int) -> np.ndarray:
    """Bit ``k`` of each register's hash, 64 registers in a number."""
    return np.packbits((mixed(registers) >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands and sketch of each text; texts without words are left out."""
    for batch in batches:
        for first, texts in parts(batch.column(1).to_pylist()):
            runs, weights, starts = weighted_shingles(texts)
            some = np.flatnonzero(np.diff(starts))
            if not len(some):
                continue
            registers = first_arrivals(runs, weights, np.r_[starts[some], len(runs)])
            rows = registers.reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
            for k in range(ROWS):
                bands = mixed(bands * np.uint64(31) + rows[:, :, k])
            bits = np.hstack([one_bit(registers, k) for k in range(BITS)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(some + first)), lists(bands.view(np.int64)), lists(bits)],
                ["node", "bands", "sketch"])


def finely_sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit of each of FINE_REGISTERS registers of each text; all texts have words."""
    for batch in batches:
        for i in range(0, len(batch), FINE_TEXTS):
            some = batch.slice(i, FINE_TEXTS)
            for first, texts in parts(some.column(1).to_pylist()):
                registers = first_arrivals(*weighted_shingles(texts), FINE_REGISTERS)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).slice(first, len(texts)), lists(one_bit(registers, 0))], ["node", "fine"])


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """The similarity of two weighted sets: runs ``a`` with weights ``x``, and ``b`` with ``y``, both sorted."""
    both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    only_x, only_y = x.sum() - x[i].sum(), y.sum() - y[j].sum()
    x, y = x[i].astype(float), y[j].astype(float)
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    ratio = x / y
    least = np.searchsorted(ratio, ratio, "left")  # from here on the first set's weight is the larger share
    above_x = np.r_[np.cumsum(x[::-1])[::-1], 0][least] + only_x
    below_y = np.r_[0, np.cumsum(y)][least] + only_y
    return float((1 / (above_x / x + below_y / y)).sum())


def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts are similar enough, from rows (key, node, text, partners) sorted by key.

    A node's partners have rows of the same key. Whole keys are taken up together, a few MB at a time.
    """
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        keys = rows.column(0).to_numpy()
        last = len(keys) and int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1])
        yield from compared(rows.slice(0, last))
        held = rows.slice(last)  # the last key may go on in the next batch
    if held is not None:
        yield from compared(held)


def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    keys = rows.column(0).to_numpy()
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    before = np.r_[0, np.cumsum(pc.binary_length(rows.column(2)).to_numpy(), dtype=np.int64)][begins]
    cuts = begins[np.flatnonzero(np.r_[True, np.diff(before // PART_BYTES) > 0])]
    for i, j in zip(cuts.tolist(), [*cuts[1:].tolist(), len(rows)]):
        key, node, text, partners = (x.to_pylist() for x in rows.slice(i, j - i).columns)
        runs, weights, at = weighted_shingles([x.encode() for x in text])
        place = {x: k for k, x in enumerate(zip(key, node))}
        similar = []
        for k, others in enumerate(partners):
            one = slice(at[k], at[k + 1])
            for other in others:
                two = slice(at[place[key[k], other]], at[place[key[k], other] + 1])
                if probability_jaccard(runs[one], weights[one], runs[two], weights[two]) > SIMILARITY - 1e-9:
                    similar.append((node[k], other))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in similar], pa.int64()) for k in (0, 1)], ["a", "b"])


def different_bits(a: str, b: str, k: int) -> Column:
    return F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))


def different_registers(a: str, b: str) -> Column:
    """How many registers differ in any of their bits."""
    longs = REGISTERS // 64
    return sum((F.bit_count(reduce(Column.bitwiseOR, (different_bits(a, b, k + longs * bit) for bit in range(BITS))))
                for k in range(longs)), F.lit(0))


def finely_different(a: str, b: str) -> Column:
    """Whether the further registers tell two nodes apart; where one of them has none, they don't."""
    bits = sum((F.bit_count(different_bits(a, b, k)) for k in range(FINE_REGISTERS // 64)), F.lit(0))
    return F.coalesce(bits > MOST_FINE_DIFFERENT, F.lit(False))


def crowded_nodes(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The further registers (node, fine) of the nodes that share a band with many others."""
    crowds = members.groupBy("band").count().where(F.col("count") > SMALL_BAND)
    crowded = checkpointed(members.join(crowds, "band", "left_semi").select("node").distinct())
    n = crowded.count()
    if n <= FEW_PAIRS:
        crowded = F.broadcast(crowded)
    return texts.join(crowded, "node").groupBy("node").agg(F.first("text").alias("text")).coalesce(
        1 + 2 * n // FINE_TEXTS).mapInArrow(finely_sketched, FINE_SKETCHES)


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The checkpointed pairs (a, b) of nodes whose texts are similar enough.

    Nodes with a common partner form a family, and a family's texts are dealt to blocks
    of bounded size. A text is sent once to each block that it has partners in, not once
    for each partner, so a large family of copies doesn't multiply its texts by its pairs.
    """
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("other")).union(pairs.select("b", "a"))
    families = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("family"))
    n = pairs.count()
    parts_of_pairs = 1 + n // PART_PAIRS
    if n <= FEW_PAIRS:
        families = F.broadcast(families)  # a few MB at most; else the texts are shuffled to them
    found = texts.join(families, "node").groupBy("node").agg(
        F.first("family").alias("family"), F.first("text").alias("text")).coalesce(parts_of_pairs).checkpoint()
    sizes = found.groupBy("family").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).alias("blocks"))
    blocks = found.select("node", "family").join(sizes, "family").select(
        "node", F.xxhash64("family", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias("block"))
    keyed = pairs.join(blocks.select(F.col("node").alias("a"), F.col("block").alias("block_a")), "a").join(
        blocks.select(F.col("node").alias("b"), F.col("block").alias("block_b")), "b").select(
        F.xxhash64(F.least("block_a", "block_b"), F.greatest("block_a", "block_b")).alias("key"), "a", "b")
    sent = keyed.select("key", F.col("a").alias("node"), F.col("b").alias("partner")).union(
        keyed.select("key", "b", F.lit(None).cast("long"))).groupBy("key", "node").agg(
        F.collect_set("partner").alias("partners"))
    rows = sent.join(found, "node").select("key", "node", "text", "partners")
    return rows.repartition("key").coalesce(parts_of_pairs).sortWithinPartitions("key").mapInArrow(
        verified, "a long, b long").checkpoint()


def different_groups(members: DataFrame) -> DataFrame:
    """Members of the bands that aren't settled, with the largest group of each band as ``main``.

    A band is settled once all its members outside of its largest group have led it.
    """
    groups = members.groupBy("band", "group").agg(F.count("*").alias("n"), F.count_if(~F.col("led")).alias("waiting"))
    largest = groups.groupBy("band").agg(
        F.max(F.struct("n", "group", "waiting")).alias("most"), F.sum("waiting").alias("waiting"))
    open_bands = largest.where("waiting > most.waiting").select("band", F.col("most.group").alias("main"))
    return members.join(open_bands, "band")


def similar_nodes(texts: DataFrame) -> DataFrame:
    """Groups the different texts (node, text) of a corpus: ``node`` and its ``component``, for nodes with links.

    The first leader of a band is its node with the most company over all of its own
    bands: in a family of copies that is the text the others stem from, or one close to
    it. Then nodes outside of a band's largest group lead it, more of them each round.
    """
    nodes = texts.mapInArrow(sketched, SKETCHES).groupBy("node").agg(
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")).checkpoint()
    banded = nodes.select(F.explode("bands").alias("band"), "node")
    shared = banded.groupBy("band").count().where("count > 1")
    members = banded.join(shared, "band").checkpoint()
    company = members.groupBy("node").agg(F.sum("count").alias("company"))
    leaders = members.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node")).alias("first")).select(
        "band", F.col("first.node").alias("leader"))
    sketches = lambda name: nodes.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    tested = members.join(leaders, "band").where("node <> leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct().join(
        sketches("a"), "a").join(sketches("b"), "b").where(
        different_registers("sketch_a", "sketch_b") <= MOST_DIFFERENT).select("a", "b").checkpoint()
    groups = connected_components(similar_pairs(tested, texts))

    led = F.col("leader").isNotNull()
    members = checkpointed(different_groups(members.select("band", "node").join(groups, "node", "left").join(
        leaders.withColumnRenamed("leader", "node").withColumn("leader", F.lit(True)), ["band", "node"], "left").select(
        "band", "node", F.coalesce("component", "node").alias("group"), led.alias("led"))))
    known = ["bands", "sketch", "fine"]
    n_parts = 1 + members.count() // PART_MEMBERS
    members = checkpointed(members.join(crowded_nodes(members, texts), "node", "left").join(nodes, "node").select(
        *members.columns, *known).coalesce(n_parts))
    joins, at_once = None, LEADERS
    while not members.isEmpty():
        leaders = checkpointed(members.where("group <> main and not led").groupBy(
            "band", F.pmod(F.xxhash64("node"), F.lit(at_once)).alias("part")).agg(
            F.max(F.struct("node", "group", *known)).alias("leader")).select(
            "band", F.col("leader.node").alias("leader"), F.col("leader.group").alias("leader_group"),
            *(F.col(f"leader.{x}").alias(f"leader_{x}") for x in known)).coalesce(n_parts))
        # Two nodes meet in the first of their common bands. If that one is settled, they have been compared.
        apart = members.join(leaders, "band").where(
            (F.col("group") != F.col("leader_group"))
            & (different_registers("sketch", "leader_sketch") <= MOST_DIFFERENT)
            & ~finely_different("fine", "leader_fine")
            & (F.get(F.array_intersect("bands", "leader_bands"), F.lit(0)) == F.col("band")))
        first = F.col("node") < F.col("leader")
        pairs = checkpointed(apart.select(
            F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"),
            F.when(first, F.col("group")).otherwise(F.col("leader_group")).alias("group_a"),
            F.when(first, F.col("leader_group")).otherwise(F.col("group")).alias("group_b")).distinct().join(
            tested, ["a", "b"], "left_anti").coalesce(n_parts))
        members = members.drop("main").join(
            leaders.select("band", F.col("leader").alias("node"), "leader"), ["band", "node"], "left").select(
            "band", "node", "group", *known, (F.col("led") | led).alias("led"))
        if not pairs.isEmpty():
            tested = tested.union(pairs.select("a", "b"))
            found = checkpointed(similar_pairs(pairs.select("a", "b"), texts).join(pairs, ["a", "b"]).select(
                F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct())
            if not found.isEmpty():
                joins = joins.union(found) if joins else found
                merged = connected_components(found).select(F.col("node").alias("group"), "component")
                members = members.join(merged, "group", "left").withColumn(
                    "group", F.coalesce("component", "group")).drop("component")
        members = checkpointed(different_groups(members).coalesce(n_parts))
        at_once *= MORE_LEADERS
    if not joins:
        return groups
    merged = connected_components(joins)
    late = merged.join(groups, "node", "left_anti")
    return groups.join(merged.select(F.col("node").alias("component"), F.col("component").alias("merged")),
                       "component", "left").select("node", F.coalesce("merged", "component").alias("component")).union(
        late.select("node", "component")).checkpoint()


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, the smallest doc_id of its group as ``group_id``, and the group's size.

    Documents are in one group if a chain of pairs of similarity 0.8 or more joins
    them. A text that is null or has no words is a group of its own, and so is a row
    without a doc_id. Repeated rows count each for itself and share their group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where("text is not null and doc_id is not null").select(F.xxhash64("text").alias("node"), "text").where(
        F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    with shuffles_removed(docs.sparkSession):
        components = similar_nodes(texts)
    worded = F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("doc_id").isNotNull()
    rows = docs.select("doc_id", F.when(worded, F.xxhash64("text")).alias("node")).join(
        components, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component"))
    groups = rows.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("n_documents"))
    return rows.join(groups, "component", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("n_documents", F.lit(1)).alias("n_documents"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, unchanged; rows without a doc_id all stay."""
    first = near_copy_groups(docs).where("doc_id = group_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi")
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
