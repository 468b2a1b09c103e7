"""Exact histogram of encoded document lengths, with what each context limit keeps.

Documents are reduced to one row for each length before anything is sorted. Sums
over all longer documents then answer, for any limit, how many documents are cut
and how many tokens stay, without reading a document again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.bpe import encode_documents, vocabulary_path
from barflow.session import ensure_checkpoint_dir

#: Lengths that are summed together; the sums over such blocks are few even for very long documents.
BLOCK = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """A row for each length that occurs, with sums over it and all longer ones.

    ``documents_at_least`` and ``tokens_at_least`` hold for documents of this length
    or more; ``documents_share`` is the share of documents no longer than it, so
    a quantile q is the first length whose share reaches q; ``tokens_kept`` counts
    the tokens left when every document is cut to this length. Null lengths count as 0.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    by_length = lengths.groupBy(F.coalesce(F.col(length), F.lit(0)).cast("long").alias("length")).agg(
        F.count("*").alias("documents")).withColumn("tokens", F.col("length") * F.col("documents")).withColumn(
        "block", F.floor(F.col("length") / BLOCK)).checkpoint()  # read twice below; the lengths are found once
    sums = [("documents", "documents_at_least"), ("tokens", "tokens_at_least")]
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = by_length.groupBy("block").agg(*(F.sum(x).alias(x) for x, _ in sums)).select(
        "block", *(F.coalesce(F.sum(x).over(later), F.lit(0)).alias(f"{x}_after") for x, _ in sums),
        *(F.sum(x).over(everything).alias(f"{x}_all") for x, _ in sums))
    inside = Window.partitionBy("block").orderBy(F.desc("length"))
    return by_length.join(blocks, "block").select(
        "length", "documents", "tokens",
        *((F.sum(x).over(inside) + F.col(f"{x}_after")).alias(name) for x, name in sums),
        "documents_all", "tokens_all").select(
        "length", "documents", "tokens", "documents_at_least", "tokens_at_least",
        ((F.col("documents_all") - F.col("documents_at_least") + F.col("documents")) / F.col("documents_all"))
        .alias("documents_share"),
        (F.col("tokens_all") - F.col("tokens_at_least") + F.col("length") * F.col("documents_at_least"))
        .alias("tokens_kept"))


def tokens_for_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """What each given limit keeps: tokens left after cutting, and documents cut."""
    length, documents = F.col("length"), F.col("documents")
    rows = histogram.agg(*(
        F.struct(F.lit(x).cast("long").alias("context_limit"),
                 F.coalesce(F.sum(F.least(length, F.lit(x)) * documents), F.lit(0)).alias("tokens_kept"),
                 F.coalesce(F.sum(F.when(length > x, documents)), F.lit(0)).alias("documents_cut")).alias(f"limit_{k}")
        for k, x in enumerate(limits)))
    return rows.select(F.inline(F.array(*(F.col(x) for x in rows.columns))))


def token_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """The histogram of token counts of all documents."""
    encoded = encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary_path())
    return length_histogram(encoded.select(F.size("token_ids").alias("n_tokens")))
