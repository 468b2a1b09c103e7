"""Turns raw documents into packed training sequences, one stage after the other.

Each stage reads what the one before has kept. All but the last return documents with
the columns they came with; the last one places every document in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.bpe import vocabulary_path
from barflow.llm.line_templates import drop_recurring_lines
from barflow.llm.near_copies import drop_near_copies
from barflow.llm.packing import pack_documents
from barflow.llm.quality import keep_good_documents
from barflow.llm.surrogates import replace_private_data
from barflow.session import remove_scratch, scratch_path


def sized(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` telling the length of the text as it is now."""
    return docs.select(*(F.length("text").cast("long").alias(x) if x == "n_chars" else x for x in columns))


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that read like trusted ones and aren't short or repetitive."""
    return keep_good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def recurring_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without the lines that recur across documents."""
    return sized(drop_recurring_lines(docs), docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts with surrogates for personal data and secrets."""
    return sized(replace_private_data(docs).select("row.*", "text"), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("recurring_lines", recurring_lines),
    ("near_copies", near_copies),
    ("private_data", private_data),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table of documents; each is written and read again, so a lost executor costs one stage."""
    docs, before = spark.read.parquet(f"{tables}/documents.parquet"), None
    for name, stage in STAGES:
        place = scratch_path(spark, name)
        stage(spark, docs, tables).write.parquet(place)
        docs = spark.read.parquet(place)
        if before:
            remove_scratch(spark, before)
        before = place
    return docs
