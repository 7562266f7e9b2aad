"""Prepare a document corpus for training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and reread before the next stage.  All stages but the
last return the columns of the documents table; the last returns the packed
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.llm.byte_pairs import vocabulary_path
from reviewkit.llm.line_dedup import without_repeated_lines
from reviewkit.llm.mixing import mixed_documents
from reviewkit.llm.near_documents import without_near_copies
from reviewkit.llm.packing import pack_documents
from reviewkit.llm.quality import keep_usual_documents
from reviewkit.llm.rows import quoted
from reviewkit.llm.text_arrays import bound_batches
from reviewkit.sources.tables import read_table
from reviewkit.workspace import stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that break a quality rule."""
    bound_batches(spark)
    return keep_usual_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; documents with nothing left go."""
    bound_batches(spark)
    cleaned = without_repeated_lines(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(*map(quoted, docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    bound_batches(spark)
    return without_near_copies(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents until every source supplies its share of the words."""
    bound_batches(spark)
    return mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokenized documents in training sequences."""
    bound_batches(spark)
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
