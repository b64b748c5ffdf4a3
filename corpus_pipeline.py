"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept, as a DataFrame with
the columns of ``documents``, and its result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.common import materialize, read_table
from tidewire.llm.decontamination import find_contamination, is_contaminated
from tidewire.llm.packing import pack_documents
from tidewire.llm.quality import keep_good_documents
from tidewire.llm.simhash import near_duplicates
from tidewire.llm.tokens import default_tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed rules or the cutoffs learned from labels."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates(docs, shingle=3, distance=3)
    repeats = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(materialize(repeats, "repeats"), "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(materialize(found.where(is_contaminated()).select("doc_id"), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def window_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill windows of 1024 tokens with all remaining documents."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", window_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
