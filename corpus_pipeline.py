"""From raw documents to packed training sequences.

Toxic texts go first, then exact copies, near copies and documents that contain
benchmark items; what is left is tokenised and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtflow.llm.decontamination import drop_contaminated
from courtflow.llm.exact_dedup import drop_equal_texts
from courtflow.llm.near_dedup import drop_near_duplicates
from courtflow.llm.packing import pack, tokenize
from courtflow.llm.queries import table
from courtflow.llm.toxicity import drop_toxic
from courtflow.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_equal_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids (16 bits each, little-endian) with their place in sequences of 4,096."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenize(docs, vocabulary, id_width=2))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage but the last is stored as Parquet in a new folder under the
    cluster's checkpoint folder, which the next one reads.
    """
    docs = table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
