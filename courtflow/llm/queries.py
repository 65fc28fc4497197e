"""Runnable jobs over the corpus tables of one folder: functions of ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.chat import rotate_perspectives
from courtflow.llm.chunk_dedup import repeated_passages
from courtflow.llm.decontamination import find_benchmark_items
from courtflow.llm.exact_dedup import group_equal_texts
from courtflow.llm.language_id import fit_languages, language
from courtflow.llm.manifest import build_manifest
from courtflow.llm.near_dedup import group_near_duplicates
from courtflow.llm.packing import pack, tokenize
from courtflow.llm.sharding import shard_by_bytes
from courtflow.llm.staging import stage
from courtflow.llm.suffix_dedup import remove_repeated_strings
from courtflow.llm.token_counts import count_tokens
from courtflow.llm.toxicity import fit_toxicity, toxicity
from courtflow.llm.vector_codes import compress


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return group_equal_texts(table(spark, folder, "documents"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of the documents with nearly equal bytes."""
    placed = shard_by_bytes(table(spark, folder, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every tokenised document in sequences of 4,096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize(table(spark, folder, "documents"), vocabulary)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once with each participant as the assistant."""
    return rotate_perspectives(table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, on shingles of four words."""
    return group_near_duplicates(table(spark, folder, "documents"), width=4)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned on four fifths of the labels; the rest is held out."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity(docs, model).alias("found"))
    score = F.col("found.score")
    return scored.select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "found.evidence"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned on three quarters of them; the rest is held out."""
    docs = table(spark, folder, "documents")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = fit_languages(docs.where(fold(4) != 2), pieces)
    scored = docs.select("doc_id", (fold(4) == 2).alias("held_out"), language(docs, model).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100-byte strings from earlier places, and a digest of the rest."""
    lengths = F.transform("spans", lambda s: s["stop"] - s["start"])
    return remove_repeated_strings(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def passages_to_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that repeat earlier ones, with the document of the first copy."""
    return repeated_passages(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of four bytes, with its error and the error of all vectors of its label."""
    codes, codebooks = compress(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    rows = stage(codes.select("row.vec_id", "row.label", F.array_join(digits, "").alias("code"), "error"))
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    written = ",".join(map(str, codebooks.ravel().tolist()))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its proof in the manifest, checked after a fifth of the texts lost their capitals."""
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.when(fold(5) == 0, F.translate("text", capitals, small)).otherwise(F.col("text"))
    return build_manifest(table(spark, folder, "documents"), text=text)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and in tokens, and whether it exceeds 512 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = table(spark, folder, "documents").select(
        "doc_id", size.alias("n_bytes"), count_tokens(F.col("text"), vocabulary).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
