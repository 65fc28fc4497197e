"""Exact deduplication of texts by comparing recipes of chunk identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.staging import stage

#: A chunk ends at the first sentence or line end that is at least 256 characters in, else after 2,048.
CHUNK_PATTERN = r"(?s).{255,2046}?[.!?\n]\s?|.{1,2048}"


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """One row per input row with the group of equal texts that it belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Each text is cut
    into chunks where its content says so, and becomes the ordered list of its
    chunks' 64-bit identifiers.  Only these short lists are grouped and joined;
    the text itself moves once, as distinct chunks, to verify that no
    identifier stands for two different chunks.  Documents that hold such an
    ambiguous chunk are compared by the digest of their whole text as well.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: the largest
    ``doc_id`` of a group stays.  A null text equals the empty text.  Rows that
    repeat both id and text count in ``group_size`` and are kept or dropped
    together.  A null ``doc_id`` is kept only if its group has no other id.
    An empty table gives no rows.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    chunks = F.regexp_extract_all(body, F.lit(CHUNK_PATTERN), F.lit(0))
    recipes = stage(
        docs.select(
            "doc_id",
            F.transform(chunks, lambda c: F.xxhash64(c)).alias("recipe"),
            F.sha2(body, 256).alias("text_sha256"),
        )
    )
    ambiguous = (
        docs.select(F.explode(chunks).alias("chunk"))
        .select(F.xxhash64("chunk").alias("chunk_id"), "chunk")
        .distinct()
        .groupBy("chunk_id")
        .count()
        .where("count > 1")
    )
    unsure = (
        recipes.select("doc_id", F.explode("recipe").alias("chunk_id"))
        .join(ambiguous, "chunk_id", "left_semi")
        .select("doc_id", F.lit(True).alias("unsure"))
        .distinct()
    )
    keyed = recipes.join(unsure, "doc_id", "left").select(
        "doc_id",
        "recipe",
        F.when(F.col("unsure"), F.col("text_sha256")).otherwise("").alias("digest"),
        "text_sha256",
    )
    groups = keyed.groupBy("recipe", "digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return keyed.join(groups, ["recipe", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest ``doc_id``.

    All columns are kept.  Of rows that repeat both id and text one stays.
    """
    dropped = group_equal_texts(docs).where(~F.col("kept"))
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"), "text_sha256").distinct()
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (digest == dropped["text_sha256"])
    return docs.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text"])
