"""Contiguous shards of nearly equal size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.llm.staging import stage


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents, in order of ``doc_id``, to ``shards`` shards of nearly equal bytes.

    The rows are sorted over all partitions and stored.  Totals per partition
    give the bytes before each partition, running sums the bytes before each
    document, and the document goes to the shard in whose share of all bytes
    its middle lies.  So a shard is a contiguous run of documents, at most one
    document off its target at either end.

    Takes ``doc_id`` and ``text``; returns ``doc_id, size, text_crc32, shard,
    slot``.  ``size`` is the UTF-8 length of the text plus 1 for its separator;
    a null text has length 0.  ``slot`` counts from 0 without gaps in every
    shard.  Repeated ids stay separate rows, null ids come first, an empty table
    gives no rows, and a document larger than a share leaves shards empty.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(body) + F.lit(1).cast("long")).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    placed = stage(
        rows.repartitionByRange("doc_id", "row").withColumn("part", F.spark_partition_id())
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    # One row per partition and, below, one per shard: both sides are small by construction.
    running = Window.partitionBy("part").orderBy("doc_id", "row")
    end = F.col("bytes_before") + F.sum("size").over(running)
    ranked = placed.join(F.broadcast(starts), "part").select(
        "doc_id",
        "size",
        "text_crc32",
        F.expr(f"{int(shards)}L").alias("shards"),
        "all_bytes",
        end.alias("end"),
        (F.col("rows_before") + F.row_number().over(running) - 1).alias("place"),
    )
    sharded = ranked.withColumn(
        "shard", F.expr("cast(((2 * end - size) * shards) div (2 * all_bytes) as int)")
    )
    firsts = sharded.groupBy("shard").agg(F.min("place").alias("first_place"))
    return sharded.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )
