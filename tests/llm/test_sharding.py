"""Shards against running sums over the sorted table."""

import zlib
from collections import defaultdict

from courtflow.llm.queries import table
from courtflow.llm.sharding import shard_by_bytes


def check(rows, placed, shards):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in placed) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    total, before, by_shard = sum(r.size for r in placed), 0, defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.shard, r.slot)):
        assert r.shard == (2 * before + r.size) * shards // (2 * total)
        before += r.size
        by_shard[r.shard].append(r)
    for own in by_shard.values():
        assert [r.slot for r in own] == list(range(len(own)))
    ids = [r.doc_id for r in sorted(placed, key=lambda r: (r.shard, r.slot))]
    assert ids == sorted(ids)


def test_shards_are_contiguous_and_even(spark, sf001):
    rows = [(r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()]
    placed = shard_by_bytes(table(spark, sf001, "documents"), 8).collect()
    check(rows, placed, 8)
    sizes = defaultdict(int)
    for r in placed:
        sizes[r.shard] += r.size
    largest = max(r.size for r in placed)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "é" * 300), (3, "é"), (4, "x" * 100_000), (9, "b")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, shard int")
    check(rows, shard_by_bytes(docs, 3).collect(), 3)
    assert shard_by_bytes(docs.limit(0)).count() == 0
