"""Repeated passages found by content-defined chunks and their digests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.llm.staging import stage
from courtflow.llm.words import BASE, blocks, mix

#: The rolling hash sees this many bytes, one for each of its bits.
WINDOW = 16
#: A random number for each byte value; 0 for the byte that stands between texts.
GEAR = (mix(np.arange(256, dtype=np.uint64) * np.uint64(BASE)) >> np.uint64(48)).astype(np.uint16)
GEAR[0] = 0
#: Boundaries closer than ``LEAST`` to the one before are passed over; ``MOST`` bytes without one are cut.
LEAST, MEAN, MOST = 16, 40, 1024
#: Bytes of a digest; among the chunks of 100 TB, two differing ones share it with a probability of 0.0001.
DIGEST = 12


def cut_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all texts: text number, start and stop.

    The gear hash moves left by one bit for each byte, so it depends on the last
    ``WINDOW`` bytes only, and boundaries return right after a change.
    """
    gap = bytes(WINDOW)
    raw = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    gear, span = GEAR[raw], 1
    while span < WINDOW:
        gear[span:] = gear[span:] + (gear[:-span] << np.uint16(span))
        span *= 2
    lengths = np.array([len(t) for t in texts])
    first = np.cumsum(lengths + WINDOW) - lengths
    hits = np.flatnonzero(gear < (1 << 16) // MEAN) + 1
    text = np.searchsorted(first, hits, side="right") - 1
    inside = (text >= 0) & (hits > first[text]) & (hits < (first + lengths)[text])
    hits, text = hits[inside], text[inside]
    far = np.append(True, (hits[1:] - hits[:-1] >= LEAST) | (text[1:] != text[:-1]))[: len(hits)]
    cuts = np.concatenate([hits[far], first[lengths > 0]])
    text = np.concatenate([text[far], np.flatnonzero(lengths)])
    order = np.argsort(cuts, kind="stable")
    cuts, text = cuts[order], text[order]
    fresh = np.append(True, cuts[1:] != cuts[:-1])[: len(cuts)]
    cuts, text = cuts[fresh], text[fresh]
    stops = np.minimum(np.append(cuts[1:], len(raw)), (first + lengths)[text])
    parts = -(-(stops - cuts) // MOST)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(cuts, parts) + nth * MOST
    stops, text = np.minimum(starts + MOST, np.repeat(stops, parts)), np.repeat(text, parts)
    return text, starts - first[text], stops - first[text]


def reach(text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and after each chunk can equal those around a copy of it.

    Equal bytes have equal boundaries, so after the chunk that is the next chunk at
    most.  Before it, boundaries are the same from two windows on; pieces of
    ``MOST`` bytes without a boundary count as one chunk.
    """
    after = np.append(np.where(text[1:] == text[:-1], (stop - start)[1:], 0), 0)[: len(text)]
    opens = np.append(True, (text[1:] != text[:-1]) | ((stop - start)[:-1] < MOST))[: len(text)]
    stretch = start[np.maximum.accumulate(np.where(opens, np.arange(len(text)), 0))]
    back = np.append(0, stretch[:-1])[: len(text)]
    return np.where(start > 0, np.minimum(start - back + 2 * WINDOW, start), 0), after


def chunks(docs: DataFrame) -> DataFrame:
    """``digest, doc_id, start, stop`` of every chunk of every text, in bytes, and its ``reach``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), (t.as_py() for t in batch["text"]), strict=True)
            for ids, texts in blocks(rows):
                text, start, stop = cut_points(texts)
                places = zip(text.tolist(), start.tolist(), stop.tolist(), strict=True)
                digests = [blake2b(texts[t][a:b], digest_size=DIGEST).digest() for t, a, b in places]
                own = pa.array(ids, pa.int64()).take(pa.array(text))
                columns = [pa.array(digests, pa.binary()), own, pa.array(start, pa.int32()), pa.array(stop, pa.int32())]
                columns += [pa.array(n, pa.int32()) for n in reach(text, start, stop)]
                yield pa.record_batch(columns, ["digest", "doc_id", "start", "stop", "before", "after"])

    schema = "digest binary, doc_id long, start int, stop int, before int, after int"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def equal_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The length of what ``own`` and ``other`` share at their start, or at their end where ``side`` is -1."""
    for batch in batches:
        more = []
        for side, own, other in zip(*(batch[c].to_pylist() for c in ("side", "own", "other")), strict=True):
            n = min(len(own), len(other))
            a, b = (np.frombuffer(x, np.uint8)[::side][:n] for x in (own, other))
            more.append(int(np.argmax(np.append(a != b, True))))
        yield pa.record_batch([batch["doc_id"], batch["start"], batch["side"], pa.array(more, pa.int32())], ["doc_id", "start", "side", "more"])


def extended(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """``passages`` with the bytes on both sides that equal those around their first copy."""
    side = lambda n, at, other: F.struct(F.lit(n).alias("side"), F.col(at).alias("at"), F.col(other).alias("other"))
    sides = passages.select("doc_id", "start", F.explode(F.array(side(-1, "start", "left"), side(1, "stop", "right"))).alias("s"))
    sides = sides.select("doc_id", "start", "s.side", "s.at", "s.other.*").where("size > 0")
    asked = sides.select("doc_id", "at", "side", "size").union(sides.select("other_id", "other_at", "side", "size"))
    asked = asked.groupBy("doc_id", "at", "side").agg(F.max("size").alias("size"))
    lists = asked.groupBy(F.col("doc_id").alias("piece_id")).agg(F.collect_list(F.struct("at", "side", "size")).alias("asked"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes"))
    low = lambda a: F.when(a["side"] > 0, a["at"]).otherwise(F.greatest(a["at"] - a["size"], F.lit(0)))
    size = lambda a: F.when(a["side"] > 0, a["size"]).otherwise(F.least(a["size"], a["at"]))
    piece = lambda a: F.struct(a["at"].alias("at"), a["side"].alias("side"), F.substring("bytes", low(a) + 1, size(a)).alias("piece"))
    pieces = texts.join(lists, F.col("doc_id") == F.col("piece_id")).select("piece_id", F.explode(F.transform("asked", piece)).alias("p"))
    pieces = stage(pieces.groupBy("piece_id", "p.at", "p.side").agg(F.min("p.piece").alias("piece")))
    both = sides.join(pieces.toDF("doc_id", "at", "side", "own"), ["doc_id", "at", "side"])
    both = both.join(pieces.toDF("other_id", "other_at", "side", "other"), ["other_id", "other_at", "side"])
    more = both.select("doc_id", "start", "side", "own", "other").mapInArrow(equal_bytes, "doc_id long, start int, side int, more int")
    more = more.groupBy("doc_id", "start").agg(
        F.sum(F.when(F.col("side") < 0, F.col("more")).otherwise(0)).cast("int").alias("more_left"),
        F.sum(F.when(F.col("side") > 0, F.col("more")).otherwise(0)).cast("int").alias("more_right"),
    )
    return (
        passages.join(more, ["doc_id", "start"], "left")
        .withColumn("start", F.col("start") - F.coalesce("more_left", F.lit(0)))
        .withColumn("stop", F.col("stop") + F.coalesce("more_right", F.lit(0)))
        .select("doc_id", "start", "stop", "first_doc_id", "n_chunks")
    )


def repeated_passages(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Passages that occur earlier: in a smaller ``doc_id``, or further left in the same text.

    Chunks end where their own content says so, hence an insertion changes the
    chunks that it touches and no other.  Of chunks with one digest the earliest
    stays.  Adjacent repeated chunks form a passage, which goes on to both sides as
    far as its bytes equal those around the first copy; those under ``least_bytes``
    bytes are common phrases and stay too.  Passages that then touch are one.

    Takes ``doc_id`` and ``text`` and returns one row per passage: ``doc_id, start,
    stop`` in UTF-8 bytes, ``first_doc_id`` with the earliest copy of the first
    chunk, and ``n_chunks``.  Null and empty texts have none.  Rows that repeat an
    id and a text are one document.  Texts without an id are left out, since
    nothing could name their passages.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    cut = chunks(docs)
    copies = (
        cut.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("places"))
        .where("places > 1")
        .select("digest", "first")
    )
    again = cut.join(copies, "digest").where(F.struct("doc_id", "start") != F.col("first")).drop("digest").distinct()
    in_text = Window.partitionBy("doc_id").orderBy("start")
    new = F.coalesce(F.col("start") != F.lag("stop").over(in_text), F.lit(True)).cast("int")
    near = lambda at, size: F.struct(F.col("first.doc_id").alias("other_id"), at.alias("other_at"), F.col(size).alias("size"))
    passages = (
        again.withColumn("new", new)
        .withColumn("passage", F.sum("new").over(in_text))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min_by("first.doc_id", "start").alias("first_doc_id"),
            F.count(F.lit(1)).alias("n_chunks"),
            F.min_by(near(F.col("first.start"), "before"), "start").alias("left"),
            F.max_by(near(F.col("first.start") + F.col("stop") - F.col("start"), "after"), "start").alias("right"),
        )
        .drop("passage")
    )
    whole = extended(stage(passages), docs).where(F.col("stop") - F.col("start") >= least_bytes)
    earlier = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        whole.withColumn("new", F.coalesce(F.col("start") > earlier, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min_by("first_doc_id", "start").alias("first_doc_id"),
            F.sum("n_chunks").alias("n_chunks"),
        )
        .drop("passage")
    )
