"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path
from struct import pack as pack_numbers

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtflow.llm.staging import stage
from courtflow.llm.token_counts import WRITTEN

PIECES = "doc_id long, piece int, start long, length long, ids binary"


#: Punctuation that the tokenizer parts from the word before it.
TAIL = re.compile(rb"(?<=[a-z])([.,])(?=\s)")
#: Words of lower-case Latin letters only, which the tokenizer leaves in one piece as they are.
PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: Bytes of a word that is remembered, and of token ids that leave a worker together.
LONG, SENT = 64, 1 << 22


class WordIds(dict):
    """Token ids of words as little-endian bytes of ``width`` for each; forgets all after ``most`` words."""

    def __init__(self, tokenizer: str, most: int, width: int = 4):
        super().__init__()
        self.tokenizer, self.most, self.kind = Tokenizer.from_str(tokenizer), most, {2: "H", 4: "I"}[width]
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        if PLAIN.fullmatch(word):
            written = word.decode() if word.isascii() else word.decode("latin-1").translate(WRITTEN)
            ids = [token.id for token in self.merge(written)]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        ids = pack_numbers(f"<{len(ids)}{self.kind}", *ids)
        if len(word) <= LONG:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        # Only ASCII letters are lowered here; the tokenizer lowers all.
        words = TAIL.sub(rb" \1", text.encode().lower()).replace(b"\n", b" ").split(b" ")
        return b"".join(map(self.__getitem__, words))


@cache
def word_ids(tokenizer: str, most: int, width: int) -> WordIds:
    """The words that a Python worker remembers from task to task."""
    return WordIds(tokenizer, most, width)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
    arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
    return pa.record_batch(arrays, ["doc_id", "piece", "start", "length", "ids"])


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    cached_words: int = 600_000,
    id_width: int = 4,
) -> DataFrame:
    """Each document's token ids followed by ``end_id``, cut into pieces of at most ``capacity``.

    The tokenizer must drop white space, so that a text's ids are those of its
    words one after another; words met before are looked up.  Strings of
    special tokens in a text are ordinary text.  Returns ``doc_id, piece, start,
    length, ids`` (little-endian unsigned integers of ``id_width`` bytes).  A null or
    empty text gives one piece with the end id alone.
    """
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary, cached_words, id_width)
        end, size = end_id.to_bytes(id_width, "little"), id_width * capacity
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.text(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), size)):
                    cut = ids[at : at + size]
                    rows.append((doc_id.as_py(), piece, at // id_width, len(cut) // id_width, cut))
                held += len(ids)
                if held >= SENT:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs of slots ``(length, first, last, per_sequence, sequence,
    offset)``: the pieces of this length ranked ``first`` to ``last`` go to
    consecutive sequences from ``sequence`` on, ``per_sequence`` side by side in
    each from ``offset`` on.  Sequences with the same room are handled together,
    so the work and the plan depend on ``capacity``, not on the number of pieces.
    """
    slots, sequences = [], 0
    room: list[int] = []  # in ascending order; open sequences by the room that they have left
    open_runs: dict[int, list[tuple[int, int]]] = {}

    def leave(left: int, first: int, n: int) -> None:
        if n and left:
            if left not in open_runs:
                insort(room, left)
                open_runs[left] = []
            open_runs[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            at = bisect_left(room, length)
            if at < len(room):
                left = room[at]
                sequence, n = open_runs[left].pop()
                if not open_runs[left]:
                    del open_runs[left], room[at]
            else:
                left, sequence, n = capacity, sequences, -(-rest // (capacity // length))
                sequences += n
            each = left // length
            filled = min(n, rest // each)
            for used, per in ((filled, each), (int(filled < n and rest % each > 0), rest % each)):
                if used:
                    slots.append((length, rank, rank + used * per - 1, per, sequence, capacity - left))
                    leave(left - per * length, sequence, used)
                    rank, rest = rank + used * per, rest - used * per
                    sequence, n = sequence + used, n - used
            leave(left, sequence, n)
    return slots


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece a place in as few sequences of ``capacity`` tokens as best fit finds.

    Takes ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and returns all
    columns with ``sequence_id`` and ``offset``.  Only the histogram of lengths,
    at most ``capacity`` rows, is planned; pieces then take the planned slots by
    their rank among those of equal length.  Ranks are counted per stored
    partition and shifted by the counts of the partitions before, so a length
    that most pieces share is ranked in many tasks.  Equal rows get a slot each;
    an empty table gives no rows.
    """
    spark = pieces.sparkSession
    rows = stage(pieces.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part")))
    rows = rows.withColumn("length", F.col("row.length"))
    counts = rows.groupBy("length", "part").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_best_fit(histogram, capacity),
        "slot_length long, first long, last long, per_sequence long, sequence long, place long",
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shift"))
    own = Window.partitionBy("length", "part").orderBy("row.doc_id", "row.piece")
    ranked = rows.withColumn("own_rank", F.row_number().over(own) - 1).join(shifts, ["length", "part"])
    ranked = ranked.select("row", "length", (F.col("shift") + F.col("own_rank")).alias("rank"))
    fits = (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first"), F.col("last"))
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(plan), fits).select(
        "row.*",
        (F.col("sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )
