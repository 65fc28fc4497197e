"""Benchmark items in documents, also with other numbers, names or units."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.words import BASE, blocks, find_words, mix

#: ASCII bytes other than letters and digits part words.
PARTS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
ENDS = np.isin(np.arange(256), list(b".!?:\n"))
#: Units of measurement, which count as such after a number.
UNITS = (
    "mm cm m km inch inches ft feet yard yards mile miles g kg mg lb lbs pound pounds ounce ounces ton tons "
    "l ml litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years dollar dollars euro euros cent cents percent degree degrees watt watts kw volt volts"
)
UNIT_HASHES = find_words([UNITS.encode()]).hash
#: Size of the table of bits that spares most windows the join.
BITS = 1 << 22
WINDOWS = "id long, at int, key long, size int, same boolean, slots array<long>"


def windows(
    rows: DataFrame, width: int, wanted: np.ndarray | None = None, lengths: list[int] | None = None
) -> DataFrame:
    """Windows of ``width`` words of ``rows (id, text)``: as they are, and with typed placeholders.

    Every window has a key of its lower-cased words, with ``same`` true.  One that
    holds numbers, names or units has another key with placeholders for them,
    unless they outnumber the other words.  A name has a capital first letter only
    and does not open a sentence, so only the first key finds texts in other case.
    A window's own first word needs the capital only: what stands before it differs
    between texts.  ``slots`` has the hash of each name, 0 for the other words.

    Texts of fewer than ``width`` words are one window, without placeholders.  With
    ``lengths`` all texts have windows of these lengths too, and ``slots`` has the
    hash of every word.  With ``wanted``, a table of bits, windows whose bit is not
    set are left out.
    """
    sizes = [width, *(range(1, width) if lengths is None else lengths)]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["id"].to_pylist(), (t.as_py() for t in batch["text"]), strict=True)
            for ids, texts in blocks(pairs):
                words = find_words(texts, PARTS, points=True, accents=True)
                if not len(words.start):
                    continue
                lead, second = words.data[words.start], words.data[np.minimum(words.start + 1, len(words.data) - 1)]
                number = (lead >= 48) & (lead <= 57)
                capital = ((lead >= 65) & (lead <= 90)) | ((lead == 0xC3) & (second >= 0x80) & (second <= 0x9E))
                capital &= (second > 90) & (words.stop - words.start > 1)
                ends = np.cumsum(ENDS[words.data])
                opens = np.append(True, ends[words.start[1:]] != ends[words.stop[:-1] - 1])
                opens[words.first[:-1][words.first[:-1] < len(opens)]] = True
                unit = np.append(False, number[:-1]) & np.isin(words.hash, UNIT_HASHES)
                kind = np.select([number, unit, capital & ~opens], [1, 2, 3], 0).astype(np.uint64)
                template = np.where(kind > 0, mix(kind), words.hash)
                opening = np.where(capital, mix(np.full(1, 3, np.uint64)), template)
                slots = np.where(kind == 3, words.hash, np.uint64(0)) if lengths is None else words.hash
                for size in sizes:
                    count = len(words.start) - size + 1
                    if count < 1:
                        continue
                    typed, plain, literal = np.zeros(count, np.uint64), np.ones(count, np.uint64), np.zeros(count, int)
                    for k in range(size):
                        typed = (typed + (template if k else opening)[k : k + count]) * np.uint64(BASE)
                        plain = (plain + words.hash[k : k + count]) * np.uint64(BASE)
                        literal += kind[k : k + count] == 0
                    text = np.searchsorted(words.first, np.arange(count), side="right") - 1
                    inside = np.arange(count) + size <= words.first[text + 1]
                    if lengths is None and size < width:
                        inside &= words.first[text + 1] - words.first[text] == size
                    literal += capital[:count] & (kind[:count] > 0)
                    replaced = inside & ((literal < size) | capital[:count]) & (2 * literal >= size) & (size == width)
                    for key, found, same in ((mix(plain), inside, True), (mix(typed), replaced, False)):
                        if wanted is not None:
                            found = found & wanted[(key % np.uint64(BITS)).astype(np.int64)]
                        at = np.flatnonzero(found)
                        own = np.lib.stride_tricks.sliding_window_view(slots, size)[at[: 0 if same else None]]
                        ends = np.arange(len(at) + 1) * (0 if same else size)
                        columns = [
                            pa.array(ids, pa.int64()).take(pa.array(text[at])),
                            pa.array(at - words.first[text[at]], pa.int32()),
                            pa.array(key[at].view(np.int64)),
                            pa.array(np.full(len(at), size), pa.int32()),
                            pa.array(np.full(len(at), same)),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own.ravel().view(np.int64))),
                        ]
                        yield pa.record_batch(columns, ["id", "at", "key", "size", "same", "slots"])

    return rows.mapInArrow(find, WINDOWS)


def distinctive(asked: DataFrame) -> DataFrame:
    """``asked`` with ``own``: whether all items that hold a window are variants of one.

    An item is a variant of the smallest id with which it shares most of its
    windows.  Each window names its smallest holder only, so a phrase that all items
    share costs one row for each, not one for each two.
    """
    holders = asked.groupBy("key").agg(F.min("item_id").alias("holder"))
    shared = asked.join(holders, "key").groupBy("item_id", "holder").agg(F.count_distinct("item_at").alias("n"))
    totals = asked.groupBy("item_id").agg(F.count_distinct("item_at").alias("of"))
    most = shared.join(totals, "item_id").where(F.col("n") * 2 > F.col("of"))
    groups = most.groupBy("item_id").agg(F.min("holder").alias("variant_of"))
    grouped = asked.join(groups, "item_id", "left").withColumn("variant_of", F.coalesce("variant_of", "item_id"))
    spread = grouped.groupBy("key").agg((F.min("variant_of") == F.max("variant_of")).alias("own"))
    return asked.join(spread, "key")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_windows: int = 6) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Both sides' windows are joined on their words and on their templates.  A
    document contains an item if ``least_windows`` windows in the same order and distance match (with
    the defaults 13 words in a row), or all windows of a shorter item.  As many have to
    be the item's own: an instruction that opens many items says nothing of any.
    Where a name
    of the item has several replacements, only windows with the item's own words
    count.  Equal numbers may be different quantities, so each may have its own.

    Takes ``doc_id, text`` and ``item_id, text``; returns ``doc_id, item_id,
    n_windows, share`` (of the item's windows), ``verbatim`` and ``first_word``, the
    item's place in the document.  Of equal items the smallest id is reported.
    Items of fewer than ``width`` words match as a whole and with their own words
    only.  Texts without words, null ones too, match nothing.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min(F.col("item_id").cast("long")).alias("id"))
    asked = windows(items.select("id", "text"), width)
    marks = asked.select("size", F.col("key").bitwiseAND(BITS - 1).alias("bit")).distinct().toPandas()
    table = np.zeros(BITS, bool)
    table[marks["bit"].to_numpy(int)] = True  # at most BITS rows for each size
    lengths = sorted({int(n) for n in marks["size"]} - {width})
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    asked = distinctive(asked.drop("size", "same").toDF("item_id", "item_at", "key", "item_slots"))
    own = F.when(F.col("own"), F.col("item_at"))
    totals = asked.groupBy("item_id").agg(F.count_distinct("item_at").alias("total"), F.count_distinct(own).alias("total_own"))
    met = windows(texts, width, table, lengths).join(asked, "key")
    pairs = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots"))))
    runs = (
        met.groupBy("id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"))
        .agg(
            F.count_distinct("at").alias("n_windows"),
            F.count_distinct(F.when(F.col("same"), F.col("at"))).alias("n_same"),
            F.count_distinct(F.when(F.col("own"), F.col("at"))).alias("n_own"),
            F.count_distinct(F.when(F.col("own") & F.col("same"), F.col("at"))).alias("n_own_same"),
            pairs.alias("pairs"),
        )
        .withColumn("pairs", F.filter("pairs", lambda p: p["item_slots"] != 0))
        .withColumn("one_each", F.size(F.array_distinct(F.col("pairs.item_slots"))) == F.size("pairs"))
        .withColumn("n_windows", F.when(F.col("one_each"), F.col("n_windows")).otherwise(F.col("n_same")))
        .withColumn("n_own", F.when(F.col("one_each"), F.col("n_own")).otherwise(F.col("n_own_same")))
        .withColumn("verbatim", F.col("n_same") == F.col("n_windows"))
    )
    enough = (F.col("n_windows") >= F.least(F.lit(least_windows), "total")) & (F.col("total_own") > 0)
    enough &= F.col("n_own") >= F.least(F.lit(least_windows), "total_own")
    runs = runs.join(totals, "item_id").where(enough | (F.col("n_windows") == F.col("total")))
    best = runs.groupBy("id", "item_id", "total").agg(
        F.max(F.struct("n_windows", "verbatim", (-F.col("first_word")).alias("before"))).alias("best")
    )
    return best.select(
        F.col("id").alias("doc_id"),
        "item_id",
        "best.n_windows",
        (F.col("best.n_windows") / F.col("total")).alias("share"),
        "best.verbatim",
        (-F.col("best.before")).alias("first_word"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns are kept.

    Items of fewer than ``least_words`` words are common phrases, which cost no document.
    """
    items = benchmark.where(F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= least_words)
    found = find_benchmark_items(docs, items).select("doc_id").distinct()
    return docs.alias("all").join(found.alias("found"), F.col("all.doc_id") == F.col("found.doc_id"), "left_anti")
