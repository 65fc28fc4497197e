"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.staging import stage, stored
from courtflow.llm.words import BASE, blocks, find_words, mix, powers, shingles

#: Cells in which shingles are counted to tell rare from common ones, and classes whose parity is compared.
CELLS, PARITY = 1 << 20, 1024


@cache
def probes(bins: int, attempt: int) -> np.ndarray:
    """For each bin, the bin that it borrows from at this attempt if it is empty itself."""
    return (mix(np.arange(bins, dtype=np.uint64) * np.uint64(BASE) + np.uint64(attempt)) % np.uint64(bins)).astype(int)


def signature(ordered: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash of a set of hashes in ascending order.

    The range of hashes is cut into equal bins and each keeps its smallest hash.
    An empty bin borrows from bins drawn by its own sequence of probes until one
    is not empty (optimal densification), so equal bins of two sets stay as
    likely as their similarity says.
    """
    edges = np.arange(bins, dtype=np.uint64) * np.uint64((1 << 64) // bins)
    at = np.searchsorted(ordered, edges)
    stop = np.append(at[1:], len(ordered))
    full = at < stop
    values = ordered[np.minimum(at, len(ordered) - 1)]
    empty, attempt, out = np.flatnonzero(~full), 0, values.copy()
    while len(empty):
        attempt += 1
        source = probes(bins, attempt)[empty]
        found = full[source]
        out[empty[found]] = values[source[found]]
        empty = empty[~found]
    return out


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        rows = zip(batch["doc_id"].to_pylist(), (t.as_py() for t in batch["text"]), strict=True)
        for keys, texts in blocks(rows):
            words = find_words(texts)
            own = (words.hash[a:b] for a, b in zip(words.first, words.first[1:], strict=False))
            yield keys, [np.unique(shingles(h, width)) for h in own]


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([*values, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and the hashes of the distinct ``width``-word shingles of its lower-cased text."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _sets(batches, width):
            yield pa.record_batch([pa.array(keys, pa.int64()), _lists(sets)], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, shingles array<long>")


def sketches(docs: DataFrame, width: int, rows: int, bands: int) -> DataFrame:
    """``doc_id, n_shingles, set_key`` (digest of the whole set) and the bucket of every band."""
    salts = np.arange(bands, dtype=np.uint64)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _sets(batches, width):
            found = [
                mix((signature(s, rows * bands).reshape(bands, rows) * powers(BASE, rows)).sum(1) + salts)
                if len(s)
                else s
                for s in sets
            ]
            digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            columns = [pa.array(keys, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())]
            yield pa.record_batch([*columns, _lists(found)], ["doc_id", "n_shingles", "set_key", "buckets"])

    schema = "doc_id long, n_shingles long, set_key binary, buckets array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose sets in ``full`` are at least ``percent`` similar."""
    both = pairs.join(full.toDF("a", "a_set"), "a").join(full.toDF("b", "b_set"), "b")
    common = both.select("a", "b", F.size(F.array_intersect("a_set", "b_set")).alias("n"), (F.size("a_set") + F.size("b_set")).alias("total"))
    return common.where(F.col("n") * 100 >= (F.col("total") - F.col("n")) * percent).select("a", "b")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, rep, n, component, left, parity`` of the rarest shingles of ``sets (rep, component, shingles)``.

    Two sets of at least ``percent`` similarity share one of them, as each set
    gives so many that the others are too few.  ``left`` counts the shingles from
    this one on, in the order from rare to common.  ``parity`` has a bit for each
    of ``PARITY`` classes of shingles, set if the set holds an odd number of them.
    """
    cell = F.col("shingle").bitwiseAND(CELLS - 1)
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(cell.alias("cell")).count().toArrow()
    often = np.zeros(CELLS, np.int64)
    often[counted["cell"].to_numpy()] = counted["count"].to_numpy()  # at most CELLS rows

    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rep, component, own in zip(batch["rep"].to_pylist(), batch["component"].to_pylist(), batch["shingles"], strict=True):
                values = own.values.to_numpy().view(np.uint64)
                times = often[(values & np.uint64(CELLS - 1)).astype(int)]
                n = len(values)
                at = np.lexsort((values, times))[: n + 1 - -(-n * percent // 100)]
                left = n - np.flatnonzero(times[at] > 1)
                at = at[times[at] > 1]
                odd = np.bincount((values >> np.uint64(40)).astype(int) % PARITY, minlength=PARITY) % 2 == 1
                parity = pa.array([np.packbits(odd).view(np.int64)] * len(at), pa.list_(pa.int64()))
                same = [pa.array(np.full(len(at), v), pa.int64()) for v in (rep, n, component)]
                columns = [pa.array(values[at].view(np.int64)), *same, pa.array(left, pa.int64()), parity]
                yield pa.record_batch(columns, ["shingle", "rep", "n", "component", "left", "parity"])

    schema = "shingle long, rep long, n long, component long, left long, parity array<long>"
    return sets.select("rep", "component", "shingles").mapInArrow(rarest, schema)


def similar_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of ``sets`` in different components, with all that are at least ``percent`` similar.

    Pairs are left out only where counts prove them less similar: by the shingles
    left after the first common one, and by the classes in which the sets differ.
    """
    rare = stage(rare_shingles(sets, percent))
    a, b = rare.alias("a"), rare.alias("b")
    need = (F.col("a.n") + F.col("b.n")) * percent
    differ = F.aggregate(
        F.zip_with("a.parity", "b.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    near = (
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.rep") < F.col("b.rep"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.least("a.left", "b.left") * (100 + percent) >= need)
        & ((F.col("a.n") + F.col("b.n") - differ) * (100 + percent) >= 2 * need)
    )
    return a.join(b, near).select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")).distinct()


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all nodes of ``links (a, b)``.

    Every round a node takes the smallest label among its neighbours and then
    that label's own label, until none changes.
    """
    edges = stored(links.union(links.select("b", "a")).toDF("node", "next").distinct())
    labels = stored(edges.groupBy("node").agg(F.min("next").alias("n")).select("node", F.least("node", "n").alias("component")))
    while True:
        near = edges.join(labels.toDF("next", "label"), "next").groupBy("node").agg(F.min("label").alias("label"))
        pulled = labels.join(near, "node").withColumn("pulled", F.least("component", "label"))
        jumped = pulled.join(labels.toDF("pulled", "further"), "pulled", "left")
        moved = stored(jumped.select("node", "component", F.least("pulled", "further").alias("target")))
        labels = moved.select("node", F.col("target").alias("component"))
        if moved.where("target < component").isEmpty():
            return labels


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, rows: int = 7, bands: int = 36
) -> DataFrame:
    """Groups of documents linked by at least ``percent`` similarity of their ``width``-word shingles.

    Documents with equal sets are one from the start.  The others fall into one
    bucket per band, and each round links the members of every bucket to one
    centre only, so the number of candidates follows the number of documents and
    not the square of a group's size.  Candidates are confirmed on their full
    sets.  Later rounds draw other centres for buckets that still hold several
    groups, while at least a tenth of the candidates is confirmed.  Then the sets in
    such buckets are joined on their rarest shingles, which finds every link that is left
    between two groups.  With 7 rows and 36 bands a pair of exactly 80 % shares a
    bucket with a probability of 0.9997.

    Takes ``doc_id`` and ``text``; returns ``doc_id, n_shingles, component_id``
    (the smallest ``doc_id`` of the group) and ``kept``, true for that document.
    Texts of fewer words are one shingle; texts without words, null ones too, are
    groups of their own.  Rows that repeat an id are kept or dropped together.  Rows
    without an id have a null ``kept``, and dropping near duplicates leaves them.
    """
    docs = docs.select("doc_id", "text")
    sketched = stage(sketches(docs, width, rows, bands))
    sets = sketched.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets")
    )
    placed = sets.select("rep", "n", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a < b")
    members = stage(placed.join(shared, "bucket", "left_semi"))
    wanted = members.select(F.col("rep").alias("wanted")).distinct()
    full = stage(shingle_sets(docs.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi"), width))

    def grouped(labels: DataFrame | None) -> DataFrame:
        if labels is None:
            return members.withColumn("component", F.col("rep"))
        now = members.join(labels.withColumnRenamed("node", "rep"), "rep", "left")
        return now.withColumn("component", F.coalesce("component", "rep"))

    found, labels = [], None
    while True:
        now = grouped(labels)
        turn = F.xxhash64("rep", "bucket", F.lit(len(found))) if found else F.col("rep")
        centres = now.groupBy("bucket").agg(F.min(F.struct(turn.alias("turn"), "rep", "n", "component")).alias("centre"))
        candidates = (
            now.join(centres, "bucket")
            .where("component != centre.component")
            .where(F.least("n", "centre.n") * 100 >= F.greatest("n", "centre.n") * percent)
            .select(F.least("rep", "centre.rep").alias("a"), F.greatest("rep", "centre.rep").alias("b"))
            .distinct()
        )
        candidates = stored(candidates)
        links = stored(confirmed(candidates, full, percent))
        n_links = links.count()
        if n_links:
            found.append(links)
            labels = connect(reduce(DataFrame.union, found))
        if n_links * 10 <= candidates.count():
            break

    now = grouped(labels)
    mixed = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_sets = now.join(mixed, "bucket", "left_semi").select("rep", "component").distinct()
    open_sets = stored(open_sets.join(full.withColumnRenamed("doc_id", "rep"), "rep"))
    links = stored(confirmed(similar_pairs(open_sets, percent), full, percent))
    if not links.isEmpty():
        labels = connect(reduce(DataFrame.union, [*found, links]))

    groups = sets.select("set_key", "rep")
    if labels is not None:
        groups = groups.join(labels.withColumnRenamed("node", "rep"), "rep", "left")
        groups = groups.select("set_key", F.coalesce("component", "rep").alias("rep"))
    component = F.coalesce("rep", "doc_id")
    return sketched.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest ``doc_id``."""
    dropped = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.alias("all").join(dropped.alias("dropped"), F.col("all.doc_id") == F.col("dropped.doc_id"), "left_anti")
