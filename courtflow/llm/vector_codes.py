"""Vectors as short codes: one entry of a learned codebook for each of their parts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.staging import stored

#: Whole components count as this at most, so that squares of their differences fit a long.
LARGEST = 1 << 26
#: Squared distances up to here are exact in floating point.
EXACT = 1 << 53


def lists(values: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(values.ravel()))


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def squares(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all values to all entries, exact for whole numbers."""
    reach = int(abs(values).max(initial=0)) + int(abs(entries).max(initial=0))
    kind = np.float64 if reach * reach * values.shape[1] < EXACT else np.int64
    values, entries = values.astype(kind), entries.astype(kind)
    return (values * values).sum(1)[:, None] - 2 * (values @ entries.T) + (entries * entries).sum(1)


def displacement(then: np.ndarray, now: np.ndarray) -> np.ndarray:
    """For each entry, how far the others have moved at most: straight from then to now.

    Summing up the moves of the rounds between would never give less.
    """
    moved = np.sqrt(((now - then).astype(np.float64) ** 2).sum(1))
    others = np.full(len(moved), moved.max())
    others[moved.argmax()] = np.delete(moved, moved.argmax()).max(initial=0)
    return others


def assign(values: np.ndarray, entry: np.ndarray, bound: np.ndarray, stamp: np.ndarray, history: list[np.ndarray]) -> None:
    """Bring ``entry`` up to the newest codebook of one part; the nearest wins, then the lower index.

    ``bound`` is the distance to the second nearest entry in round ``stamp``.  No
    other entry can have come nearer than that less its displacement since, so
    where the own entry is nearer still, it stays.  The others are compared with
    all entries, and get a new bound.
    """
    now = history[-1]
    own = np.sqrt(((values - now[entry]).astype(np.float64) ** 2).sum(1))
    moved = np.array([displacement(then, now) for then in history])[stamp, entry]
    open_rows = np.flatnonzero(~(own * (1 + 1e-9) + 1e-6 < bound - moved))
    found = squares(values[open_rows], now)
    nearest, rows = found.argmin(1), np.arange(len(open_rows))
    found = found.astype(np.float64)
    found[rows, nearest] = np.inf
    entry[open_rows], bound[open_rows] = nearest, np.sqrt(found.min(1))
    stamp[open_rows] = len(history) - 1


def reassign(batch: pa.RecordBatch, history: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """``entry``, ``bound`` and ``stamp`` of a batch under the newest codebooks, and the parts' errors."""
    entry, bound, stamp = (matrix(batch[c]).copy() for c in ("entry", "bound", "stamp"))
    errors = np.zeros(entry.shape, np.int64)
    for part, values in enumerate(np.split(matrix(batch["whole"]).astype(np.int64), entry.shape[1], axis=1)):
        mine = [np.ascontiguousarray(c[:, part]) for c in (entry, bound, stamp)]
        assign(values, *mine, [codebooks[part] for codebooks in history])
        entry[:, part], bound[:, part], stamp[:, part] = mine
        errors[:, part] = ((values - history[-1][part][mine[0]]) ** 2).sum(1)
    return entry, bound, stamp, errors


def assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` after a round over codebooks of the form (part, entry, component)."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if batch.num_rows:
                found = map(lists, reassign(batch, history)[:3])
                yield pa.record_batch([batch["row"], batch["whole"], *found], ["row", "whole", "entry", "bound", "stamp"])

    return state.mapInArrow(batches, state.schema)


def coded(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The final assignment as ``row, code, error``."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if batch.num_rows:
                entry, _, _, errors = reassign(batch, history)
                yield pa.record_batch([batch["row"], lists(entry), pa.array(errors.sum(1))], ["row", "code", "error"])

    row = state.schema["row"].dataType.simpleString()
    return state.select("row", "whole", "entry", "bound", "stamp").mapInArrow(
        batches, f"row {row}, code array<long>, error long"
    )


def means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """New codebooks: every entry becomes the floored mean of its parts; unused ones stay."""
    parts, entries, width = codebooks.shape

    def sums(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in rows:
            if batch.num_rows:
                ones = np.ones((batch.num_rows, 1), np.int64)
                entry = matrix(batch["entry"])
                for part, values in enumerate(np.split(matrix(batch["whole"]), parts, axis=1)):
                    np.add.at(totals, part * entries + entry[:, part], np.hstack([values, ones]))
        used = np.flatnonzero(totals[:, -1])
        yield pa.record_batch([pa.array(used), lists(totals[used])], ["entry", "total"])

    per_task = state.select("whole", "entry").mapInArrow(sums, "entry long, total array<long>")
    added = per_task.groupBy("entry").agg(F.array(*[F.sum(F.col("total")[k]) for k in range(width + 1)]).alias("total"))
    new = codebooks.reshape(-1, width).copy()
    for row in added.collect():  # one row for each entry of the codebooks
        new[row["entry"]] = [component // row["total"][-1] for component in row["total"][:-1]]
    return new.reshape(codebooks.shape)


def compress(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    Takes ``vec_id`` and ``embedding``.  Components become whole numbers,
    ``floor(scale * x)``, so results do not depend on the order of sums.  The parts
    of the ``entries`` smallest ids start the codebooks.  Each round assigns every
    part to its nearest entry and moves the entries to the means.

    Returns one row per vector: ``row``, a struct of all other input columns,
    ``code``, the entry of each part, and ``error``, the squared distance to these
    entries in whole numbers.  Left out are vectors that are null, hold null, NaN or
    infinite components, or differ in length from the smallest id's, and all of them
    if that length is no multiple of ``parts``.  Repeated ids stay separate rows.  Whole
    components beyond 2**26 count as 2**26.  An empty table gives no rows and empty
    codebooks.

    Between rounds the vectors are stored with their bounds.  Only the codebooks
    pass through Spark's driver.
    """
    known = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    limit = F.lit(LARGEST)
    whole = F.transform(
        "embedding", lambda x: F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * scale))).cast("int")
    )
    usable = vectors.where(F.coalesce(known, F.lit(False))).select(
        F.struct(*[F.col(c) for c in vectors.columns if c != "embedding"]).alias("row"), whole.alias("whole")
    )
    smallest = usable.orderBy("row.vec_id", "whole").select(F.size("whole").alias("n")).first()
    length = smallest["n"] if smallest else 0
    usable = usable.where((F.size("whole") == length) & F.lit(length > 0 and length % parts == 0))
    first = [r["whole"] for r in usable.orderBy("row.vec_id", "whole").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    state = usable.select(
        "*",
        F.array_repeat(F.lit(0).cast("long"), parts).alias("entry"),
        F.array_repeat(F.lit(-1.0), parts).alias("bound"),
        F.array_repeat(F.lit(0).cast("long"), parts).alias("stamp"),
    )
    history = [codebooks]
    for _ in range(rounds if first else 0):
        state = stored(assigned(state, history))
        history.append(means(state, history[-1]))
    return coded(state, history), history[-1]
