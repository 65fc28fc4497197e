"""Removal of byte strings that occur earlier in the corpus, by sorting suffixes.

A string of ``length`` bytes has one anchor: of its 24-byte grams, the first
with the smallest hash.  Equal strings have equal anchors at equal distances, so
only suffixes with a common anchor need to be compared.  Consecutive starts with
one anchor are a run.  Runs that are equal as a whole are settled by their hashes;
the suffixes of the others are sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.llm.words import BASE, BLOCK, INVERSE, mix, powers

GRAM = 24
#: Bytes compared by the multikey sort; groups that are still equal go to a blind trie.
SHALLOW = 32
#: Stands for a null id.
NO_ID = -(1 << 63)

RUNS = "route long, gram long, run long, doc long, start long, n long, back long, settled boolean"
MARKS = "doc long, start long, n long, gram long, back long, settled boolean"
CONTEXTS = "gram long, doc long, start long, n long, back long, body binary"


def _batch(columns: list[np.ndarray], schema: str) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    signed = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
    return pa.record_batch([pa.array(c) for c in signed], names)


def _segments(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Ids, offsets and bytes of texts in blocks; a long text comes in segments that overlap by ``length - 1``."""
    ids, offsets, parts, held = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
            body = (text.as_py() or "").encode()
            for at in range(0, max(0, len(body) - length + 1), BLOCK):
                ids.append(doc)
                offsets.append(at)
                parts.append(body[at : at + BLOCK + length - 1])
                held += len(parts[-1])
                if held >= BLOCK:
                    yield ids, offsets, parts
                    ids, offsets, parts, held = [], [], [], 0
    if ids:
        yield ids, offsets, parts


def find_runs(parts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with a common anchor: hashes of anchor and run, part, start, count, distance back."""
    raw = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(raw)), out=sums[1:])
    inverse = powers(INVERSE, len(raw))
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(raw) - GRAM + 1])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.zeros(len(anchor), bool)
    new[0] = True
    new[1:] = anchor[1:] != anchor[:-1]
    new[ends[:-1][ends[:-1] < len(anchor)]] = True
    start = np.flatnonzero(new)
    part = np.searchsorted(ends, start, side="right")
    stop = np.minimum(np.append(start[1:], len(anchor)), ends[part] - length + 1)
    inside = stop > start
    start, stop, part = start[inside], stop[inside], part[inside]
    back = anchor[start] - start
    whole = (sums[stop + length - 1] - sums[start]) * inverse[start]
    run = mix(mix(whole) + back.astype(np.uint64) * np.uint64(BASE) + (stop - start).astype(np.uint64))
    return grams[anchor[start]], run, part, start - (ends - [len(p) for p in parts])[part], stop - start, back


def _runs(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for ids, offsets, parts in _segments(batches, length):
        gram, run, part, start, n, back = find_runs(parts, length)
        doc, start = np.array(ids, np.int64)[part], np.array(offsets)[part] + start
        order = np.lexsort((start, doc, run, gram))
        gram, run, doc, start, n, back = (c[order] for c in (gram, run, doc, start, n, back))
        again, _ = _repeats(gram, run, doc, start, None)
        # A repeat within the block is settled here, so a string in a third of all texts leaves once a block.
        route = np.where(again, mix(doc.astype(np.uint64) + start.astype(np.uint64)), gram)
        yield _batch([route, gram, run, doc, start, n, back, again], RUNS)


def _repeats(gram, run, doc, start, last) -> tuple[np.ndarray, tuple]:
    """Which of sorted runs have an equal one at an earlier place; ``last`` is the first place of the run before."""
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (run[1:] != run[:-1])
    if last is not None and len(gram):
        new[0] = (gram[0], run[0]) != last[:2]
    first = np.maximum.accumulate(np.where(new, np.arange(len(gram)), -1))
    held = first < 0
    first_doc, first_start = doc[first], start[first]
    if held.any():
        first_doc[held], first_start[held] = last[2:]
    places = (doc != first_doc) | (start != first_start)
    return ~new & places, (gram[-1], run[-1], first_doc[-1], first_start[-1])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted runs: those with an equal earlier one, and the first of each kind where an anchor has several kinds."""
    last, held = None, None  # held: the last first-of-its-kind, and whether its anchor has others
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, run, doc, start, n, back = (batch[c].to_numpy() for c in ("gram", "run", "doc", "start", "n", "back"))
        settled = batch["settled"].to_numpy(zero_copy_only=False)
        if settled.any():
            yield _batch([c[settled] for c in (doc, start, n, gram, back, settled)], MARKS)
            gram, run, doc, start, n, back = (c[~settled] for c in (gram, run, doc, start, n, back))
            if not len(gram):
                continue
        before = last
        again, last = _repeats(gram, run, doc, start, last)
        fresh = np.ones(len(gram), bool)
        fresh[1:] = (gram[1:] != gram[:-1]) | (run[1:] != run[:-1])
        fresh[0] = before is None or (gram[0], run[0]) != before[:2]
        yield _batch([c[again] for c in (doc, start, n, gram, back, again)], MARKS)
        rows = [c[fresh] for c in (doc, start, n, gram, back)]
        shared = np.zeros(len(rows[0]), bool)
        if held is not None:
            rows = [np.append(h, c) for h, c in zip(held[0], rows, strict=True)]
            shared = np.append(held[1], shared)
        if len(shared):
            equal = rows[3][1:] == rows[3][:-1]
            shared[1:] |= equal
            shared[:-1] |= equal
            held = [c[-1] for c in rows], shared[-1]
            out = shared[:-1]
            yield _batch([*(c[:-1][out] for c in rows), ~out[out]], MARKS)
    if held is not None and held[1]:
        yield _batch([*(np.array([c]) for c in held[0]), np.array([False])], MARKS)


class BlindTrie:
    """Strings of one length in a trie that knows only the places where they part.

    A search looks at these places alone and then compares once with the string
    that it has reached.
    """

    def __init__(self) -> None:
        self.root: list | None = None  # a leaf [string, members] or a branch [place, {byte: node}]

    def add(self, string: bytes, member: int) -> None:
        if self.root is None:
            self.root = [string, [member]]
            return
        node = self.root
        while isinstance(node[0], int):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            node[1].append(member)
            return
        place = next(i for i, (a, b) in enumerate(zip(node[0], string, strict=True)) if a != b)
        byte, node = node[0][place], self.root
        while isinstance(node[0], int) and node[0] < place:
            node = node[1][string[node[0]]]
        if node[0] == place:
            node[1][string[place]] = [string, [member]]
        else:
            node[:] = [place, {byte: node[:], string[place]: [string, [member]]}]

    def leaves(self) -> Iterator[list[int]]:
        """Members of equal strings, in the strings' order."""
        waiting = [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            if isinstance(node[0], int):
                waiting.extend(node[1][b] for b in sorted(node[1], reverse=True))
            else:
                yield node[1]


def equal_strings(body: bytes, at: np.ndarray, group: np.ndarray, length: int) -> Iterator[list[int]]:
    """Members of each set of equal ``length``-byte strings of ``body`` at ``at`` that share a group.

    Deep-shallow sorting: a multikey sort by group and the first ``SHALLOW`` bytes,
    eight at a time, then a blind trie for every set that is still equal.
    """
    raw = np.frombuffer(body + bytes(8), np.uint8)
    eight = np.lib.stride_tricks.sliding_window_view(raw, 8)
    order, tied = np.arange(len(at)), group
    for depth in range(0, SHALLOW, 8):
        word = np.ascontiguousarray(eight[at[order] + depth]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((word, tied))
        order, tied, word = order[by], tied[by], word[by]
        new = np.append(True, (tied[1:] != tied[:-1]) | (word[1:] != word[:-1]))
        tied = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        order, tied = order[~alone], tied[~alone]
        if not len(order):
            return
    cuts = np.flatnonzero(np.diff(tied)) + 1
    places = (at + SHALLOW).tolist()
    rest = length - SHALLOW
    members, cuts = order.tolist(), [0, *cuts.tolist(), len(order)]
    for start, stop in zip(cuts, cuts[1:], strict=False):
        own = members[start:stop]
        strings = [body[places[m] : places[m] + rest] for m in own]
        if strings.count(strings[0]) == len(own):
            yield own
            continue
        trie = BlindTrie()
        for m, string in zip(own, strings, strict=True):
            trie.add(string, m)
        yield from (own for own in trie.leaves() if len(own) > 1)


def _sort_suffixes(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From runs with their bytes, sorted by anchor: the starts whose string is also at an earlier place."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        gram, doc, start, n, back = (rows[c].to_numpy() for c in ("gram", "doc", "start", "n", "back"))
        bodies = rows["body"].to_pylist()
        first = np.cumsum([0, *map(len, bodies)])[:-1]
        owner = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        group = mix(gram.view(np.uint64)[owner] + (back[owner] - nth).astype(np.uint64) * np.uint64(BASE))
        places = start[owner] + nth
        again = np.zeros(len(owner), bool)
        sets = list(equal_strings(b"".join(bodies), first[owner] + nth, group, length))
        if sets:
            found = np.fromiter(chain.from_iterable(sets), np.int64)
            own_set = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            found = found[np.lexsort((places[found], doc[owner[found]], own_set))]
            least = found[np.flatnonzero(np.diff(own_set, prepend=-1))][own_set]
            again[found] = (doc[owner[found]] != doc[owner[least]]) | (places[found] != places[least])
        marked = owner[again]
        ones = np.ones(len(marked), np.int64)
        return _batch([doc[marked], places[again], ones, gram[marked], ones, ones > 0], MARKS)

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        gram = batch["gram"].to_numpy()
        if size >= 20_000:
            # The anchor that the rows held end with may go on in this batch.
            goes_on = int(np.searchsorted(gram != held[-1]["gram"][-1].as_py(), True))
            held.append(batch.slice(0, goes_on))
            if goes_on == batch.num_rows:
                continue
            yield settle(pa.Table.from_batches(held))
            held, size, batch = [], 0, batch.slice(goes_on)
        held.append(batch)
        size += batch.num_rows
    if held:
        yield settle(pa.Table.from_batches(held))


def merge(start: np.ndarray, stop: np.ndarray) -> list[tuple[int, int]]:
    """Spans as disjoint ones that do not touch, in order."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.append(True, start[1:] > reach[:-1])[: len(start)])
    return list(zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1][: len(new)].tolist(), strict=True))


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut from every text each byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in the
    same one; texts are UTF-8 bytes, strings may overlap, end with their text and
    are looked up in the texts as they came.

    Takes ``doc_id`` and ``text``; returns ``doc_id, n_bytes, spans`` (removed byte
    ranges ``start, stop``) and ``kept``, the remaining bytes, where a cut may part
    a character.  A null text is empty.  Rows that repeat both id and text are one
    document, and so are rows without an id; other ids must be unique.
    ``length`` is over 32.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    runs = texts.mapInArrow(lambda b: _runs(b, length), RUNS)
    sorted_runs = runs.repartition("route").sortWithinPartitions("gram", "run", "doc", "start")
    marks = sorted_runs.mapInArrow(_compare, MARKS)

    def cut_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(batch["doc"], batch["text"], batch["runs"], strict=True):
                body, rows = (text.as_py() or "").encode(), runs.values.flatten()
                start, n, gram, back = (c.to_numpy() for c in rows)
                bodies = [body[s : s + k + length - 1] for s, k in zip(start.tolist(), n.tolist(), strict=True)]
                ids = np.full(len(n), doc.as_py(), np.int64)
                yield pa.record_batch([gram, ids, start, n, back, pa.array(bodies, pa.binary())], [c.split()[0] for c in CONTEXTS.split(", ")])

    asked = marks.where("not settled").groupBy("doc").agg(F.collect_set(F.struct("start", "n", "gram", "back")).alias("runs"))
    contexts = texts.join(asked, "doc").select("doc", "text", "runs").mapInArrow(cut_contexts, CONTEXTS)
    settled = contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(lambda b: _sort_suffixes(b, length), MARKS)
    spans = marks.where("settled").union(settled).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, found in zip(batch["doc"].to_pylist(), batch["text"], batch["spans"], strict=True):
                body = (text.as_py() or "").encode()
                gone = []
                if found.is_valid:
                    start, n = (c.to_numpy() for c in found.values.flatten())
                    gone = merge(start, start + n + length - 1)
                edges = [0, *(x for span in gone for x in span), len(body)]
                kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                ranges = pa.array([[{"start": a, "stop": b} for a, b in gone]], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
                values = [pa.array([None if doc == NO_ID else doc], pa.int64()), pa.array([len(body)], pa.int64()), ranges, pa.array([kept], pa.binary())]
                yield pa.record_batch(values, ["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return texts.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(cut, schema)
