"""Toxicity of texts from their nearest labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")


def spans(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start up to its stop, and for each place the number of its span."""
    length = stop - start
    number = np.repeat(np.arange(len(length)), length)
    return np.arange(len(number)) + (start - np.cumsum(length) + length)[number], number


class BlockMaxIndex:
    """Inverted index of unit vectors that knows each term's largest weight per block of vectors.

    ``owner``, ``term`` and ``weight`` are the vectors' entries, with terms from 0
    to ``terms - 1``.  Vectors that stand together should be alike, so that few
    blocks can hold the nearest ones.  Terms that many vectors share have a row
    with all of their weights instead of a list, as nearly every block has them.
    """

    def __init__(self, owner: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int, block_size: int = 64) -> None:
        self.vectors, self.block_size = int(owner.max(initial=-1)) + 1, block_size
        frequent = np.bincount(term, minlength=terms) * 10 > self.vectors
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.rows = np.zeros((frequent.sum(), self.vectors))
        listed = ~frequent[term]
        self.rows[self.row[term[~listed]], owner[~listed]] = weight[~listed]
        owner, term, weight = owner[listed], term[listed], weight[listed]
        order = np.lexsort((owner, term))
        self.owner, self.weight, term = owner[order], weight[order], term[order]
        block = self.owner // block_size
        # A run is the entries of one term in one block.
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        self.start = np.flatnonzero(new)
        self.stop = np.append(self.start[1:], len(term))
        self.block = block[self.start]
        self.most = np.maximum.reduceat(self.weight, self.start) if len(term) else self.weight
        self.runs = np.searchsorted(term[self.start], np.arange(terms + 1))
        self.blocks = -(-self.vectors // block_size)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors of largest cosine above 0 with a unit vector, and the cosines.

        The blocks that can hold the most are read first.  Of the others, only those
        are read that can reach the ``k``-th best so far.  Equal cosines go by number.
        """
        if not self.vectors:
            return np.empty(0, np.int64), np.empty(0)
        row = self.row[terms]
        shared = row >= 0
        # Unlike a matrix product this stays in one thread, as the tasks share the cores already.
        scores = np.einsum("t,tv->v", weights[shared], self.rows[row[shared]])
        terms, weights = terms[~shared], weights[~shared]
        run, number = spans(self.runs[terms], self.runs[terms + 1])
        weight, block = weights[number], self.block[run]
        bound = np.maximum.reduceat(scores, np.arange(0, self.vectors, self.block_size))
        bound += np.bincount(block, weight * self.most[run], self.blocks)

        def read(chosen: np.ndarray) -> None:
            mine = chosen[block]
            entry, of = spans(self.start[run[mine]], self.stop[run[mine]])
            scores[:] += np.bincount(self.owner[entry], weight[mine][of] * self.weight[entry], self.vectors)

        def reached() -> float:
            return np.partition(scores, -k)[-k] - 1e-8 if self.vectors > k else 0.0

        first = np.zeros(self.blocks, bool)
        first[np.argsort(-bound, kind="stable")[:2]] = True
        read(first)
        # Cosines that lack some terms are never too large, so the k-th best is at least this.
        read(~first & (bound > 0) & (bound >= reached()))
        best = np.flatnonzero((scores > 0) & (scores >= reached()))
        best = best[np.lexsort((best, -scores[best].round(9)))[:k]]
        return best, scores[best]


@dataclass
class ToxicityModel:
    """Labelled examples as TF-IDF vectors."""

    ids: np.ndarray
    toxic: np.ndarray
    share: np.ndarray  # how many labelled documents an example stands for
    terms: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex
    base: float
    neighbours: int
    prior: float

    def _vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        counts = Counter(WORD.findall((text or "").lower()))
        terms = np.fromiter(map(self.terms.get, counts, repeat(-1)), np.int64, len(counts))
        times = np.fromiter(counts.values(), np.int64, len(counts))[terms >= 0]
        terms = terms[terms >= 0]
        weights = (1 + np.log(times)) * self.idf[terms]
        return terms, weights / np.sqrt(weights @ weights) if len(terms) else weights

    def score(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[int]]]:
        """For each text the chance that it is toxic, and the ids of the toxic examples nearest to it."""
        for text in texts:
            near, cosine = self.index.nearest(*self._vector(text), self.neighbours)
            toxic = self.toxic[near]
            votes = self.share[near] * cosine / (1.001 - np.minimum(cosine, 1))
            score = (votes[toxic].sum() + self.prior * self.base) / (votes.sum() + self.prior)
            yield float(score), self.ids[near[toxic][:3]].tolist()


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [Counter(WORD.findall((text.as_py() or "").lower())) for text in batch["text"]]
        terms = pa.array([list(c) for c in counts], pa.list_(pa.string()))
        times = pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))
        yield pa.record_batch([batch["doc_id"], batch["toxic"], terms, times], ["doc_id", "toxic", "terms", "times"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples: int = 2000,
    marker_weight: float = 10.0,
    neighbours: int = 31,
    prior: float = 1.0,
) -> ToxicityModel:
    """Index labelled documents for scoring.

    Takes ``doc_id, text`` and ``doc_id, toxic`` (0 or 1; rows with nulls are left
    out).  At most ``examples`` documents of either label are used, those with the
    smallest hashes of their ids; of rows that repeat an id, the smallest text.
    Votes are weighted back to the labels' true shares.  All terms of the examples
    count, and those significantly more frequent in toxic ones weigh
    ``marker_weight`` times as much.  Without toxic examples every text scores 0.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for y in (0, 1)]
    # The list holds at most two times ``examples`` ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    texts = texts.groupBy(F.col("doc_id").cast("long"), F.col("toxic").cast("long")).agg(F.min("text").alias("text"))
    schema = "doc_id long, toxic long, terms array<string>, times array<long>"
    known = texts.toDF("doc_id", "toxic", "text").mapInArrow(_terms, schema).toArrow().sort_by("doc_id").combine_chunks()

    ids, toxic = known["doc_id"].to_numpy(), known["toxic"].to_numpy() == 1
    coded = pc.list_flatten(known["terms"]).combine_chunks().dictionary_encode()
    term, times = coded.indices.to_numpy().astype(np.int64), pc.list_flatten(known["times"]).to_numpy()
    owner = pc.list_parent_indices(known["terms"]).to_numpy().astype(np.int64)
    size = len(coded.dictionary)

    # Texts of one language and kind mostly share their most frequent word.
    head = np.full(len(ids), size)
    order = np.lexsort((term, times, owner))
    head[owner[order]] = term[order]
    place = np.lexsort((ids, head))
    ids, toxic, owner = ids[place], toxic[place], np.argsort(place)[owner]

    n1, n0 = max(1, toxic.sum()), max(1, (~toxic).sum())
    with_toxic, all_texts = np.bincount(term, toxic[owner], size), np.bincount(term, minlength=size)
    share1, share0, pooled = with_toxic / n1, (all_texts - with_toxic) / n0, all_texts / (n0 + n1)
    z = (share1 - share0) / np.sqrt(pooled * (1 - pooled) * (1 / n0 + 1 / n1) + 1e-12)
    marker = (with_toxic >= 2) & (share1 > 4 * share0) & (z >= 2)
    idf = np.log(1 + (n0 + n1) / np.maximum(1, all_texts)) * np.where(marker, marker_weight, 1)
    weight = (1 + np.log(times)) * idf[term]
    weight /= np.sqrt(np.bincount(owner, weight**2, len(ids)))[owner]
    share = np.where(toxic, totals.get(1, 0) / n1, totals.get(0, 0) / n0)
    return ToxicityModel(
        ids,
        toxic,
        share / share.min(initial=np.inf),
        {t: i for i, t in enumerate(coded.dictionary.to_pylist())},
        idf,
        BlockMaxIndex(owner, term, weight, size),
        totals.get(1, 0) / max(1, sum(totals.values())),
        neighbours,
        prior,
    )


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A column ``struct<score, evidence>`` for the texts of ``docs``.

    ``score`` is the distance-weighted share of toxic examples among the nearest
    ones by exact TF-IDF cosine, from 0 to 1; ``evidence`` has the ids of up to
    three of them.  Null texts and texts without a known term get the toxic share
    of all labelled documents.
    """
    # The size of the model is bounded by the limits of fit_toxicity.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<score: double, evidence: array<long>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.score(texts), columns=["score", "evidence"], index=texts.index)

    return score(docs[text])


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay as they are."""
    scored = toxicity(docs, fit_toxicity(docs, labels))
    return docs.where(scored["score"] < threshold)
