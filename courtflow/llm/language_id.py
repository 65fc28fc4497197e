"""Language of texts by unigram models that sum over all segmentations."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from courtflow.llm.words import BASE

#: Runs of letters, and of a few signs such as ² or ½.
LETTERS = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are scored in parts of this length, which keeps products in a double's range.
LONGEST = 24
#: Probability of a letter that the vocabulary lacks, the same for every language.
UNKNOWN = 1e-9


def vocabulary(path: str) -> dict[str, int]:
    """The letter pieces of a public SentencePiece model; a word's first piece starts with its mark."""
    model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return {p: i for i, p in enumerate(sorted(p for p in pieces if p.removeprefix("▁").isalpha()))}


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters with the mark of a word start."""
    found = LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, found)):
        found = "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    found = ["▁" + w for w in found]
    if any(len(w) > LONGEST for w in found):
        found = [w[i : i + LONGEST] for w in found for i in range(0, len(w), LONGEST)]
    return found


def pieces_of(word: str, known: dict[str, int], longest: int) -> list[tuple[int, int, int]]:
    """All pieces of a word as ``(start, stop, piece)``, by stop; -1 for a letter that no piece covers."""
    found = []
    for stop in range(1, len(word) + 1):
        for start in range(max(0, stop - longest), stop):
            piece = known.get(word[start:stop])
            if piece is not None:
                found.append((start, stop, piece))
        if word[stop - 1] not in known:
            found.append((stop - 1, stop, -1))
    return found


def _hashes(words: list[str]) -> np.ndarray:
    """Hashes of all prefixes of words of up to ``LONGEST`` letters, one row per word."""
    letters = np.array(words, f"<U{LONGEST}").view(np.uint32).reshape(len(words), LONGEST)
    sums = np.zeros((LONGEST + 1, len(words)), np.uint64)
    for at in range(LONGEST):
        sums[at + 1] = sums[at] * np.uint64(BASE) + letters[:, at]
    return sums


class Segmentations:
    """The forward algorithm for many words at once."""

    def __init__(self, known: dict[str, int], chances: np.ndarray):
        pieces = [p for p in known if len(p) <= LONGEST]
        sizes = np.array([len(p) for p in pieces], int)
        hashes = _hashes(pieces)[sizes, np.arange(len(pieces))]
        order = np.argsort(hashes)
        self.hashes, self.longest = np.append(hashes[order], np.uint64(0)), int(sizes.max(initial=1))
        # The last rows stand for what is no piece: nothing, or an unknown letter.
        places = np.array([known[p] for p in pieces], int)[order]
        self.chances = np.vstack([chances[places], np.zeros(chances.shape[1]), chances[-1]])

    def chance(self, words: list[str]) -> np.ndarray:
        """Each word's probability in each language, summed over all ways to cut it; longest words first."""
        words = sorted(words, key=len, reverse=True)
        sizes, prefix = np.array([len(w) for w in words], int), _hashes(words)
        none = len(self.hashes) - 1
        sums = np.zeros((LONGEST + 1, len(words), self.chances.shape[1]))
        sums[0] = 1
        for stop in range(1, int(sizes.max(initial=0)) + 1):
            on = np.searchsorted(-sizes, -stop, side="right")  # words that reach this far
            for size in range(1, min(stop, self.longest) + 1):
                part = prefix[stop, :on] - prefix[stop - size, :on] * np.uint64(pow(BASE, size, 1 << 64))
                piece = np.searchsorted(self.hashes[:none], part)
                piece = np.where(self.hashes[piece] == part, piece, none + (size == 1))
                sums[stop, :on] += sums[stop - size, :on] * self.chances[piece]
        return sums[sizes, np.arange(len(words))]


def expected_counts(counts: dict[str, int], known: dict[str, int], chances: np.ndarray) -> np.ndarray:
    """How often each piece is used in the words, over all their segmentations by probability."""
    used, longest = np.zeros(len(chances)), max(map(len, known), default=1)
    for word, n in counts.items():
        pieces = pieces_of(word, known, longest)
        before, after = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
        for start, stop, piece in pieces:
            before[stop] += before[start] * chances[piece]
        for start, stop, piece in sorted(pieces, reverse=True):
            after[start] += after[stop] * chances[piece]
        for start, stop, piece in pieces:
            used[piece] += n * before[start] * chances[piece] * after[stop] / before[-1]
    return used


@dataclass
class LanguageModel:
    """Piece probabilities of each language; the last row is that of unknown letters."""

    languages: list[str]
    known: dict[str, int]
    chances: np.ndarray
    remembered: int = 1_000_000

    def __post_init__(self) -> None:
        self.segmentations = Segmentations(self.known, self.chances) if self.languages else None
        self.rows: dict[str, int] = {}
        self.logs = np.empty((0, len(self.languages)))

    def learn(self, words: set[str]) -> None:
        """Remember the log probabilities of new words; forget the old ones when there are too many."""
        if len(self.rows) > self.remembered:
            self.rows, self.logs = {}, self.logs[:0]
        new = sorted((w for w in words if w not in self.rows), key=len, reverse=True)
        found = [np.log(self.segmentations.chance(new[at : at + 5000])) for at in range(0, len(new), 5000)]
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.logs = np.concatenate([self.logs, *found])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's most likely language and its probability; ``und`` and 0 without letters."""
        found = []
        for at in range(0, len(texts), 500):
            words = [words_of(t) for t in texts[at : at + 500]]
            if self.languages:
                self.learn(set().union(*words))
            for own in words:
                if not own or not self.languages:
                    found.append(("und", 0.0))
                    continue
                total = self.logs[list(map(self.rows.__getitem__, own))].sum(0)
                best = int(total.argmax())
                found.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found


def fit_languages(
    docs: DataFrame, vocabulary_file: str, examples: int = 200, rounds: int = 3
) -> LanguageModel:
    """Learn piece probabilities for every value of ``lang`` from ``text``.

    At most ``examples`` documents of a language are read, those with the smallest
    hashes of their ids.  Expectation maximisation over all segmentations of all
    their words runs in one task per language.
    Rows without a language are left out.
    """
    known = vocabulary(vocabulary_file)
    docs = docs.where("lang is not null").select("doc_id", "lang", "text")
    ids = docs.where("doc_id is not null").select(
        F.col("doc_id").alias("chosen"), "lang", F.xxhash64("doc_id").alias("order")
    )
    # First within parts of a language, so that no task ranks most of the documents.
    for parts in (["lang", F.pmod("order", F.lit(64))], ["lang"]):
        first = Window.partitionBy(*parts).orderBy("order", "chosen")
        ids = ids.withColumn("place", F.row_number().over(first)).where(F.col("place") <= examples).drop("place")
    ids = ids.select("chosen")
    texts = docs.join(ids.distinct(), F.col("doc_id") == F.col("chosen"), "left_semi")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words = Counter(words_of(text.as_py()))
                columns = [[lang.as_py()] * len(words), list(words), list(words.values())]
                types = pa.string(), pa.string(), pa.int64()
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "word", "n"])

    def fit(words: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(words.word, words.n.tolist(), strict=True))
        chances = np.full(len(known) + 1, 1 / max(1, len(known)))
        chances[-1] = UNKNOWN
        for _ in range(rounds):
            used = expected_counts(counts, known, chances)[:-1] + 0.01
            chances[:-1] = used / used.sum()
        return pd.DataFrame({"lang": [words.lang.iloc[0]], "chances": [chances]})

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    counts = counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    models = counts.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>").collect()
    models.sort(key=lambda r: r["lang"])
    chances = np.array([r["chances"] for r in models]).reshape(len(models), len(known) + 1).T
    return LanguageModel([r["lang"] for r in models], known, chances)


def language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column ``struct<lang, score>`` for the whole texts of ``docs``.

    A text's probability in a language is the product of its words', and a
    word's the sum over all ways to cut it into vocabulary pieces.  ``score`` is
    the language's share among all, from 0 to 1.  Null texts and texts without
    letters give ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(list(texts)), columns=["lang", "score"], index=texts.index)

    return predict(docs[text])
