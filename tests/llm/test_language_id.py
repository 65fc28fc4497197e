"""Language identification: sums over segmentations, held-out documents, odd rows."""

import os
from itertools import product

import numpy as np
import pytest

from courtflow.llm.language_id import Segmentations, expected_counts, fit_languages, language, words_of
from courtflow.llm.queries import document_languages, table

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(word, known):
    for cuts in product((0, 1), repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        pieces = [word[a:b] for a, b in zip(edges, edges[1:])]
        if all(p in known for p in pieces):
            yield [known[p] for p in pieces]


def test_sums_equal_all_segmentations():
    known = {p: i for i, p in enumerate(["a", "b", "ab", "ba", "aba", "bb", "▁", "▁a"])}
    chances = np.random.default_rng(1).dirichlet(np.ones(len(known)))
    for word in ("▁a", "▁abab", "▁bbaba"):
        ways = {tuple(s): np.prod(chances[s]) for s in segmentations(word, known)}
        column = np.append(chances, 0)[:, None]
        assert Segmentations(known, column).chance([word])[0, 0] == pytest.approx(sum(ways.values()))
        used = sum(np.bincount(s, minlength=len(known) + 1) * p for s, p in ways.items()) / sum(ways.values())
        assert expected_counts({word: 1}, known, np.append(chances, 0)) == pytest.approx(used)


def test_held_out_documents(spark, sf01):
    found = document_languages(spark, sf01).join(table(spark, sf01, "documents"), "doc_id").collect()
    held_out = [r for r in found if r.held_out and r.lang]
    assert len(found) == table(spark, sf01, "documents").count()
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    rows = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"), (3, None, "en"), (4, " 12 .", None)]
    rows += [(5, "the " * 100_000, None), (6, "x" * 5000, "de"), (None, "日本語の文", None), (2, "das haus und der garten", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("doc_id", language(docs, fit_languages(docs, PIECES)).alias("l")).collect()
    assert [(r.doc_id, r.l.lang) for r in found if r.doc_id in (1, 2, 3, 4, 5)] == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "en"), (2, "de")]
    none = docs.select(language(docs, fit_languages(docs.limit(0), PIECES)).alias("l")).collect()
    assert {(r.l.lang, r.l.score) for r in none} == {("und", 0.0)}


def test_signs_are_no_letters():
    assert [words_of(t) for t in ("5² = 25", "½ + ¼", "①", None, "")] == [[]] * 5
    assert words_of("x² is xy, Été") == ["▁x", "▁is", "▁xy", "▁été"]
