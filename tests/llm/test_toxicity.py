"""Toxicity scores: exact neighbours, held-out labels, odd rows.  Texts are made up for the test."""

import random

import numpy as np

from courtflow.llm.queries import table, toxicity_scores
from courtflow.llm.toxicity import BlockMaxIndex, drop_toxic, fit_toxicity, toxicity


def test_neighbours_equal_all_cosines():
    draw = np.random.default_rng(3)
    vectors = draw.random((900, 40)) * (draw.random((900, 40)) < 0.1)
    vectors[:, :4] *= draw.random((900, 4)) < 0.3
    vectors[5] = vectors[700]
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= np.where(norms, norms, 1)
    term, owner = np.nonzero(vectors.T)
    index = BlockMaxIndex(owner, term, vectors[owner, term], terms=40, block_size=16)
    for query in vectors[:80]:
        found, scores = index.nearest(np.flatnonzero(query), query[query > 0], 12)
        cosines = vectors @ query
        best = np.lexsort((np.arange(900), -cosines.round(9)))[:12]
        best = best[cosines[best] > 0]
        assert found.tolist() == best.tolist() and np.allclose(scores, cosines[best])


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = toxicity_scores(spark, folder)
    rows = scores.join(table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.01 * len(clean)
    assert scores.count() == table(spark, folder, "documents").count()


def test_copy_of_toxic_example_without_marked_words(spark):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdef", k=3)) for _ in range(40)) for _ in range(300)]
    labels = spark.createDataFrame([(i, int(i % 50 == 7)) for i in range(300)], "doc_id long, toxic int")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_toxicity(docs, labels)
    assert [i for i, (score, _) in enumerate(model.score(texts)) if score >= 0.5] == list(range(7, 300, 50))
    assert next(model.score([texts[57]]))[1][0] == 57


def test_odd_rows(spark):
    draw = random.Random(8)
    words = lambda: " ".join("".join(draw.choices("abcd", k=3)) for _ in range(30))
    rows = [(i, words() + " Vile!" * (i % 5 == 0), 1) for i in range(100)] + [(None, None, 1), (200, "", 1), (201, "vile " * 50_000, 1)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(80)] + [(81, None), (None, 1)], "doc_id long, toxic int")
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == sorted([-1, 200, 1] + [i for i in range(100) if i % 5])
    none = toxicity(docs, fit_toxicity(docs, labels.limit(0)))
    assert {r[0] for r in docs.select(none["score"]).collect()} == {0.0}
    assert drop_toxic(docs.limit(0), labels).count() == 0
