"""Repeated passages.  Texts are made up for the test."""

import random

from courtflow.llm.chunk_dedup import LEAST, MOST, cut_points, repeated_passages
from courtflow.llm.queries import passages_to_cut, table


def gear_cuts(body):
    """The rule byte by byte."""
    from courtflow.llm.chunk_dedup import GEAR, MEAN

    gear, hits = 0, []
    for i, b in enumerate(body):
        gear = ((gear << 1) + int(GEAR[b])) & 0xFFFF
        if gear < (1 << 16) // MEAN and i + 1 < len(body):
            hits.append(i + 1)
    cuts = [0] + [h for k, h in enumerate(hits) if not k or h - hits[k - 1] >= LEAST] + [len(body)]
    return [(s, min(s + MOST, b)) for a, b in zip(cuts, cuts[1:]) for s in range(a, b, MOST)]


def test_chunks_cover_texts_and_follow_content():
    draw = random.Random(4)
    texts = [draw.randbytes(n) for n in (0, 1, 15, 400, 0, 5000)] + [b"a" * 3000, b""]
    text, start, stop = cut_points(texts)
    found = [[(a, b) for t, a, b in zip(text, start, stop) if t == k] for k in range(len(texts))]
    assert found == [gear_cuts(t) for t in texts]


def test_planted_passages_are_found(spark):
    draw = random.Random(6)
    words = lambda n: " ".join("".join(draw.choices("abcdefghijklm", k=draw.randint(2, 9))) for _ in range(n))
    passages = [words(55) for _ in range(40)]
    rows = [(i, f"{words(80)} {passages[i % 40]} {words(60)}") for i in range(120)]
    rows += [(200 + i, words(150)) for i in range(60)] + [(300, None), (301, ""), (302, "short"), (303, "short")]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string")
    texts = dict(rows)
    found = repeated_passages(docs).collect()
    for r in found:
        passage = texts[r.doc_id].encode()[r.start : r.stop]
        assert r.first_doc_id < r.doc_id and passage in texts[r.first_doc_id].encode()
    hit = {r.doc_id for r in found}
    assert hit <= set(range(40, 120)) and len(hit) >= 78
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_are_found_in_full(spark):
    draw = random.Random(8)
    words = lambda n: " ".join("".join(draw.choices("abcdefghijklm", k=draw.randint(2, 9))) for _ in range(n))
    passages = [f"<{words(51)}>" for _ in range(60)]
    texts = [f"{words(30)} {k // 60}{passages[k % 60]}{k // 60} {words(30)}" for k in range(120)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    cut = {r.doc_id: (r.first_doc_id, texts[r.doc_id][r.start : r.stop]) for r in found}
    assert len(cut) == len(found) >= 58
    assert all(cut[k] == (k - 60, passages[k - 60]) for k in cut)


def test_copies_are_passages_as_a_whole(spark, sf001):
    copies = {}
    for r in table(spark, sf001, "documents").orderBy("doc_id").collect():
        if len(r.text or "") >= 100:
            copies.setdefault(r.text, []).append(r.doc_id)
    found = {r.doc_id for r in passages_to_cut(spark, sf001).where("start = 0").collect()}
    assert {i for own in copies.values() for i in own[1:]} <= found
