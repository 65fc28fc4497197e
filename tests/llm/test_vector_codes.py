"""Codes of vectors against plain rounds of whole-number means."""

from __future__ import annotations

import math
import random

import pytest

from courtflow.llm.vector_codes import compress

SCHEMA = "vec_id long, embedding array<float>, row int, code int"


def plain(vectors, parts, entries, rounds, scale=1024):
    """``vectors`` as (id, components) in ascending order of id."""
    whole = [[math.floor(scale * x) for x in v] for _, v in vectors]
    width = len(whole[0]) // parts
    split = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in whole]
    books = [[v[p] for v in split[:entries]] for p in range(parts)]

    def nearest(value, book):
        return min((sum((a - b) ** 2 for a, b in zip(value, e, strict=True)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in split:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for n, values in members.items():
                book[n] = [sum(column) // len(values) for column in zip(*values, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in split]
    return {v[0]: ([n for _, n in f], sum(d for d, _ in f)) for v, f in zip(vectors, found, strict=True)}, books


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_against_plain_rounds(spark, spread):
    # Vectors made up for this test: clusters, so that most bounds hold, or noise, so that few do.
    draw = random.Random(5)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(10)]
    grid = 1 / 4096
    vectors = [(n, [round((c + draw.gauss(0, spread)) / grid) * grid for c in centres[n % 10]]) for n in range(600)]
    vectors += [(600 + n, vectors[n][1]) for n in range(50)]  # ties
    odd = [(-1, None), (-2, [None] + [0.0] * 7), (-3, [math.nan] * 8), (-4, [math.inf] * 8), (9000, [1.0] * 4), (9001, [])]
    shuffled = draw.sample(vectors + odd, len(vectors) + len(odd))
    table = spark.createDataFrame([(*v, 1, 2) for v in shuffled], SCHEMA).repartition(5)
    codes, books = compress(table, parts=2, entries=16, rounds=4)
    expected, expected_books = plain(vectors, 2, 16, 4)
    assert {r.row.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.tolist() == expected_books


def test_few_large_and_no_vectors(spark):
    few = [(1, [0.0, 3e38]), (2, [1.0, -3e38]), (2, [1.0, -3e38])]
    codes, books = compress(spark.createDataFrame([(*v, 0, 0) for v in few], SCHEMA), parts=2)
    assert sorted((r.row.vec_id, r.code, r.error) for r in codes.collect()) == [(1, [0, 0], 0), (2, [1, 1], 0), (2, [1, 1], 0)]
    assert books[1].ravel().tolist() == [1 << 26, -(1 << 26), -(1 << 26)]
    for rows in ([], [(1, None, 0, 0)], [(1, [1.0, 2.0, 3.0], 0, 0)]):
        codes, books = compress(spark.createDataFrame(rows, SCHEMA), parts=2)
        assert codes.collect() == [] and books.size == 0
