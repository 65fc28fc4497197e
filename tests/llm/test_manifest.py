"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from courtflow.llm.manifest import build_manifest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root of ``nodes`` and the siblings of each as (before, after) per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, n in zip(paths, at, strict=True):
            run = n - n % 16
            path.append(("".join(nodes[run:n]), "".join(nodes[n + 1 : run + 16])))
        nodes = [digest(*nodes[n : n + 16]) for n in range(0, len(nodes), 16)]
        at = [n // 16 for n in at]
    return nodes[0], paths


def manifest(rows):
    """What every row gives, with A-Z of the texts lower-cased on arrival."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0], leaf(r)))]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for n, source in enumerate(order):
        mine = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0], leaf(r)))
        for row, path in zip(mine, trees[source][1], strict=True):
            path = path + upper[n]
            node = leaf((*row[:4], row[4] and row[4].translate(lower)))
            for before, after in path:
                node = digest(before, node, after)
            yield row[0], leaf(row), trees[source][0], root, digest(*[x for p in path for x in p]), node, node == root


def found(spark, rows):
    docs = spark.createDataFrame(rows, FIELDS).withColumn("digest", F.lit(1)).withColumn("path", F.lit(2))
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return [tuple(r) for r in build_manifest(docs, text=F.translate("text", capitals, small)).collect()]


def test_against_plain_trees(spark):
    # Rows made up for this test: one large source, many single ones, nulls and repeated rows.
    rows = [(n, "big", "en", n, f"Text {n}" if n % 3 else f"text {n}") for n in range(300)]
    rows += [(1000 + n, f"s{n}", None, 0, "é" * n) for n in range(20)]
    rows += [(2000, None, "de", None, None), (None, "big", "en", 1, "a"), (None, "big", "en", 1, "a"), (7, "", "x", 1, "")]
    assert sorted(map(str, found(spark, rows))) == sorted(map(str, manifest(rows)))


def test_one_row_and_none(spark):
    row = (1, "a", "en", 3, "abc")
    assert found(spark, [row]) == [(1, leaf(row), leaf(row), leaf(row), digest(""), leaf(row), True)]
    assert found(spark, []) == []
