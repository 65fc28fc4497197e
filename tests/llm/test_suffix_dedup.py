"""Removed bytes against a dictionary of all strings.  Texts are made up for the test."""

import random

from courtflow.llm.queries import repeated_strings_removed, table
from courtflow.llm.suffix_dedup import BlindTrie, remove_repeated_strings


def expected(rows, length=100):
    seen, out = set(), []
    for doc_id, text in sorted(set(rows)):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            string = body[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        out.append((doc_id, len(body), sum(gone), (b"\0" + gone).count(b"\0\1"), kept))
    return out


def found(df):
    return sorted((r.doc_id, r.n_bytes, sum(s.stop - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in df.collect())


def test_removed_bytes_equal_a_dictionary_of_strings(spark, sf001):
    docs = table(spark, sf001, "documents")
    assert found(remove_repeated_strings(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])
    rows = repeated_strings_removed(spark, sf001)
    assert rows.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] and rows.count() == docs.count()


def test_odd_texts(spark):
    draw = random.Random(1)
    text = lambda n: "".join(draw.choices("abcdefghij ", k=n))
    passage, other = text(150), text(100)
    rows = [(0, None), (1, ""), (2, passage[:99]), (3, passage), (4, text(30) + passage + text(40)), (5, passage[:100]), (6, "a" * 1000)]
    rows += [(7, text(20) + "a" * 130), (8, "é" * 90), (9, "xé" + "é" * 60), (10, text(5000)), (12, other), (11, other), (13, "ab" * 400)]
    rows += [(14 + i, text(i) + passage[i:] + text(3) + passage[: 150 - i]) for i in range(60)]
    long = text(1_300_000)
    rows += [(100, long), (101, "b" + long[600_000:] + "c")]
    docs = spark.createDataFrame([*rows, rows[3], rows[6]], "doc_id long, text string").repartition(5)
    assert sorted(set(found(remove_repeated_strings(docs)))) == expected(rows)
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_blind_trie_orders_strings():
    draw = random.Random(2)
    strings = ["".join(draw.choices("ab", k=9)).encode() for _ in range(400)]
    trie = BlindTrie()
    for i, s in enumerate(strings):
        trie.add(s, i)
    assert [[strings[i] for i in own] for own in trie.leaves()] == [[s] * strings.count(s) for s in sorted(set(strings))]
