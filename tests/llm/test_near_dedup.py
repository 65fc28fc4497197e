"""Near duplicates against all pairs of exact shingle sets.  Texts are made up for the test."""

import random
import re

from courtflow.llm.near_dedup import connect, drop_near_duplicates, group_near_duplicates
from courtflow.llm.queries import near_duplicates, table


def shingles(text, width):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    holders = {}
    for i in ids:
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    pairs = {(a, b) for own in holders.values() for a in own for b in own if a < b}
    for a, b in sorted(pairs):
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in ids)


def test_groups_equal_all_pairs(spark, sf001):
    rows = [(r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()]
    assert sorted(map(tuple, near_duplicates(spark, sf001).collect())) == expected(rows, 4)


def test_edited_copies_and_odd_texts(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "two one"), (6, "É a"), (7, "é a")]
    for base in range(12):
        text = [word() for _ in range(draw.choice((9, 60, 400)))]
        for copy in range(20):
            edited = [word() if draw.random() < copy / 900 else w for w in text]
            rows.append((100 * (base + 1) + copy, " ".join(edited)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    groups = group_near_duplicates(docs, width=4)
    assert sorted(map(tuple, groups.collect())) == expected(rows, 4)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [i for i, *_, kept in expected(rows, 5) if kept]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_close_pair_among_many_texts_of_one_form(spark):
    draw = random.Random(5)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=8)) for _ in range(n)]
    form = words(160)
    rows = [(i, " ".join(form + words(17 if i in (250, 280) else 45))) for i in range(300)]
    groups = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, groups)) == expected(rows, 5)
    assert [(r.component_id, r.doc_id) for r in groups if not r.kept] == [(250, 280)]


def test_chains_connect(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 50), (60, 100), (60, 50)]
    found = connect(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {50: 50, 60: 50, 100: 50}
