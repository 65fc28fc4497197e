"""Groups of equal texts, against a dictionary of whole texts."""

import hashlib
from collections import defaultdict

from courtflow.llm.exact_dedup import drop_equal_texts, group_equal_texts
from courtflow.llm.queries import exact_duplicates, table

SCHEMA = "doc_id long, text string, recipe string, kept int"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    )


def test_groups_equal_a_dictionary_of_texts(spark, sf001):
    rows = [(r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()]
    assert sorted(map(tuple, exact_duplicates(spark, sf001).collect())) == expected(rows)


def test_odd_texts(spark):
    long = "All of it. " * 40_000
    rows = [(1, None), (2, ""), (3, long), (4, long), (5, long + "x"), (6, "a\nb"), (7, "a\r\nb"), (8, "\U0001f600" * 5000)]
    rows += [(9, "\U0001f600" * 5000), (10, "x" * 10_000), (11, "x" * 9_999)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, group_equal_texts(docs).collect())) == expected(rows)
    assert group_equal_texts(docs.limit(0)).count() == 0


def test_dropping_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "p", 0), (2, "a", "q", 0), (2, "a", "q", 0), (3, None, None, None), (None, "b", "n", 1)], SCHEMA)
    left = drop_equal_texts(docs)
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=str) == sorted(docs.where("doc_id is null or doc_id > 1").distinct().collect(), key=str)
