"""Token counts against the library that the vocabulary file is for."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtflow.llm.token_counts import TokenCounts, count_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_against_the_tokenizer(spark, vocabulary):
    # Texts made up for this test from letters, signs, white space and a special token's string.
    draw = random.Random(3)
    signs = [*map(chr, range(0x600)), *("\x1c", " ", "　", "漢", "ᲊ", "꟒", "😀")]
    common = ["'s", "'ll", "<|endoftext|>", " ", "  ", "\n", "the", "ing", "ed", "1", "20"] * 60
    texts = [None, "", " ", "a" * 5000, "x y " * 9000] + ["".join(draw.choices(signs + common, k=40)) for _ in range(2000)]
    library = Tokenizer.from_file(vocabulary)
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    counted = table.select("n", count_tokens(F.col("text"), vocabulary, remembered_words=100).alias("tokens"))
    assert [r.tokens for r in counted.orderBy("n").collect()] == expected
    assert counted.limit(0).collect() == []


def test_long_texts_are_read_in_parts(vocabulary, monkeypatch):
    monkeypatch.setattr("courtflow.llm.token_counts.LONG_TEXT", 10)
    with open(vocabulary, encoding="utf-8") as file:
        counts = TokenCounts(file.read(), 100)
    text = "It's 12 words, or fewer;  who counts them?"
    assert counts.text(text) == len(Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids)
