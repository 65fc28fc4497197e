"""Counting tokens of a byte-pair vocabulary without producing their ids."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies part a text into words before they merge anything.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Outside of these ranges, libraries with Unicode tables of different age disagree on what a letter is.
NEWER = regex.compile(r"[^\0-\u052f\u2010-\u203a]")
#: Characters of a text whose words are listed at once, and of a word that is remembered.
LONG_TEXT, LONG_WORD = 1 << 20, 64

#: Vocabulary files write printable bytes as themselves and the others as the characters from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
WRITTEN = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512), strict=False))


class TokenCounts(dict):
    """Number of tokens by word; forgets all after ``most`` words."""

    def __init__(self, vocabulary: str, most: int):
        super().__init__()
        rules = json.loads(vocabulary)
        merges = rules["model"]["merges"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(merges)}
        special = [regex.escape(t["content"]) for t in rules["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.splitter = Tokenizer.from_str(vocabulary).pre_tokenizer
        self.most = most

    def merge(self, word: str) -> int:
        """Symbols that are left when no adjacent pair can be merged any more.

        The heap gives the pair with the lowest rank, the leftmost first.  Links
        to both neighbours keep the symbols in order, so a merge touches two new
        pairs only.  A pair whose symbols have changed since it was pushed has
        another rank by now, or none, and is passed over.
        """
        symbols = [*word.encode().decode("latin-1").translate(WRITTEN)]
        left = n = len(symbols)
        ranks = self.ranks.get
        queue = [rank << 32 | i for i, pair in enumerate(pairwise(symbols)) if (rank := ranks(pair)) is not None]
        heapify(queue)
        symbols.append("")  # stands behind the last symbol and before the first
        after, before = [*range(1, n + 1), n], [*range(-1, n)]
        while queue:
            first = heappop(queue)
            rank, i = first >> 32, first & 0xFFFFFFFF
            j = after[i]
            if ranks((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = k = after[j]
            before[k] = i
            left -= 1
            h = before[i]
            if (rank := ranks((symbols[h], symbols[i]))) is not None:
                heappush(queue, rank << 32 | h)
            if (rank := ranks((symbols[i], symbols[k]))) is not None:
                heappush(queue, rank << 32 | i)
        return left

    def __missing__(self, word: str) -> int:
        n = self.merge(word)
        if len(word) <= LONG_WORD:
            self[word] = n
        return n

    def words(self, text: str) -> Iterator[str] | list[str]:
        if NEWER.search(text):
            return (text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text))
        if len(text) > LONG_TEXT:
            return map(itemgetter(0), WORDS.finditer(text))
        return WORDS.findall(text)

    def text(self, text: str) -> int:
        if len(self) > self.most:
            self.clear()
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words(part))) for part in parts)


@cache
def token_counts(vocabulary: str, most: int) -> TokenCounts:
    """The words that a Python worker remembers from task to task."""
    return TokenCounts(vocabulary, most)


def count_tokens(text: Column, tokenizer_file: str, remembered_words: int = 500_000) -> Column:
    """The number of tokens of every text under a byte-level vocabulary file.

    The count is that of the ``tokenizers`` library without tokens added at the
    ends: each word's bytes less the merges that its pairs allow.  The string of
    a special token inside a text is one token.  A null or empty text has 0.
    Each text is counted for itself, however often it repeats.  Memory follows
    the longest text, by about 200 bytes a character if that holds no break
    between words.
    """
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counts = token_counts(vocabulary, remembered_words)
        return pd.Series([counts.text(t) if t else 0 for t in texts], dtype="int64")

    return counted(text)
