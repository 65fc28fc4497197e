"""Packing: token ids against the tokenizer itself, places without gaps or overlaps, few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from courtflow.llm.packing import pack, plan_best_fit, tokenize
from courtflow.llm.queries import packed_sequences, table

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(text):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_hold_the_tokenizers_ids(spark):
    texts = [None, "", "It's  A\ttest.\r\nOf words and Ünïcode, ΣΑΣ 12 é ́x", "<|endoftext|> a<|startoftext|>", "long words " * 3000]
    texts += ["It's. x's, y.. z., a,b\x01c \x01 \x01\x01, 5. É. é, K. \u212a. e\u0301. E\u0301, .\n, end."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for r in tokenize(docs, VOCABULARY, 1000, cached_words=3).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length) == (len(found[r.doc_id]), len(ids)) and 0 < len(ids) <= 1000
        found[r.doc_id] += ids
    assert found == {i: ids_of(t) for i, t in enumerate(texts)}


def test_packed_documents(spark, sf001):
    rows = packed_sequences(spark, sf001).collect()
    used = check_places(rows, 4096)
    assert used <= -(-sum(r.length for r in rows) // 4096) + 1
    by_doc = defaultdict(dict)
    for r in rows:
        by_doc[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
    for d in table(spark, sf001, "documents").collect():
        ids = np.array(ids_of(d.text), "<u4")
        cuts = [ids[at : at + 4096] for at in range(0, len(ids), 4096)]
        assert by_doc[d.doc_id] == {k: (4096 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cuts)}


def test_plan_equals_best_fit_piece_by_piece():
    draw = random.Random(5)
    for _ in range(30):
        lengths = sorted((draw.choice((draw.randint(1, 50), 7)) for _ in range(draw.randint(0, 300))), reverse=True)
        room = []
        for n in lengths:
            fits = [r for r in room if r >= n]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else 50) - n)
        slots = plan_best_fit({n: lengths.count(n) for n in lengths}, 50)
        assert sum(last - first + 1 for _, first, last, *_ in slots) == len(lengths)
        assert len({s + i for _, first, last, per, s, _ in slots for i in range((last - first) // per + 1)}) == len(room)


def test_repeated_pieces_and_no_pieces(spark):
    pieces = spark.createDataFrame([(1, 0, 5, "x")] * 100 + [(None, 0, 9, None)], "doc_id long, piece int, length long, row string")
    rows = pack(pieces, 12).collect()
    assert len(rows) == 101 and check_places(rows, 12) == 51
    assert pack(pieces.limit(0), 12).count() == 0
