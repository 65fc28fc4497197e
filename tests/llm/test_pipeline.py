"""The corpus pipeline: every stage on what the one before left."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from courtflow.llm.near_dedup import group_near_duplicates
from courtflow.llm.queries import table


def test_stages_filter_and_pack(spark, sf01):
    docs = table(spark, sf01, "documents")
    kept = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf01)
        assert left.columns == docs.columns
        left = left.checkpoint()
        ids = {r.doc_id for r in left.collect()}
        assert ids < kept and len(ids) > 0.8 * len(kept), name
        kept, docs = ids, left
    texts = [r.text for r in docs.collect()]
    assert len(texts) == len(set(texts)) and group_near_duplicates(docs).where("not kept").count() == 0
    packed = corpus_pipeline.run(spark, sf01).collect()
    assert {r.doc_id for r in packed} == kept
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.doc_id, r.piece, r.ids))
    number, places = max(sequences.items(), key=lambda s: len(s[1]))
    ids = np.frombuffer(b"".join(ids for *_, ids in sorted(places)), "<u2").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    whole = [tokenizer.encode(texts[doc], add_special_tokens=False).ids + [1] for _, doc, piece, _ in sorted(places)]
    assert all(piece == 0 for _, _, piece, _ in places) and ids == [i for own in whole for i in own]


def test_odd_tables(spark, tmp_path):
    # Rows made up for this test: nulls, repeated ids, and columns named as those that the stages use.
    extra = ["wanted", "chosen", "dropped_id", "found_id", "found", "component", "rep"]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{c} int" for c in extra)
    words = [" ".join(f"w{n}x{k}" for k in range(30)) for n in range(3)]
    rows = [(1, words[0]), (2, words[0]), (3, words[1] + " end"), (4, words[1]), (5, None), (6, ""), (7, words[2]), (7, words[2]), (None, "no id")]
    spark.createDataFrame([(1, 0), (3, 0), (7, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None), (2, "nowhere to be found in this corpus")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for n, own in enumerate((rows, [])):
        docs = spark.createDataFrame([(*r, "en", *[0] * len(extra)) for r in own], schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path)).checkpoint()
            assert len(docs.columns) == 3 + len(extra)
        packed = corpus_pipeline.packed(spark, docs, str(tmp_path)).collect()
        assert len(packed) == docs.count() == (0 if n else len({r.text or "" for r in docs.collect()}))
