"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from cabrisk.llm import queries


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(words))


def test_one_row_of_each_id_and_text_stays(spark):
    copied, clean = prose(1, 200), prose(2, 200)
    rows = [(1, copied), (2, f"{copied} end"), (2, clean), (3, prose(3, 50)), (3, prose(3, 50)), (4, None), (None, copied), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], *rows[2:4], *rows[5:]], key=str)


def test_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(i, prose(i, 40 * i)) for i in range(60)], "doc_id bigint, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in rows} == set(range(60))
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] and r["offset"] + r["length"] <= queries.SEQUENCE_TOKENS
    assert sum(np.frombuffer(r["ids"], "<u4")[-1] == queries.SEQUENCE_END_ID for r in rows) == 60
