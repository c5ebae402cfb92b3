"""Token ids, token files and packed sequences against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cabrisk.llm import packing, token_blocks, word_ids, word_table
from cabrisk.session import run_dir

# Made-up texts: null, empty, white space only, special tokens, odd letters, a repeat and a very long one.
TEXTS = {
    9: None,
    2: "",
    5: " \t\n\u00a0 ",
    1: "Hello, World! don't 12\x1c3 <|endoftext|>x",
    7: "ΑΣ J\u030c É e\u0301 İstanbul 　ﬁ a\u2003b",
    3: "Hello, World! don't 12\x1c3 <|endoftext|>x",
    8: "word " * 30_000 + "end.",
}
SCHEMA = "lang string, doc_id bigint, text string, ids string, start string"


@pytest.fixture(scope="module")
def tokenizer():
    with open(word_ids.tokenizer_file(), encoding="utf-8") as f:
        return word_ids.load_tokenizer(f.read())


@pytest.fixture(scope="module")
def expected(tokenizer):
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([("x", i, t, "clash", "clash") for i, t in TEXTS.items()], SCHEMA).repartition(3)


def numbers(data):
    return np.frombuffer(data, "<u4").tolist()


def test_encoding_and_decoding(docs, tokenizer, expected):
    rows = word_table.decode(word_table.encode(docs)).collect()
    assert {r["doc_id"]: numbers(r["ids"]) for r in rows} == expected
    assert all(r["n_tokens"] == len(expected[r["doc_id"]]) for r in rows)
    assert all(r["decoded"] == tokenizer.decode(expected[r["doc_id"]], skip_special_tokens=False) for r in rows)


def test_words_like_the_library(tokenizer):
    letters = "aZé\u0130ıßŞΣςñ\u0958\u0929אあ中\u1e9e\u0345\u0307\u0301'1²Ⅷ_.,;:!?-<>&\u00a0\u0085"
    rng = random.Random(5)
    texts = ["ŞİRKETİ. BELEDİYESİ, TARİHİ! İ", *("".join(rng.choices(letters + " " * 6, k=rng.randrange(1, 40))) for _ in range(20_000))]
    encoded = word_ids.WordEncoder(tokenizer.to_str()).encode(texts)
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, own, e in zip(texts, encoded, expected) if numbers(own) != e.ids]
    assert not wrong, wrong[:5]


def test_repeated_rows_and_null_ids_each_give_a_row(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id bigint, text string")
    assert sorted(r["n_tokens"] for r in word_table.encode(rows).collect()) == [0, 2, 2, 2]
    pieces = packing.pack(packing.token_pieces(rows, 4, 1).drop("ids"), 4).collect()
    assert sorted(r["length"] for r in pieces) == [1, 3, 3, 3]


def test_token_files_hold_the_corpus_in_order(spark, docs, expected):
    path = run_dir(spark, "test")
    token_blocks.write_token_blocks(docs, path, end_id=2)
    rows = sorted(token_blocks.read_token_blocks(spark, path).collect(), key=lambda r: r["doc_id"])
    before = 0
    for row in rows:
        assert row["start"] == before
        assert numbers(row["ids"]) == [*expected[row["doc_id"]], 2]
        before += row["n_tokens"]
    assert [r["doc_id"] for r in rows] == sorted(TEXTS)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_blocks_round_trip_with_outliers(size):
    rng = np.random.default_rng(size)
    ids = rng.integers(100, 130, size).astype(np.uint32)
    ids[rng.random(size) < 0.03] = 2**32 - 1
    data, starts = token_blocks.pack_blocks(ids)
    back = [token_blocks.unpack_block(data, s) for s in starts]
    assert np.array_equal(np.concatenate([np.zeros(0, np.uint32), *back])[:size], ids)


def test_packing_is_gapless_and_tight(spark):
    rng = np.random.default_rng(0)
    lengths = [*rng.integers(1, 100, 3000).tolist(), *[60] * 300]
    rows = spark.createDataFrame(list(enumerate(lengths)), "item bigint, length bigint").repartition(20)
    packed = packing.pack(rows, 100).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed["item"]) == list(range(len(lengths)))
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (packed["offset"] == ends - packed["length"]).all()
    assert ends.max() <= 100
    at_once, _ = packing.BestFit(100).place_all(np.array(lengths))
    assert packed["sequence_id"].nunique() <= 1.05 * len(set(at_once))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert word_table.encode(none).count() == 0
    assert packing.pack(packing.token_pieces(none, 10, 1), 10).count() == 0
    path = run_dir(spark, "test")
    token_blocks.write_token_blocks(none, path, end_id=2)
    assert token_blocks.read_token_blocks(spark, path).count() == 0
