"""Aligned tokens against a plain comparison of byte ranges in Python."""

from __future__ import annotations

import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

from cabrisk.llm import alignment, word_ids

# Made-up texts: null, empty, white space of all kinds, special tokens, odd letters and text that a tokenizer changes.
TEXTS = [None, "", " ", "a", "  two  blanks \n and\n\n \nlines ", "Hello, World! <|endoftext|> </s> <0x41> 12345", "É é  ﬁ \x1c \x85x 中文 ᠎ y"]
TEXTS += ["a ▁ b", "tab\tand \t tab", "   é   ş  中", "Hello, World!", "Hello, World!", "word " * 3000 + "end.", "unbroken" * 3000, "a" + " \n" * 600]


def plain(texts):
    """(n_a, n_b, groups, links) of every text, from whole texts and all byte ranges."""
    with open(word_ids.tokenizer_file(name=alignment.BYTE_TOKENIZER), encoding="utf-8") as f:
        definition = f.read()
    pieces_a, *_ = alignment.byte_pieces(definition)
    tokenizer = word_ids.load_tokenizer(definition)
    tokenizer.encode_special_tokens = True
    processor = SentencePieceProcessor(model_file=word_ids.tokenizer_file(name=alignment.PIECE_TOKENIZER))
    out = []
    for t in texts:
        ids = [[], []]
        if t:
            ids = [tokenizer.encode(" " + t, add_special_tokens=False).ids, processor.encode(t)]
        pieces = [[pieces_a[i] for i in ids[0]]]
        pieces.append([bytes([int(p[3:-1], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [processor.id_to_piece(i)]])
        if any(b"".join(p) != (" " + t).encode() for p in pieces if t):
            ids, pieces = [[], []], [[], []]
        ends = [[], []]
        for own, side in zip(ends, pieces):
            for p in side:
                own.append(len(p) + (own[-1] if own else 0))
        groups, found, before = [], [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            inside = [[i for i, e in zip(ids[s], ends[s]) if before < e <= end] for s in (0, 1)]
            groups.append("|".join(",".join(map(str, side)) for side in inside))
            found.append((inside[0][-1], inside[1][-1]))
            before = end
        out.append((len(ids[0]), len(ids[1]), ";".join(groups), found))
    return out


def test_like_whole_texts(spark):
    rng = random.Random(2)
    letters = "etaoin shrdlu éİş中 \n\t'.,19  " + " " * 6
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "Hello, World!", "")], "doc_id bigint, text string, run string")
    aligned = alignment.with_link_counts(alignment.align(docs.repartition(3)))
    rows = {r["doc_id"]: r for r in aligned.collect()}
    expected = plain([*texts, "Hello, World!"])
    counts = Counter(pair for *_, found in expected for pair in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, (n_a, n_b, groups, found) in zip([*range(len(texts)), None], expected):
        got = rows[i]
        assert (got["n_a"], got["n_b"], got["n_groups"], got["groups"]) == (n_a, n_b, len(found), groups), (i, [*texts, ""][i or 0])
        assert got["count_sum"] == sum(counts[p] for p in found)
        assert got["n_best"] == sum(counts[p] == highest[p[1]] for p in found)


def test_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.with_link_counts(alignment.align(none)).count() == 0
