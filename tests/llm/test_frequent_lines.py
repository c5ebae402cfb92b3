"""Lines that many documents have, against a plain count in Python."""

from __future__ import annotations

import random
from collections import defaultdict

from cabrisk.llm.frequent_lines import without_frequent_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def plain(rows, least_docs, least_chars):
    found = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            found[key(line)].add(i)
    out = []
    for i, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < least_chars or len(found[key(x)]) < least_docs]
        out.append((i, (text or "") if len(kept) == len(own) else "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out, key=str)


def test_like_a_plain_count(spark):
    rng = random.Random(1)
    common = ["Terms apply", "\tterms APPLY \r", "É", "é", "", "  ", "x", "a ", "a", "Home | News"]
    rows = [(i, "\n".join(rng.choice([*common, f"own line {i} {k}"]) for k in range(rng.randrange(1, 9))), "clash", 7) for i in range(60)]
    # A null, an empty text, line feeds only, repeated rows, one id with two texts, no id, and a very long text.
    rows += [(100, None, "", 1), (101, "", "", 1), (102, "\n\n", "", 1), (103, "x\nx", "", 1), (103, "x\nx", "", 1), (103, "y\nx", "", 1)]
    rows += [(None, "x\nHome | News", "", 1), (None, "x", "", 1), (104, "Home | News\n" * 20_000 + "end", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, place string, n_lines int").repartition(3)
    for least_docs, least_chars in ((10, 1), (8, 0), (10, 4)):
        found = without_frequent_lines(docs, least_docs, least_chars)
        assert found.columns == ["doc_id", "text", "place", "n_lines", "n_dropped"]
        got = [(r["doc_id"], r["text"] or "", r["n_lines"], r["n_dropped"]) for r in found.collect()]
        assert sorted(got, key=str) == plain(rows, least_docs, least_chars)


def test_copies_with_one_id_are_one_document(spark):
    rows = [(1, "same line")] * 12 + [(2, "same line")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r["n_dropped"] for r in without_frequent_lines(docs, 3).collect()} == {0}
    assert {r["n_dropped"] for r in without_frequent_lines(docs, 2).collect()} == {1}


def test_an_empty_table(spark):
    assert without_frequent_lines(spark.createDataFrame([], "doc_id bigint, text string"), 2).count() == 0
