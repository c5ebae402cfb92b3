"""Vector searches against brute force, with odd vectors, copies and ties."""

from __future__ import annotations

import numpy as np
import pytest

from cabrisk.llm import inner_products, posting_lists

SCHEMA = "id bigint, vector array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + 0.3 * rng.normal(size=12)).astype(np.float32).tolist()) for i in range(3000)]
    return rows + [(3000 + i, rows[0][1]) for i in range(200)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    # Made-up vectors that take no part.
    odd = [(9000, None), (9020, [float("nan")] * 12), (9040, [None] * 12), (9060, [float("inf")] * 12), (9080, [])]
    return spark.createDataFrame([(i, v, "clash") for i, v in vectors + odd], SCHEMA).repartition(4)


def test_top_products_are_exact(table, vectors):
    weights = inner_products.whole_weights(table, 64)
    rows = inner_products.top_products(weights, weights.filter("id % 20 = 0"), k=7).collect()
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(64 * np.array([v for _, v in vectors], np.float64))
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(ids[ids % 20 == 0])
    for q in found:
        scores = whole @ whole[ids == q][0]
        scores[ids == q] = -np.inf
        best = np.lexsort((ids, -scores))[:7]
        assert found[q] == list(zip(ids[best], scores[best]))


def test_neighbours_are_nearly_all_found(table, vectors):
    rows = posting_lists.nearest_vectors(table, table.filter("id % 50 = 0"), k=10).collect()
    ids, points = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], np.float64)
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in rows}
    hits = total = 0
    for q in ids[ids % 50 == 0]:
        far = np.sqrt(((points - points[ids == q][0]) ** 2).sum(axis=1))
        far[ids == q] = np.inf
        for i in np.lexsort((ids, far))[:10]:
            total += 1
            if (q, ids[i]) in found:
                hits += 1
                assert found[q, ids[i]] == pytest.approx(far[i], abs=1e-12)
    assert hits / total >= 0.9
    # Of many copies the smallest ids answer.
    assert sorted(v for q, v in found if q == 0) == list(range(3000, 3010))


def test_neighbours_are_found_in_many_lists(spark, monkeypatch):
    # Short lists make a small table have as many as a large one.
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 8)
    points = np.random.default_rng(2).normal(size=(8000, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(points)], SCHEMA).repartition(4)
    rows = posting_lists.nearest_vectors(table, table.filter("id % 80 = 0"), k=10).collect()
    found = {(r["query_id"], r["vec_id"]) for r in rows}
    hits = 0
    for q in range(0, 8000, 80):
        far = ((points - points[q]) ** 2).sum(axis=1)
        far[q] = np.inf
        hits += sum((q, i) in found for i in np.argsort(far)[:10])
    assert hits / 1000 >= 0.9


def test_vectors_of_an_unusual_length_take_no_part(spark):
    # Made-up vectors, of which any single one may be cut short.
    for short in range(4):
        rows = [(i, [1.0, i + 1.0][: 1 if i == short else 2], "") for i in range(4)]
        table = spark.createDataFrame(rows, SCHEMA)
        near = posting_lists.nearest_vectors(table, table, k=10).collect()
        whole = set(range(4)) - {short}
        assert {(r["query_id"], r["vec_id"]) for r in near} == {(a, b) for a in whole for b in whole if a != b}


def test_fewer_rows_than_asked_for_and_none(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.0, 2.0], ""), (3, [0.0, 0.0], "")], SCHEMA)
    near = posting_lists.nearest_vectors(few, few, k=10).collect()
    assert {(r["query_id"], r["vec_id"]) for r in near} == {(1, 2), (2, 1)}
    weights = inner_products.whole_weights(few, 1)
    assert inner_products.top_products(weights, weights, k=10).count() == 6
    none = few.filter("id < 0")
    assert posting_lists.nearest_vectors(none, few, k=10).count() == 0
    weights = inner_products.whole_weights(none, 1)
    assert inner_products.top_products(weights, weights, k=10).count() == 0
