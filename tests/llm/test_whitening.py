"""Whitened vectors against numpy on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from cabrisk.llm import whitening

SCHEMA = "id bigint, vector array<float>, row int"


def test_like_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1] @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)] + [(1000 + i, data[7].tolist(), 1) for i in range(200)]
    # Null, empty, non-finite, null inside, another length, and an id met twice.
    odd = [(2000, None, 1), (2001, [], 1), (2002, [float("nan")] + [0.0] * 5, 1), (2003, [None] + [0.0] * 5, 1), (2004, [1.0] * 3, 1), (2005, [float("inf")] + [0.0] * 5, 1)]
    docs = spark.createDataFrame([*rows, *odd, (0, data[1].tolist(), 1)], SCHEMA).repartition(5)
    got = whitening.whiten(docs, 256, 4).toPandas().sort_values(["component", "id"])

    taken = [(i, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, v, _ in [*rows, (0, data[1].tolist(), 1)]]
    distinct = np.unique([x for _, x in taken], axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = distinct - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for c in range(1, 5):
        own = got[got["component"] == c]
        assert len(own) == len(taken)
        assert np.allclose(own["explained"], values[-c] / values.sum())
        expected = sorted((i, int(((n * x - total) ** 2).sum()), (x - total / n) @ vectors[:, -c] / np.sqrt(values[-c])) for i, x in taken)
        if np.sign(own["whitened"].iloc[-1]) != np.sign(expected[-1][2]):
            own = own.assign(whitened=-own["whitened"])
        own = sorted(zip(own["id"], own["deviation"], own["whitened"]))
        if c == 1:
            assert [x[:2] for x in own] == [x[:2] for x in expected]
        flip = -1 if abs(own[-1][2] + expected[-1][2]) < abs(own[-1][2] - expected[-1][2]) else 1
        assert np.allclose(sorted(x[2] for x in own), sorted(flip * x[2] for x in expected), atol=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0)] * 3, [(1, None, 0)]])
def test_tables_without_variance(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 256, 4)
    assert found.count() == 0 and found.columns[0] == "id"


def test_components_without_variance_are_left_out(spark):
    rows = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], 0) for i in range(10)], SCHEMA)
    assert {r["component"] for r in whitening.whiten(rows, 256, 4).collect()} == {1}
