"""Exact search for the rows with the highest inner product with a query.

The components of a vector are terms with integer weights.  A query splits its
terms by what each can add at most in a part of the rows: the essential ones are
scored for every row; a row is scored on the others only while it can still reach
the k-th best score found so far.  The parts' answers are merged by score.

Vectors that are null, empty or hold null or non-finite components take no part;
shorter ones count as ending in zeros.  A row never answers the query with its own
id.  Equal scores rank by smaller id.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabrisk.llm.vector_parts import best, finite, matrix, search_parts

#: Rows of a part.
PART_ROWS = 8192
#: Rows scored on all terms first, for a score to beat.
FIRST_ROWS = 512
#: Largest weight for which sums in floating point are exact.
EXACT = 2**22


class Part:
    """The rows of a part by term, with the range of each term's weights."""

    def __init__(self, ids: np.ndarray, vectors: pd.Series):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.terms = matrix(vectors, np.int64)[order].T.copy()
        self.least, self.most = self.terms.min(axis=1), self.terms.max(axis=1)
        if max(-self.least.min(), self.most.max()) < EXACT:
            self.terms = self.terms.astype(np.float64)

    def top(self, own: int, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, best first."""
        width = min(len(weights), len(self.terms))
        weights = weights[:width]
        if np.abs(weights).max() < EXACT:
            weights = weights.astype(self.terms.dtype)
        low, high = weights * self.least[:width], weights * self.most[:width]
        low, high = np.minimum(low, high), np.maximum(low, high)
        terms = np.argsort(low - high, kind="stable")
        # What the terms from each on can add at most.
        rest = np.append(np.cumsum(high[terms][::-1])[::-1], 0)

        others = self.ids != own
        first = weights @ self.terms[:width, :FIRST_ROWS]
        first = first[others[:FIRST_ROWS]]
        to_beat = np.partition(first, -k)[-k] if len(first) >= k else -np.inf

        # Non-essential terms: those that cannot lift a row with the lowest essential score that far.
        lowest = np.append(0, np.cumsum(low[terms]))
        essential = max(1, int(np.argmax(lowest + rest < to_beat)) or width)
        rows = np.flatnonzero(others)
        scores = (weights[terms[:essential]] @ self.terms[terms[:essential]])[rows]
        for i in range(essential, width):
            alive = scores + rest[i] >= to_beat
            if not alive.all():
                rows, scores = rows[alive], scores[alive]
            scores = scores + weights[terms[i]] * self.terms[terms[i], rows]
        chosen = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[chosen]], scores[chosen].astype(np.int64)


def top_products(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best rows (all, if fewer).

    Both tables have ``id`` and ``vector``, an array of whole numbers.
    """
    parts = -(-rows.count() // PART_ROWS) or 1

    def answer(part: Part, batch: pd.DataFrame) -> pd.DataFrame:
        found = [part.top(i, np.asarray(v, np.int64), k) for i, v in zip(batch["id"], batch["vector"])]
        return pd.DataFrame(
            {
                "query_id": np.repeat(batch["id"].to_numpy(), [len(ids) for ids, _ in found]),
                "vec_id": np.concatenate([ids for ids, _ in found]),
                "score": np.concatenate([scores for _, scores in found]),
            }
        )

    stored = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    asked = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = search_parts(stored, asked, Part, answer, "query_id bigint, vec_id bigint, score bigint")
    return best(found, k, F.desc("score"))


def whole_weights(vectors: DataFrame, factor: int) -> DataFrame:
    """``id`` and ``vector`` with each component times ``factor``, rounded down; unusable vectors left out."""
    scaled = F.transform("vector", lambda x: F.floor(F.lit(factor) * x.cast("double")))
    return vectors.filter(finite("vector")).select("id", scaled.alias("vector"))
