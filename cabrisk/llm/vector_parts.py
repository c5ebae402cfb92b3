"""Vectors in parts, each searched by a stream of queries.

A part's vectors are held in memory while its queries pass by in batches, so a
task needs room for one part, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & (F.size(vector) > 0)


def matrix(vectors: pd.Series, kind: Any) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    width = max(map(len, vectors))
    rows = np.zeros((len(vectors), width), kind)
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    return rows


def search_parts(
    stored: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, pd.Series], Any],
    answer: Callable[[Any, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Both tables have part, id and vector; ``build`` takes a part's ids and vectors, ``answer`` a batch of its queries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, index = None, [], None
        for batch in batches:
            for (at, side), rows in batch.groupby(["part", "side"]):
                if at != part:
                    part, held, index = at, [], None
                if side == 0:
                    held.append(rows)
                elif held:
                    if index is None:
                        whole = pd.concat(held)
                        index = build(whole["id"].to_numpy(), whole["vector"])
                    yield answer(index, rows)

    columns = ["part", "side", "id", "vector"]
    both = stored.withColumn("side", F.lit(0)).select(columns).union(queries.withColumn("side", F.lit(1)).select(columns))
    return both.repartition("part").sortWithinPartitions("part", "side").mapInPandas(run, schema)


def best(found: DataFrame, k: int, order: Column) -> DataFrame:
    """Each query's k best rows by score, ties to the smaller vec_id, with their rank."""
    by_score = Window.partitionBy("query_id").orderBy(order, "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
