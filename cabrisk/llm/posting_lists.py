"""Approximate nearest neighbours from balanced posting lists.

A bounded sample is halved again and again into clusters of equal size; their
centres head the posting lists.  A vector near a border stands in several lists.
The centres are linked to their neighbours in a graph, which every task holds in
memory and walks to find the lists near a vector.  How many lists a query looks
into depends on the table: some queries are answered by comparing all vectors, and
the others look into as many lists as those needed to find nearly all neighbours.

Copies of one vector are kept only as far as an answer can hold them, which loses
nothing.  Vectors that are null, zero, or hold null or non-finite components take
no part, nor do those of another length than most.  A row never
answers the query with its own id.  Equal distances rank by smaller id.  An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabrisk.llm.vector_parts import best, finite, matrix, search_parts

#: Most vectors the lists are fitted on.
SAMPLE = 20_000
#: Vectors a list should hold, and the most lists there are.
LIST_ROWS, MOST_LISTS = 400, 2048
#: Lists a vector stands in at most, and how much farther than the nearest one their centres may be.
COPIES, BORDER = 4, 1.1
#: Queries that are answered by comparing all vectors, and the share of their neighbours that the lists must hold.
TRIALS, FOUND = 200, 0.95
#: Links of a centre to its neighbours.
LINKS = 16
#: Rows of a list that one task searches.
PART_ROWS = 4096


@dataclass
class Centres:
    """Centres of the lists and the graph that links them."""

    points: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Centres":
        parts = [np.arange(len(sample))]
        while len(parts) < lists and min(map(len, parts)) >= 2:
            parts = [half for part in parts for half in halve(sample, part)]
        points = np.array([sample[part].mean(axis=0) for part in parts])
        squares = (points**2).sum(axis=1)
        links = np.zeros((len(points), min(LINKS, len(points))), np.int64)
        for i in range(len(points)):
            links[i] = np.argsort(squares - 2 * points @ points[i], kind="stable")[: links.shape[1]]
        return cls(points, links, np.arange(0, len(points), max(1, len(points) // 32)))

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Lists near each vector by a walk over the graph, nearest first, and the distances of their centres."""
        rows = np.arange(len(vectors))[:, None]
        count = min(count, len(self.points))
        if 8 * count >= len(self.points):  # a walk past so many lists takes longer than comparing all
            far = np.sqrt(squared_distances(vectors, self.points))
            order = np.argsort(far, axis=1, kind="stable")[:, :count]
            return order, far[rows, order]

        def distances(lists: np.ndarray) -> np.ndarray:
            return np.sqrt(((self.points[lists] - vectors[:, None, :]) ** 2).sum(axis=2))

        seen = np.zeros((len(vectors), len(self.points)), bool)
        pool = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        far = distances(pool)
        seen[rows, pool] = True
        walked = np.zeros(pool.shape, bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, : max(count, LINKS)]
            pool, far, walked = pool[rows, order], far[rows, order], walked[rows, order]
            open_ones = ~walked & np.isfinite(far)
            if not open_ones.any():
                return pool[:, :count], far[:, :count]
            step = open_ones.argmax(axis=1)[:, None]
            walked = walked.copy()
            walked[rows, step] = True
            new = self.links[pool[rows, step][:, 0]]
            reach = np.where(seen[rows, new], np.inf, distances(new))
            seen[rows, new] = True
            pool, far = np.hstack([pool, new]), np.hstack([far, reach])
            walked = np.hstack([walked, np.isinf(reach)])

    def lists_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists a vector stands in: near ones that lie in different directions from it."""
        near, far = self.nearest(vectors, 2 * COPIES)
        kept = []
        for lists, d in zip(near, far):
            own = [lists[0]]
            for x, dx in zip(lists[1:], d[1:]):
                if len(own) == COPIES or dx > BORDER * d[0]:
                    break
                if all(((self.points[x] - self.points[o]) ** 2).sum() > dx * dx for o in own):
                    own.append(x)
            kept.append(np.array(own))
        return kept

    def places(self, queries: np.ndarray) -> np.ndarray:
        """For each query the place of every list, the nearest at 0."""
        return np.argsort(self.nearest(queries, len(self.points))[0], axis=1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def halve(points: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two halves of equal size, each around its own centre."""
    own = points[part]
    direction = own[((own - own.mean(axis=0)) ** 2).sum(axis=1).argmax()] - own.mean(axis=0)
    middle = len(part) // 2
    for _ in range(6):
        order = np.argsort(own @ direction, kind="stable")
        direction = own[order[middle:]].mean(axis=0) - own[order[:middle]].mean(axis=0)
    return part[order[:middle]], part[order[middle:]]


def lists_needed(rows: DataFrame, queries: DataFrame, centres: Broadcast[Centres], k: int) -> int:
    """Lists to look into so that they hold the share FOUND of the k nearest rows of some queries."""
    trials = queries.orderBy(F.xxhash64("id"), "id").limit(TRIALS).toPandas()
    if trials.empty:
        return 1
    ids, asked = trials["id"].to_numpy(), matrix(trials["vector"], np.float64)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = centres.value.places(asked)
        for batch in batches:
            own, points = batch["id"].to_numpy(), matrix(batch["vector"], np.float64)
            far = squared_distances(asked, points)
            far[ids[:, None] == own] = np.inf
            near = np.argsort(far, axis=1, kind="stable")[:, :k]
            used = np.unique(near)
            lists = dict(zip(used, centres.value.lists_of(points[used])))
            found = [(ids[q], own[i], far[q, i], places[q, lists[i]].min()) for q, row in enumerate(near) for i in row]
            found = pd.DataFrame(found, columns=["query_id", "vec_id", "score", "place"])
            yield found[found["score"] < np.inf]

    near = rows.mapInPandas(compare, "query_id bigint, vec_id bigint, score double, place bigint")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    near = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    places = np.sort(near.select("place").toPandas()["place"].to_numpy())
    return int(places[int(np.ceil(FOUND * len(places))) - 1]) + 1 if len(places) else 1


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (the distance) of the k nearest rows found for each query.

    Both tables have ``id`` and ``vector``, an array of numbers.
    """
    spark = rows.sparkSession
    usable = finite("vector") & F.exists("vector", lambda x: x != 0)
    rows, queries = (
        t.filter(usable).select("id", F.col("vector").cast("array<double>").alias("vector")) for t in (rows, queries)
    )
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    usual = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows, queries = (t.filter(F.size("vector") == usual["width"]) for t in (rows, queries))
    points = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["vector"], np.float64)
    lists = min(MOST_LISTS, max(1, usual["n"] // LIST_ROWS), max(1, len(points) // 8))
    centres = spark.sparkContext.broadcast(Centres.fit(points, lists))

    looks = lists_needed(rows, queries, centres, k)

    def assigned(choose: Callable[[np.ndarray], Iterable[np.ndarray]]):
        def assign(batches):
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    part = batch.iloc[at : at + 1024]
                    found = choose(matrix(part["vector"], np.float64))
                    yield part.assign(list=list(found)).explode("list").astype({"list": "int64"})

        return assign

    # An answer holds no more than k rows besides the query's own, so of equal vectors only k + 1 can matter.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).select("id", "vector")
    with_list = "id bigint, vector array<double>, list bigint"
    stored = distinct.mapInPandas(assigned(lambda vectors: centres.value.lists_of(vectors)), with_list)
    asked = queries.mapInPandas(assigned(lambda vectors: centres.value.nearest(vectors, looks)[0]), with_list)

    # Long lists are searched in parts: at most one row for each list tells how many.
    sizes = stored.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    stored = stored.join(F.broadcast(sizes), "list").withColumn("part", F.xxhash64("list", F.pmod(F.xxhash64("id"), "parts")))
    asked = asked.join(F.broadcast(sizes), "list").withColumn("n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    asked = asked.withColumn("part", F.xxhash64("list", "n"))

    def build(ids: np.ndarray, vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(ids, kind="stable")
        return ids[order], matrix(vectors, np.float64)[order]

    def answer(held: tuple[np.ndarray, np.ndarray], batch: pd.DataFrame) -> pd.DataFrame:
        ids, points = held
        found = []
        for own, vector in zip(batch["id"], batch["vector"]):
            far = np.sqrt(((points - vector) ** 2).sum(axis=1))
            far[ids == own] = np.inf
            near = np.argsort(far, kind="stable")[:k]
            near = near[far[near] < np.inf]
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near], "score": far[near]}))
        return pd.concat(found)

    found = search_parts(stored, asked, build, answer, "query_id bigint, vec_id bigint, score double")
    return best(found.dropDuplicates(["query_id", "vec_id"]), k, F.asc("score"))
