"""Whitens vectors: their leading components without correlation and with unit variance.

Components are turned into whole numbers first, so sums, means and distances from the
mean are exact.  The model is fitted on each distinct vector once.  The centred
vectors become the rows of a distributed matrix in blocks; its transpose times itself
is the scatter matrix, as small as the vectors are long, whose eigenvectors are found
locally.  A second product takes all vectors to their whitened components.

Vectors that are null, empty or hold null or non-finite components take no part, nor do
vectors of another length than the most frequent one (the longer of two).  Repeated
vectors and ids each give their rows.  Components without variance are left out, so a
table with a single distinct vector gives no rows, and neither does an empty one.
Columns other than id and vector are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabrisk.llm.vector_parts import finite
from cabrisk.session import run_dir
from cabrisk.sources.ordinal import row_ordinal

#: Rows of a block, and blocks whose products one task adds up.
BLOCK_ROWS, BLOCKS_ADDED = 1024, 8
#: Share of the total variance below which a component counts as having none.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``count`` distinct vectors with ``sums`` by dimension; a column of ``matrix`` for each component."""

    count: int
    sums: list[int]
    matrix: np.ndarray
    explained: list[float]
    identity_error: float


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """id and x, the vector times ``scale`` rounded down, of the vectors that take part."""
    usable = vectors.filter(finite("vector"))
    lengths = usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"))
    usual = lengths.agg(F.max_by("n", F.struct("rows", "n"))).scalar()
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * scale).cast("bigint"))
    return usable.filter(F.size("vector") == usual).select("id", whole.alias("x"))


def numbered(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written to ``path``, with a gapless ``row`` from 0."""
    rows.write.parquet(path)
    return row_ordinal(rows.sparkSession.read.parquet(path), "row")


def blocks(rows: DataFrame, means: np.ndarray) -> BlockMatrix:
    """The centred vectors of numbered rows."""
    centred = rows.select("row", "x").rdd.map(lambda r: (r[0], np.array(r[1], np.float64) - means))
    return IndexedRowMatrix(centred, 0, len(means)).toBlockMatrix(BLOCK_ROWS, len(means))


def gram(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    All products belong to one block of the result.  Split along the rows, they are
    added up in many tasks before they meet.
    """
    other = matrix._java_matrix_wrapper._java_model
    splits = max(1, math.ceil(matrix.numRowBlocks / BLOCKS_ADDED))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", other, splits)
    columns = matrix.numCols()
    return BlockMatrix(product, columns, columns).toLocalMatrix().toArray()


def times(matrix: BlockMatrix, small: np.ndarray) -> BlockMatrix:
    """The matrix times a small one, which is a single block."""
    block = Matrices.dense(*small.shape, small.ravel(order="F"))
    one = matrix.blocks.context.parallelize([((0, 0), block)], 1)
    return matrix.multiply(BlockMatrix(one, *small.shape))


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The whitening of numbered distinct vectors, None if they don't vary."""
    by_place = distinct.select(F.posexplode("x").alias("place", "value")).groupBy("place")
    sums = [int(r["s"]) for r in by_place.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("s")).orderBy("place").collect()]
    count = distinct.count()
    if count < 2:
        return None
    matrix = blocks(distinct, np.array([s / count for s in sums]))
    covariance = gram(matrix) / count
    values, vectors = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    chosen = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > LEAST_SHARE * total]
    whitening = vectors[:, chosen] / np.sqrt(values[chosen])
    whitened = gram(times(matrix, whitening)) / count
    error = float(np.abs(whitened - np.eye(len(chosen))).max())
    return Whitening(count, sums, whitening, [float(values[i]) / total for i in chosen], error)


def whiten(vectors: DataFrame, scale: int, components: int) -> DataFrame:
    """The whitened components of every vector (id, vector).

    Returns id, component (from 1, by falling variance), n (distinct vectors),
    deviation (n squared times the squared distance from the mean, exact), whitened,
    explained (the component's share of the variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity at most).
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "whitening")
    rows = numbered(whole_vectors(vectors, scale), f"{folder}/rows")
    model = fit(numbered(rows.select("x").distinct(), f"{folder}/distinct"), components)
    if model is None:
        kind = vectors.schema["id"].dataType.simpleString()
        return spark.createDataFrame([], f"id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double")

    n, sums = model.count, model.sums
    products = times(blocks(rows, np.array([s / n for s in sums])), model.matrix).toIndexedRowMatrix()
    found = spark.createDataFrame(products.rows.map(lambda r: (r.index, r.vector.toArray().tolist())), "row bigint, parts array<double>")

    exact = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    away = F.zip_with("x", F.array(*map(exact, sums)), lambda x, s: (x.cast("decimal(19,0)") * exact(n).cast("decimal(18,0)") - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, exact(0), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    spread = rows.join(found, "row").select("id", deviation.alias("deviation"), F.posexplode("parts").alias("place", "whitened"))
    return spread.select(
        "id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, model.explained)), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
