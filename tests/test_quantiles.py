"""The distributed exact median equals the gathered one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cabrisk.functions.quantiles import exact_medians


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0, 4.0],
        [5.0] * 7 + [1.0, 9.0],
        [2.0, 2.0, 1.0, 1.0],
        [None, 3.5, None],
        [0.125 * i for i in range(1001)],
    ],
)
def test_small_cases(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_medians(df, ["x"]).first().x
    want = df.agg(F.median("x")).first()[0]
    assert got == want


def test_many_distinct_values(spark):
    rng = random.Random(7)
    vals = [round(rng.lognormvariate(1, 1.2), 3) for _ in range(20001)] + [1.5] * 5000
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(8)
    got = exact_medians(df.withColumn("y", -F.col("x")), ["x", "y"]).first()
    assert got.x == -got.y == df.agg(F.median("x")).first()[0]


def test_no_values(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_medians(df, ["x"]).first().x is None


def test_matches_imputation_medians(spark, tables):
    from cabrisk.plans import queries

    run = queries._t(spark, tables).cleaning
    for c in ("passenger_count", "trip_distance"):
        assert run.medians.first()[c] == run.complete.agg(F.median(F.col(c).cast("double"))).first()[0]
