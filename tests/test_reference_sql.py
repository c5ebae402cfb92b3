"""Every job with a reference statement returns the statement's rows."""

from __future__ import annotations

import pytest

from cabrisk.plans import queries
from cabrisk.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, tables, name):
    df = getattr(queries, name)(spark, tables)
    assert_same_rows(df, tables, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, name):
    df = getattr(queries, name)(spark, odd_tables)
    assert_same_rows(df, odd_tables, REFERENCE_SQL[name])
