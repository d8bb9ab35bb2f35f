"""Test that each query expressible in SQL returns the same rows as its DuckDB reference."""

import pytest

from casario.catalog import QUERIES
from casario.duckdb_sql import duckdb_statements
from tests.compare import assert_matches_sql

STATEMENTS = duckdb_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_archive(spark, sample_archive, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_archive), STATEMENTS[name], sample_archive
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_and_hot_keys(
    spark, dirty_archive, low_hot_key_limit, name
):
    assert_matches_sql(
        QUERIES[name](spark, dirty_archive), STATEMENTS[name], dirty_archive
    )
