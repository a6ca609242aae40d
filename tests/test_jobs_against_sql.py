"""Tests that jobs expressible in SQL match their reference queries run in DuckDB."""

import pytest

from ratebook.plans import (
    charges,
    charges_sql,
    history,
)
from tests.helpers import assert_rows_equal, query_duckdb


def test_valuation_matches_sql_on_realistic_tables(spark, realistic_source):
    expected = query_duckdb(realistic_source, charges_sql.VALUE_CHARGES).fetchall()
    assert_rows_equal(charges.value_charges(spark, realistic_source), expected)
