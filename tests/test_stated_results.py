"""Test that every query with a reference SQL statement matches that statement's result exactly."""

import pytest

from gatemeter.plans import get_query_registry
from gatemeter.plans.sql import load_statements
from tests.support import assert_results_equal, run_reference_sql

pytestmark = pytest.mark.parametrize("name", load_statements())


def assert_matches_reference_sql(spark, query_name, data_dir):
    expected = run_reference_sql(data_dir, query_name)
    assert_results_equal(get_query_registry()[query_name](spark, data_dir), expected)
    return expected


def test_matches_reference_sql_on_sample_tables(spark, unsplit, name, sample_dir):
    assert assert_matches_reference_sql(spark, name, sample_dir).num_rows > 0


def test_matches_reference_sql_on_edge_case_tables(spark, name, awkward_dir):
    assert assert_matches_reference_sql(spark, name, awkward_dir).num_rows > 0


def test_matches_reference_sql_on_empty_tables(spark, name, empty_dir):
    assert_matches_reference_sql(spark, name, empty_dir)
