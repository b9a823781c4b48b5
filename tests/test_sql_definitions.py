"""Tests that every query with a SQL definition returns the same result as that SQL."""

import pytest

from isotherm.catalog import discover_queries
from isotherm.definitions import get_sql_definition
from tests.building import write_tables
from tests.comparing import assert_same_table, run_sql

QUERIES = discover_queries()
DEFINED = [name for name, query in QUERIES.items() if get_sql_definition(query)]


def check(spark, query_name, data_dir):
    expected = run_sql(data_dir, get_sql_definition(QUERIES[query_name]))
    assert expected.num_rows > 0
    assert_same_table(QUERIES[query_name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", DEFINED)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", DEFINED)
def test_matches_sql_on_edge_cases_without_broadcast_in_non_utc_time_zone(
    spark, configure, odd_dir, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    check(spark, name, odd_dir)


# These queries read files by name and raise an error if a file is missing.
QUERIES_REQUIRING_FILES = {
    "state_month_report_from_files",
    "state_month_report_with_quarantine",
    "scan_readings",
    "load_reading_files",
}


@pytest.mark.parametrize("name", sorted(set(QUERIES) - QUERIES_REQUIRING_FILES))
def test_returns_empty_result_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
