"""Test each named query against its reference SQL."""

import re
from unittest.mock import patch

import pytest

from logweir.plans.catalog import QUERIES
from tests.building import write_tables
from tests.comparing import assert_results_equal, get_query_plan, run_sql

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

# Queries that use a different code path for large groups or tables too large to broadcast.
QUERIES_WITH_SCALE_PATHS = [
    "call_deadline_match",
    "commit_delay",
    "commit_rewinds",
    "consumer_backlog_history",
    "counter_rate_windows",
    "key_partition_drift",
    "late_records",
    "offset_gap_ranges",
    "peak_calls_in_flight",
    "rest_call_outcomes",
    "restart_policy_audit",
    "restart_repeated_saves",
    "running_count_by_key",
    "running_count_by_partition",
    "save_transform_call_job",
    "stage_line_order",
    "status_report_backfill",
    "strict_decode_halt",
]


def check_query(spark, name, data_dir):
    """Compare a query with its reference SQL and check its plans for expensive operators.

    Includes the plan of every DataFrame the query writes, since that is where its work happens.
    """
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_plan_and_write(df):
        plans.append(get_query_plan(df))
        return original_write(df)

    with patch.object(df_class, "write", property(capture_plan_and_write)):
        result_df = QUERIES[name].run(spark, str(data_dir))
    assert_results_equal(result_df, run_sql(QUERIES[name].sql, data_dir))
    for plan in (*plans, get_query_plan(result_df)):
        assert not re.search("Cartesian|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    check_query(spark, name, sample_tables / "sf0.001")


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    check_query(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SCALE_PATHS)
def test_matches_sql_on_large_table_code_paths(spark, odd_dir, as_at_scale, name):
    check_query(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    ["archive_topic", "lane_counter_and_gauge", "lane_load_skew", "rescale_restart"]
    + [
        "closed_window_counts",
        "named_step_counts",
        "staged_job_commits",
        "status_print_sink",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    check_query(spark, name, write_tables(tmp_path))
