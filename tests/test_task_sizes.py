"""Tests that high-cardinality aggregations scale task count with row count without changing results."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, input_file_name, lit

from loglake.analytics.quality import repeated_rows
from loglake.analytics.sessions import BUSY_SHARE, rate_profile
from loglake.jobs.lake_table import clean_in_place, open_lake_table
from loglake.learning.automation import address_features
from loglake.operators import grouping
from loglake.operators.cleaning import deduplicate_logs
from loglake.plans.catalog import expected_sql
from loglake.plans.reports import ip_rate_profile
from loglake.schemas import LOG_SCHEMA
from tests.builders import (
    format_timestamp,
    make_logs_df,
    make_edge_case_logs,
    write_capture,
)
from tests.comparison import assert_rows, assert_same_table, collect_rows, run_sql
from tests.test_execution_plans import get_executed_plan, count_rows_read

ROWS_PER_TASK = 200
HOT_KEY_ROW = (format_timestamp(0), "gateway", "A/1")


@pytest.fixture
def shrink_tasks(monkeypatch):
    return lambda: monkeypatch.setattr(grouping, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def tasks(spark) -> int:
    """Return a task count above the session's default."""
    return max(spark.sparkContext.defaultParallelism, 8) + 12


def make_distinct_logs(count: int) -> list[tuple]:
    """Generate ``count`` distinct synthetic log rows."""
    return [
        (format_timestamp(n * n % 200_000), f"host {n // 4}", f"A/{n % 4}")
        for n in range(count)
    ]


def make_skewed_logs() -> list[tuple]:
    """Generate synthetic logs with many duplicates of one complete row and one all-null row."""
    gateway_rows = [
        (format_timestamp(n * 97), "gateway", f"A/{n % 3}") for n in range(1000)
    ]
    return [
        *make_edge_case_logs(),
        *make_distinct_logs(500),
        *gateway_rows,
        *[HOT_KEY_ROW, (None, None, None)] * 1000,
    ]


def assert_repartitioned_first(df: DataFrame, num_partitions: int) -> None:
    """Assert that every hash shuffle uses ``num_partitions`` and no aggregate or sort precedes the first."""
    plan = get_executed_plan(df)
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)) == {
        str(num_partitions)
    }
    assert "coalesced" not in plan
    assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])


def test_task_count_respects_max_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(grouping, "MAX_ROWS_PER_TASK", 50)
    cores = spark.sparkContext.defaultParallelism
    task_counts = [
        grouping.estimate_task_count(spark.range(count))
        for count in (0, 10, 1500, 9000, 50_000)
    ]
    assert task_counts == [
        1,
        1,
        *(max(num_tasks, cores) for num_tasks in (150, 200, 1000)),
    ]


def test_hot_key_rows_are_spread_across_partitions(spark, shrink_tasks):
    shrink_tasks()
    df = spark.range(8000, numPartitions=20).selectExpr("nullif(id % 2 * id, 0) AS key")
    partitioned_df = grouping.reduce_by_key(
        df, ["key"], lambda subset_df: subset_df, grouping.estimate_task_count(df)
    )
    rows_per_task_df = (
        partitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in rows_per_task_df.collect()]
    assert sum(sizes) == 8000 and max(sizes) <= ROWS_PER_TASK


def test_rate_profile_scales_tasks_with_row_count(spark, shrink_tasks, tasks):
    skewed_df = make_logs_df(spark, make_skewed_logs())
    expected = collect_rows(rate_profile(skewed_df))
    shrink_tasks()
    assert_rows(rate_profile(skewed_df), expected)
    assert_repartitioned_first(
        rate_profile(make_logs_df(spark, make_distinct_logs(tasks * ROWS_PER_TASK))),
        tasks,
    )


def test_rate_profile_without_skew_uses_one_shuffle_and_one_sort(
    spark, shrink_tasks, tasks
):
    shrink_tasks()
    plan = get_executed_plan(
        rate_profile(make_logs_df(spark, make_distinct_logs(tasks * ROWS_PER_TASK)))
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_detects_hot_keys_for_each_grouping(spark, shrink_tasks):
    shrink_tasks()
    logs_df = make_logs_df(spark, make_skewed_logs())
    num_tasks, (is_hot_ip, is_hot_row) = grouping.estimate_tasks_and_hot_keys(
        logs_df, ["ip"], logs_df.columns
    )
    assert num_tasks == grouping.estimate_task_count(logs_df)
    assert_rows(
        logs_df.filter(is_hot_ip).select("ip").distinct(), [("gateway",), (None,)]
    )
    assert_rows(
        logs_df.filter(is_hot_row).distinct(), [HOT_KEY_ROW, (None, None, None)]
    )


def test_exceeding_hot_key_limit_does_not_change_results(
    spark, monkeypatch, shrink_tasks
):
    skewed_df = make_logs_df(spark, make_skewed_logs())
    expected = collect_rows(rate_profile(skewed_df))
    shrink_tasks()
    monkeypatch.setattr(grouping, "_MAX_HOT_KEYS", 2)
    assert_rows(rate_profile(skewed_df), expected)


@pytest.mark.parametrize(
    "busy_share", [BUSY_SHARE, 1000], ids=["some busy", "none busy"]
)
def test_rate_profile_matches_sql_with_and_without_skew_handling(
    spark, tmp_path, monkeypatch, shrink_tasks, busy_share
):
    shrink_tasks()
    monkeypatch.setattr("loglake.analytics.sessions.BUSY_SHARE", busy_share)
    # Synthetic logs: tied timestamps, bursts across midnight, times near the epoch and an IP seen once.
    burst_rows = [
        (format_timestamp(86_370 + n * n % 70), ip, None)
        for ip in ("gateway", "")
        for n in range(40)
    ]
    epoch_rows = [
        (time, "old", "A/1")
        for time in ("1969-12-31 23:59:59.5", "1970-01-01", "1969-01-01")
    ]
    low_volume_rows = [
        (format_timestamp(5), ip, "A/1")
        for ip in ("twice", "twice", "once", None, None)
    ]
    capture = write_capture(
        tmp_path,
        lake_logs=make_skewed_logs() + burst_rows + epoch_rows + low_volume_rows,
    )
    expected = run_sql(capture, expected_sql("ip_rate_profile"))
    assert_same_table(ip_rate_profile(spark, capture).toArrow(), expected)
    assert_rows(rate_profile(make_logs_df(spark, [])), [])


def test_duplicate_counting_scales_tasks_with_row_count(spark, shrink_tasks, tasks):
    shrink_tasks()
    rows = make_skewed_logs()
    expected = [(*row, count) for row, count in Counter(rows).items() if count > 1]
    assert_rows(repeated_rows(make_logs_df(spark, rows)), expected)
    assert_repartitioned_first(
        repeated_rows(make_logs_df(spark, make_distinct_logs(tasks * ROWS_PER_TASK))),
        tasks,
    )


def test_deduplication_scales_tasks_with_row_count(spark, shrink_tasks, tasks):
    shrink_tasks()
    rows = make_skewed_logs()
    assert_rows(deduplicate_logs(make_logs_df(spark, rows)), list(set(rows)))
    assert_repartitioned_first(
        deduplicate_logs(
            make_logs_df(spark, make_distinct_logs(tasks * ROWS_PER_TASK))
        ),
        tasks,
    )


def test_clean_in_place_scales_tasks_with_row_count(spark, lake, shrink_tasks, tasks):
    shrink_tasks()
    rows = make_skewed_logs() + make_distinct_logs(tasks * ROWS_PER_TASK)
    extra_col = create_map(lit("via"), "ip")
    make_logs_df(spark, rows).withColumn("further", extra_col).write.parquet(lake.table)
    table = open_lake_table(spark, lake.table)
    clean_in_place(table)
    assert_rows(
        table.read().withColumn("further", col("further.via")),
        [(*row, row[1]) for row in set(rows) if None not in row],
    )
    rows_per_file_df = table.read().groupBy(input_file_name()).count()
    assert max(size for _, size in rows_per_file_df.collect()) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "copies, scans", [(2, 2), (1000, 3)], ids=["even", "with a hot row"]
)
def test_clean_in_place_counts_and_samples_in_one_scan(
    spark, lake, shrink_tasks, copies, scans
):
    shrink_tasks()
    rows = [
        *make_edge_case_logs(),
        *make_distinct_logs(2000),
        *[HOT_KEY_ROW, (None, None, None)] * copies,
    ]
    make_logs_df(spark, rows).coalesce(1).write.parquet(lake.table)
    table = open_lake_table(spark, lake.table)
    assert count_rows_read(spark, lambda: clean_in_place(table)) == scans * len(rows)
    assert_rows(table.read(), [row for row in set(rows) if None not in row])


@pytest.mark.parametrize(
    "rows", [[], [(None, "gateway", None)] * 1000], ids=["none", "incomplete"]
)
def test_clean_in_place_empties_table_without_complete_rows(
    spark, lake, shrink_tasks, rows
):
    shrink_tasks()
    make_logs_df(spark, rows).write.parquet(lake.table)
    table = open_lake_table(spark, lake.table)
    clean_in_place(table)
    assert_rows(table.read(), [])


def test_streaming_deduplication_skips_sampling(spark, tmp_path):
    assert deduplicate_logs(
        spark.readStream.schema(LOG_SCHEMA).parquet(str(tmp_path))
    ).isStreaming


def test_address_features_scales_tasks_with_row_count(spark, shrink_tasks, tasks):
    skewed_df = make_logs_df(spark, make_skewed_logs())
    expected = sorted(address_features(skewed_df).collect())
    # Connection count, followed by distinct counts of minutes, hours, days and user agents.
    assert dict(expected)["host 0"][:5] == [4, 1, 1, 1, 4]
    shrink_tasks()
    actual = sorted(address_features(skewed_df).collect())
    assert actual == [(ip, pytest.approx(features)) for ip, features in expected]
    assert_repartitioned_first(
        address_features(
            make_logs_df(spark, make_distinct_logs(tasks * ROWS_PER_TASK))
        ),
        tasks,
    )
