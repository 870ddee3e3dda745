"""Execution plan tests for cost at scale: scans, shuffles, pruning and data skew."""

import re
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, when

from loglake.analytics import (
    addresses,
    agents,
    delivery,
    networks,
    quality,
    sessions,
    traffic,
)
from loglake.jobs.lake_table import append_logs, open_lake_table
from loglake.operators.cleaning import clean
from loglake.operators.counts import count_by, metric_counts, window_metric_counts
from loglake.operators.joins import skew_aware_join
from loglake.operators.records import (
    filter_date_range,
    parse_records,
    filter_valid_ip_events,
)
from loglake.sources.capture import read_captured
from tests.builders import write_edge_case_capture

SINGLE_SCAN_REPORTS = [
    addresses.daily_active_ips,
    addresses.retention_cohorts,
    addresses.top_ips_per_day,
    agents.day_agent_cube,
    agents.ip_agent_history,
    agents.mix_drift,
    agents.upgrade_flows,
    agents.version_share,
    networks.subnet_counts,
    quality.quality_by_day,
    sessions.concurrent_sessions,
    sessions.rate_profile,
    traffic.filled_series,
    traffic.silences,
    traffic.spikes,
]


@pytest.fixture(scope="module")
def capture(tmp_path_factory) -> str:
    return write_edge_case_capture(tmp_path_factory.mktemp("capture"))


@pytest.fixture
def logs(spark, capture) -> DataFrame:
    return read_captured(spark, capture, "lake_logs")


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total rows read by its scans, from Spark's task metrics."""
    context = spark.sparkContext._jsc.sc()

    def get_input_records_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        recent_stages = (
            context.statusStore()
            .stageList([], False, False, no_quantiles, [])
            .take(200)
        )
        stages = map(recent_stages.apply, range(recent_stages.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    last_stage_id = max(get_input_records_by_stage(), default=-1)
    job()
    return sum(
        count
        for stage_id, count in get_input_records_by_stage().items()
        if stage_id > last_stage_id
    )


@pytest.mark.parametrize(
    "key, column", [("ip", "ip"), ("agent", "agent"), ("day", "timestamp")]
)
def test_count_by_prunes_columns_and_preaggregates_before_single_shuffle(
    logs, key, column
):
    plan = get_executed_plan(count_by(logs, key))
    assert f"ReadSchema: struct<{column}:string>" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize("counts", [metric_counts, window_metric_counts, clean])
def test_core_jobs_use_one_scan_and_one_shuffle(logs, counts):
    plan = get_executed_plan(counts(logs))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


@pytest.mark.parametrize("report", SINGLE_SCAN_REPORTS)
def test_reports_scan_once_and_stay_distributed_in_the_jvm(logs, report):
    plan = get_executed_plan(report(logs))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("check", [delivery.offset_gaps, delivery.resend_delays])
def test_topic_checks_scan_once(spark, capture, check):
    plan = get_executed_plan(check(read_captured(spark, capture, "topic_records")))
    assert plan.count("FileScan") == 1


def test_filters_on_parsed_fields_do_not_repeat_parsing(spark, capture):
    plan = get_executed_plan(
        filter_valid_ip_events(
            parse_records(read_captured(spark, capture, "topic_records"))
        )
    )
    assert plan.count("split(") == plan.count("octet_length(") == 1


def test_top_n_applies_partial_limit_before_shuffle(logs):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(addresses.top_ips_per_day(logs)),
    )


def test_date_filter_prunes_partitions_without_reparsing_timestamps(spark, lake, logs):
    table = open_lake_table(spark, lake.table)
    append_logs(table, logs)
    filtered_df = filter_date_range(table.read(), date(2024, 3, 26), date(2024, 3, 27))
    plan = get_executed_plan(traffic.silences(filtered_df))
    assert re.search(r"PartitionFilters: \[[^\]]*2024-03-26", plan)
    assert "ReadSchema: struct<event_time:timestamp>" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_splits_skewed_partition_when_aggregate_is_too_large_to_broadcast(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(60_000, numPartitions=4).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"),
        md5(col("id").cast("string")).alias("text"),
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed_df.join(counts_df, "key", how))
    assert "skew=true" in get_executed_plan(
        skew_aware_join(skewed_df, counts_df, "key", how)
    )
