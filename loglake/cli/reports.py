"""Commands that display or write a result without modifying the lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loglake.analytics import (
    addresses,
    agents,
    delivery,
    estimates,
    links,
    networks,
    quality,
    sessions,
    traffic,
)
from loglake.analytics.landing import plan_compaction, profile_fields, audit_files
from loglake.cli.streams import SourceOptions
from loglake.jobs.compaction import TARGET_FILE_BYTES
from loglake.jobs.housekeeping import find_unused_paths
from loglake.jobs.lake_table import PREVIEW_ROWS, read_logs
from loglake.jobs.metrics import read_running_metrics
from loglake.jobs.summaries import read_distinct_ips
from loglake.layout import Lake
from loglake.learning.anomalies import anomaly_scores
from loglake.learning.automation import classify_addresses, score_addresses
from loglake.learning.clusters import behaviour_clusters
from loglake.learning.forecast import forecast_next_week
from loglake.learning.templates import agent_templates
from loglake.operators import membership
from loglake.operators.records import filter_date_range
from loglake.operators.salvage import repair_records
from loglake.plans.catalog import named_queries
from loglake.sources.folders import (
    CORRUPT_LINE,
    parse_json_lines,
    read_labels,
    read_parquet_logs,
)
from loglake.sources.inventory import LandingInventory
from loglake.sources.topics import DEFAULT_TOPIC, open_topic
from loglake.streaming.ingest import read_quarantine
from loglake.streaming.running_totals import read_serving_view
from loglake.streaming.window_metrics import read_open_windows

TABLE_REPORTS = {
    "window_series": traffic.filled_series,
    "spikes": traffic.spikes,
    "spike_sources": traffic.spike_sources,
    "silences": traffic.silences,
    "day_agent_cube": agents.day_agent_cube,
    "version_share": agents.version_share,
    "upgrade_flows": agents.upgrade_flows,
    "agent_drift": agents.mix_drift,
    "agent_history": agents.ip_agent_history,
    "agent_templates": agent_templates,
    "top_ips": addresses.top_ips_per_day,
    "active_ips": addresses.daily_active_ips,
    "retention": addresses.retention_cohorts,
    "ip_spellings": addresses.spelling_variants,
    "ip_sample": addresses.sample_whole_ips,
    "sessions": sessions.ip_sessions,
    "concurrent_sessions": sessions.concurrent_sessions,
    "rate_profile": sessions.rate_profile,
    "subnets": networks.subnet_counts,
    "heavy_prefixes": networks.heavy_prefixes,
    "heavy_hitters": estimates.heavy_hitters,
    "load_quantiles": estimates.load_quantiles,
    "synchronized_pairs": links.synchronized_pairs,
    "linked_groups": links.linked_groups,
    "clusters": behaviour_clusters,
    "anomalies": anomaly_scores,
    "quality": quality.quality_by_day,
    "repeated_rows": quality.repeated_rows,
}
LABEL_REPORTS = {
    "rate_limits": sessions.rate_limit_tradeoff,
    "suspicion": links.spread_automation_scores,
}
TOPIC_CHECKS = {
    "offset_gaps": delivery.offset_gaps,
    "delays": delivery.delay_profile,
    "lateness": delivery.lateness_tradeoff,
    "fast_clocks": delivery.fast_clocks,
    "resends": delivery.resend_delays,
}
LANDING_AUDITS = {
    "files": lambda inventory: audit_files(
        inventory.files, inventory.commits, inventory.lines
    ),
    "fields": lambda inventory: profile_fields(inventory.lines),
    "corrupt_lines": lambda inventory: parse_json_lines(inventory.lines).dropna(
        subset=CORRUPT_LINE
    ),
    "groups": lambda inventory: plan_compaction(
        inventory.files, inventory.commits, TARGET_FILE_BYTES
    ),
}
STORED_RESULTS = {
    "distinct_ips": lambda spark, lake: read_distinct_ips(spark, lake.sketches),
    "running_metrics": lambda spark, lake: read_running_metrics(
        spark, lake.running_metrics
    ),
    "serving_view": lambda spark, lake: read_serving_view(
        spark, lake.live("serving_view").path
    ),
    "open_windows": read_open_windows,
}


def preview(spark: SparkSession, table: str) -> None:
    """Show up to 20 arbitrary rows of the lake table."""
    _write_or_show(read_logs(spark, table), None)


def show(
    spark: SparkSession, stored: str, lake: Lake, output: str | None = None
) -> None:
    """Show a precomputed result maintained by other jobs, without scanning the logs."""
    _write_or_show(STORED_RESULTS[stored](spark, lake), output)


def analyze(
    spark: SparkSession,
    report: str,
    table: str,
    labels: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> None:
    """Run a report on the lake table, optionally filtered to a date range."""
    logs = read_logs(spark, table)
    if first_day or last_day:
        logs = filter_date_range(logs, first_day or date.min, last_day or date.max)
    if report in TABLE_REPORTS:
        _write_or_show(TABLE_REPORTS[report](logs), output)
    elif labels:
        _write_or_show(LABEL_REPORTS[report](logs, read_labels(spark, labels)), output)
    else:
        raise SystemExit(f"the report {report} needs --labels")


def local_days(
    spark: SparkSession, table: str, zone: str, output: str | None = None
) -> None:
    """Count connections per calendar day in the given time zone."""
    _write_or_show(traffic.counts_by_local_day(read_logs(spark, table), zone), output)


def check_topic(
    spark: SparkSession,
    check: str,
    source: str,
    topic: str = DEFAULT_TOPIC,
    output: str | None = None,
    source_option: SourceOptions = None,
) -> None:
    """Check the topic's delivery completeness and latency."""
    _write_or_show(
        TOPIC_CHECKS[check](open_topic(source, topic, source_option).read(spark)),
        output,
    )


def check_landing(
    spark: SparkSession, audit: str, landing: str, output: str | None = None
) -> None:
    """Audit the files and lines of a landing folder, including uncommitted and retired files."""
    _write_or_show(LANDING_AUDITS[audit](LandingInventory(spark, landing)), output)


def screen(
    spark: SparkSession, staged: str, lake: Lake, output: str | None = None
) -> None:
    """Probe the stored Bloom filter for staged rows that may already be in the lake table."""
    _write_or_show(
        membership.probe_bloom_filter(
            read_parquet_logs(spark, staged), lake.membership
        ),
        output,
    )


def salvage(
    spark: SparkSession,
    lake: Lake,
    topic: str = DEFAULT_TOPIC,
    output: str | None = None,
) -> None:
    """Repair recoverable quarantined records. The output can be merged into the table."""
    repaired_df = repair_records(read_quarantine(spark, lake, topic))
    _write_or_show(repaired_df.dropna(subset="repair"), output)


def train(
    spark: SparkSession,
    table: str,
    labels: str,
    cutoff: datetime,
    model: str,
    output: str | None = None,
) -> None:
    """Train a bot classifier on labels from before a cutoff, and save the new model."""
    logs = read_logs(spark, table)
    labels_df = read_labels(spark, labels)
    _write_or_show(classify_addresses(logs, labels_df, cutoff, model), output)


def score(
    spark: SparkSession, table: str, model: str, output: str | None = None
) -> None:
    """Score every IP with a saved model; higher scores indicate likely bots."""
    _write_or_show(score_addresses(read_logs(spark, table), model), output)


def forecast(
    spark: SparkSession,
    table: str,
    first_day: date,
    last_day: date,
    output: str | None = None,
) -> None:
    """Fit seasonality on a date range and forecast hourly traffic for the following week."""
    _write_or_show(
        forecast_next_week(read_logs(spark, table), first_day, last_day), output
    )


def unused(
    spark: SparkSession,
    lake: Lake,
    topic: str = DEFAULT_TOPIC,
    output: str | None = None,
) -> None:
    """List the retired landing files and superseded folders that only take up space."""
    _write_or_show(find_unused_paths(spark, lake, topic), output)


def rehearse(
    spark: SparkSession, query: str, capture: str, output: str | None = None
) -> None:
    """Run a named query on a captured dataset in an isolated scratch lake."""
    _write_or_show(named_queries()[query](spark, capture), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


COMMANDS = (
    preview,
    show,
    analyze,
    local_days,
    check_topic,
    check_landing,
    screen,
    salvage,
    train,
    score,
    forecast,
    unused,
    rehearse,
)
