"""Queries that report on the traffic in the lake table."""

from pyspark.sql import DataFrame, SparkSession

from loglake.analytics import (
    addresses,
    agents,
    estimates,
    links,
    networks,
    sessions,
    traffic,
)
from loglake.jobs import summaries
from loglake.operators import membership
from loglake.plans.rehearsal import create_scratch_lake
from loglake.sources.capture import read_captured

REPORTING_ZONE = "America/New_York"


def counts_by_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per calendar day in the New York time zone."""
    return traffic.counts_by_local_day(_read_logs(spark, data_dir), REPORTING_ZONE)


def window_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled 10-minute series with a 1-hour moving average and daily running total."""
    return traffic.filled_series(_read_logs(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10-minute windows with traffic far above the baseline for their time of day."""
    return traffic.spikes(_read_logs(spark, data_dir))


def traffic_spike_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top IP and agent in each spike, with their shares of its traffic."""
    return traffic.spike_sources(_read_logs(spark, data_dir))


def traffic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 10 minutes with no connections."""
    return traffic.silences(_read_logs(spark, data_dir))


def day_agent_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections and distinct IPs by day and agent, with subtotals."""
    return agents.day_agent_cube(_read_logs(spark, data_dir))


def agent_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of each user agent product and major version."""
    return agents.version_share(_read_logs(spark, data_dir))


def agent_upgrade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IP transitions between the major versions of each product."""
    return agents.upgrade_flows(_read_logs(spark, data_dir))


def agent_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the user agent distribution."""
    return agents.mix_drift(_read_logs(spark, data_dir))


def ip_agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each IP's most frequent agent, with validity periods."""
    return agents.ip_agent_history(_read_logs(spark, data_dir))


def top_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by connection count for each day."""
    return addresses.top_ips_per_day(_read_logs(spark, data_dir))


def daily_active_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning IPs per day, with a rolling seven-day active count."""
    return addresses.daily_active_ips(_read_logs(spark, data_dir))


def ip_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs in each weekly cohort that are retained in later weeks."""
    return addresses.retention_cohorts(_read_logs(spark, data_dir))


def ip_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the format variants (padded, upper-case or with a port) that split an IP's counts."""
    return addresses.spelling_variants(_read_logs(spark, data_dir))


def sample_whole_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of IPs, each with its full history."""
    return addresses.sample_whole_ips(_read_logs(spark, data_dir))


def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each IP's connections using a 30-minute inactivity gap."""
    return sessions.ip_sessions(_read_logs(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, started and ended sessions in each 10-minute window."""
    return sessions.concurrent_sessions(_read_logs(spark, data_dir))


def ip_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak rate and regularity of each IP's connections."""
    return sessions.rate_profile(_read_logs(spark, data_dir))


def rate_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bot, human and unknown traffic each candidate rate limit would have rejected."""
    labels_df = read_captured(spark, data_dir, "ip_labels")
    return sessions.rate_limit_tradeoff(_read_logs(spark, data_dir), labels_df)


def subnet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections and IPs per /8, /16 and /24 subnet."""
    return networks.subnet_counts(_read_logs(spark, data_dir))


def heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific network prefixes that each account for at least 1% of IPv4 traffic."""
    return networks.heavy_prefixes(_read_logs(spark, data_dir))


def synchronized_ip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IPs that share at least 80% of their active minutes."""
    return links.synchronized_pairs(_read_logs(spark, data_dir))


def linked_ip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of IPs linked by rare user agents."""
    return links.linked_groups(_read_logs(spark, data_dir))


def automation_score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP by propagating scores from known bots through shared user agents."""
    labels_df = read_captured(spark, data_dir, "ip_labels")
    return links.spread_automation_scores(_read_logs(spark, data_dir), labels_df)


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs per day, per week and overall from stored daily sketches."""
    path = create_scratch_lake(spark).sketches
    summaries.store_daily_sketches(_read_logs(spark, data_dir), path)
    return summaries.read_distinct_ips(spark, path)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs and agents that account for at least 0.1% of all connections."""
    return estimates.heavy_hitters(_read_logs(spark, data_dir))


def approx_ip_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the connection count per IP."""
    return estimates.load_quantiles(_read_logs(spark, data_dir))


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each distinct staged row against a stored Bloom filter of the lake table."""
    path = create_scratch_lake(spark).membership
    membership.write_bloom_filter(_read_logs(spark, data_dir), path)
    return membership.probe_bloom_filter(
        read_captured(spark, data_dir, "staged_logs"), path
    )


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_captured(spark, data_dir, "lake_logs")
