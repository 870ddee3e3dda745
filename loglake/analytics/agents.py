"""User agent usage reports by day and by IP address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from loglake.functions.agents import agent_major, agent_product
from loglake.functions.time import utc_date
from loglake.operators.joins import skew_aware_join
from loglake.operators.records import (
    filter_valid_ip_events,
    filter_valid_event_time,
    with_event_time,
)

# Cube aggregation levels, indexed by Spark's grouping id.
_CUBE_LEVELS = ["day_agent", "day", "agent", "all"]


def day_agent_cube(logs: DataFrame) -> DataFrame:
    """Count connections and exact distinct IPs by day and agent, with subtotals and a total."""
    date = utc_date("event_time").alias("date")
    return (
        with_event_time(logs)
        .groupBy(date, "agent", "ip")
        .count()
        .cube("date", "agent")
        .agg(
            get(lit(_CUBE_LEVELS), grouping_id().cast("int")).alias("level"),
            F.sum("count").alias("count"),
            count_distinct("ip").alias("distinct_ips"),
        )
        .withColumn("day", col("date").cast("string"))
        .select("level", "day", "agent", "count", "distinct_ips")
    )


def version_share(logs: DataFrame) -> DataFrame:
    """Compute daily share by agent product and major version; both are null if unparseable."""
    agent_counts = _daily_agent_counts(logs)
    product = agent_product(col("agent")).alias("product")
    major = agent_major(col("agent")).alias("major")
    versions = agent_counts.groupBy("date", product, major).agg(
        F.sum("count").alias("count")
    )
    totals = agent_counts.groupBy("date").agg(F.sum("count").alias("total"))
    return skew_aware_join(versions, totals, "date").select(
        col("date").cast("string").alias("day"),
        "product",
        "major",
        "count",
        (col("count") / col("total")).alias("share"),
    )


def ip_agent_history(logs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each IP's primary user agent.

    A day's primary agent has the most connections, with ties going to the lexicographically
    smallest. Inactive days do not end a period, and ``valid_to`` is the first day of the next one.
    """
    primary_agents = (
        filter_valid_ip_events(logs.filter(col("agent").isNotNull()))
        .groupBy("ip", utc_date("event_time").alias("date"), "agent")
        .agg((-F.count("*")).alias("negated_count"))
        .groupBy("ip", "date")
        .agg(F.min(struct("negated_count", "agent")).getField("agent").alias("agent"))
    )
    ip_window = Window.partitionBy("ip").orderBy("date")
    changes = primary_agents.withColumns(
        {
            "continues": col("agent").eqNullSafe(lag("agent").over(ip_window)),
            "day_no": row_number().over(ip_window),
            "days": F.count("*").over(Window.partitionBy("ip")),
        }
    ).filter(~col("continues"))
    next_day_no = coalesce(lead("day_no").over(ip_window), col("days") + 1)
    return changes.select(
        "ip",
        "agent",
        col("date").cast("string").alias("valid_from"),
        lead("date").over(ip_window).cast("string").alias("valid_to"),
        (next_day_no - col("day_no")).alias("active_days"),
    )


def upgrade_flows(logs: DataFrame) -> DataFrame:
    """Count major version transitions per product, with distinct IPs and first and last dates.

    Only an IP's highest version each day is used, so two devices behind one IP do not look like
    constant switching. A transition is a version change between consecutive active days.
    """
    product = agent_product(col("agent")).alias("product")
    versions = (
        filter_valid_ip_events(logs)
        .select("ip", utc_date("event_time").alias("date"), "agent")
        .distinct()
        .groupBy("ip", product, "date")
        .agg(F.max(agent_major(col("agent")).try_cast("bigint")).alias("to_major"))
        .filter(col("to_major").isNotNull())
    )
    ip_product_window = Window.partitionBy("ip", "product").orderBy("date")
    return (
        versions.withColumn("from_major", lag("to_major").over(ip_product_window))
        .filter(col("from_major") != col("to_major"))
        .groupBy("product", "from_major", "to_major")
        .agg(
            F.count("*").alias("moves"),
            count_distinct("ip").alias("ips"),
            F.min("date").cast("string").alias("first_day"),
            F.max("date").cast("string").alias("last_day"),
        )
    )


def mix_drift(logs: DataFrame) -> DataFrame:
    """Measure day-over-day drift in the user agent distribution, where both days have traffic.

    ``drift`` is the total variation distance, the share of connections that would have to change
    agent for the distributions to match: 0 if identical, 1 if the days have no agent in common.
    """
    count = col("count")
    days_ago = col("days_ago")
    paired_counts = (
        _daily_agent_counts(logs)
        .withColumn("days_ago", explode(lit([0, 1])))
        .groupBy(date_add("date", days_ago).alias("date"), "agent")
        .agg(
            F.sum(count * (1 - days_ago)).alias("today"),
            F.sum(count * days_ago).alias("before"),
        )
    )
    current_count = col("today")
    previous_count = col("before")
    totals = (
        paired_counts.groupBy("date")
        .agg(
            F.sum(current_count).alias("connections"),
            F.sum(previous_count).alias("all_before"),
        )
        .filter((col("connections") > 0) & (col("all_before") > 0))
    )
    share_diff = F.abs(
        current_count / col("connections") - previous_count / col("all_before")
    )
    return (
        skew_aware_join(paired_counts, totals, "date")
        .groupBy(col("date").cast("string").alias("day"), "connections")
        .agg(
            count_if(previous_count == 0).alias("appeared_agents"),
            count_if(current_count == 0).alias("vanished_agents"),
            F.round(F.sum(share_diff) / 2, 9).alias("drift"),
        )
    )


def _daily_agent_counts(logs: DataFrame) -> DataFrame:
    return (
        filter_valid_event_time(logs)
        .groupBy(utc_date("event_time").alias("date"), "agent")
        .count()
    )
