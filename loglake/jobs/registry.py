"""IP address registry: first seen, last seen, connection count and latest agent per address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loglake.operators.records import filter_valid_ip_events
from loglake.operators.upsert import AggregateTable
from loglake.sources.outputs import IncrementId

# Merge rules for rows with the same IP. Ties on last_seen go to the greatest agent, nulls last.
_MERGE_EXPRS = {
    "first_seen": "min(first_seen)",
    "last_seen": "max(last_seen)",
    "connections": "sum(connections)",
    "last_agent": "max(struct(last_seen, last_agent)).last_agent",
}


def add_to_registry(logs: DataFrame, path: str, increment: str) -> bool:
    """Upsert an increment, unless its ID was already applied. Increments may arrive in any order."""
    # Finding the latest agent needs a sort, so first hash-aggregate to one row per IP and agent.
    agent_stats = (
        filter_valid_ip_events(logs)
        .groupBy("ip", col("agent").alias("last_agent"))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("connections"),
        )
    )
    table = AggregateTable(logs.sparkSession, path)
    return table.upsert(agent_stats, ["ip"], _MERGE_EXPRS, IncrementId(increment))
