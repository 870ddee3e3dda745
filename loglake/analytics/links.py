"""Link analysis of IP addresses, based on shared user agents or synchronized activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, row_number

from loglake.functions.time import MINUTE, slot_index
from loglake.operators.components import connected_components
from loglake.operators.joins import skew_aware_join
from loglake.operators.records import filter_valid_ip_events
from loglake.operators.similarity import find_similar_sets
from loglake.session import materialize

# Number of score propagation iterations in one Spark plan before its lineage is truncated.
ITERATIONS_PER_CHECKPOINT = 5


def synchronized_pairs(
    logs: DataFrame, threshold: float = 0.8, min_minutes: int = 10
) -> DataFrame:
    """Find pairs of IPs that are active in nearly the same clock minutes."""
    minute = slot_index("event_time", MINUTE).alias("item")
    activity = filter_valid_ip_events(logs).select(col("ip").alias("id"), minute)
    pairs = find_similar_sets(activity, threshold, min_minutes)
    return pairs.toDF("ip_a", "ip_b", "shared_minutes", "similarity")


def linked_groups(logs: DataFrame, max_ips: int = 5) -> DataFrame:
    """Find connected components of IPs linked by rare agents, each labelled by its smallest IP.

    An agent is rare if at most ``max_ips`` IPs use it. Each of them gets an edge to the smallest,
    which yields the same components as an edge between every pair.
    """
    agent_window = Window.partitionBy("agent")
    # max_ips + 1 rows are enough to show that an agent is not rare. Spark applies this limit before
    # the shuffle, so no single task receives all of a popular agent's IPs.
    edges = (
        _distinct_ip_agent_pairs(logs)
        .withColumn("place", row_number().over(agent_window.orderBy("ip")))
        .filter(col("place") <= max_ips + 1)
        .withColumns(
            {
                "ips": count("*").over(agent_window),
                "anchor": F.min("ip").over(agent_window),
            }
        )
        .filter(col("ips") <= max_ips)
        .select("ip", "anchor")
    )
    components = connected_components(edges).toDF("ip", "group_ip")
    sizes = components.groupBy("group_ip").agg(count("*").alias("group_size"))
    return skew_aware_join(components, sizes, "group_ip").select(
        "ip", "group_ip", "group_size"
    )


def spread_automation_scores(
    logs: DataFrame, labels: DataFrame, passes: int = 10, seed_weight: float = 0.15
) -> DataFrame:
    """Propagate scores from IPs labelled as automated to IPs that share their user agents.

    In each iteration an agent gets the mean score of its IPs, and an IP then gets a weighted
    average of its own seed and the mean score of its agents. Scores propagate over the bipartite
    IP-agent graph, so a popular agent costs one row per IP rather than one per pair of IPs.
    """
    seeds = labels.filter("automated").select("ip", lit(1.0).alias("seed")).distinct()
    edges = materialize(
        _distinct_ip_agent_pairs(logs).join(seeds, "ip", "left").fillna({"seed": 0.0})
    )
    weighted_score = seed_weight * col("seed") + (1 - seed_weight) * avg("agent_score")
    scores = edges.select("ip", "seed", col("seed").alias("score")).distinct()
    for iteration in range(1, passes + 1):
        # An IP has one row per agent regardless of traffic, so only an agent can be a hot key here.
        agent_scores = (
            edges.join(scores.drop("seed"), "ip")
            .groupBy("agent")
            .agg(avg("score").alias("agent_score"))
        )
        scored_edges = skew_aware_join(edges, agent_scores, "agent")
        scores = scored_edges.groupBy("ip", "seed").agg(weighted_score.alias("score"))
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < passes:
            scores = materialize(scores)
    return scores.select("ip", (col("seed") == 1).alias("seeded"), "score")


def _distinct_ip_agent_pairs(logs: DataFrame) -> DataFrame:
    return logs.select("ip", "agent").dropna().distinct()
