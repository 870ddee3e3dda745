"""Unsupervised anomaly detection on each IP address's daily behaviour.

Each day is compared, on a log scale, with the mean and variance of the address's *other* days.
This leave-one-out baseline stops a single spike from masking itself, while recurring behaviour,
even if infrequent, becomes part of it. Both statistics are shrunk towards a population prior, so
new addresses are compared with the population and established ones with their own history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from loglake.functions.time import utc_date
from loglake.learning.features import behaviour_features, log_moments
from loglake.operators.records import filter_valid_ip_events
from loglake.session import materialize_and_aggregate

MEASURES = ("connections", "distinct_agents", "peak_count", "night_count")

# Weight of the population prior, in days of the address's own history.
PRIOR_WEIGHT_DAYS = 1

# Standard deviation floor: every address is assumed to vary by about 20% or more between days.
MIN_STDDEV = 0.2


def anomaly_scores(logs: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute an anomaly score for each ``ip`` and active ``day``.

    ``score`` is the largest absolute z-score across the measures, relative to the address's
    baseline, and ``reason`` names that measure and its direction. ``usual_connections`` is the
    baseline connection count, and ``is_anomaly`` flags scores above ``threshold``.
    """
    events = filter_valid_ip_events(logs).withColumn("date", utc_date("event_time"))
    daily_features, population_moments = materialize_and_aggregate(
        behaviour_features(events, ["ip", "date"]), log_moments(MEASURES)
    )
    baselines = {
        f"baseline_{name}": _baseline(log1p(name), mean, variance)
        for name, (mean, variance) in zip(MEASURES, population_moments)
    }
    return (
        daily_features.withColumns(baselines)
        .withColumn("worst", greatest(*map(_deviation, MEASURES)))
        .select(
            "ip",
            col("date").cast("string").alias("day"),
            *MEASURES,
            expm1("baseline_connections.usual").alias("usual_connections"),
            "worst.score",
            "worst.reason",
            (col("worst.score") > threshold).alias("is_anomaly"),
        )
    )


def _baseline(
    value: Column, population_mean: float, population_variance: float
) -> Column:
    """Compute each IP's leave-one-out mean (``usual``) and ``variance`` with a population prior."""
    ip_window = Window.partitionBy("ip")
    total_weight = count("*").over(ip_window) - 1 + PRIOR_WEIGHT_DAYS

    def smoothed_mean(term: Column, prior: float) -> Column:
        return (
            F.sum(term).over(ip_window) - term + PRIOR_WEIGHT_DAYS * prior
        ) / total_weight

    mean = smoothed_mean(value, population_mean)
    variance = (
        smoothed_mean(value * value, population_variance + population_mean**2)
        - mean * mean
    )
    return struct(mean.alias("usual"), variance.alias("variance"))


def _deviation(measure: str) -> Column:
    baseline = col(f"baseline_{measure}")
    # Small counts have Poisson noise: the log of a count near n has a variance of about 1 / n.
    poisson_variance = exp(-baseline.usual)
    stddev = sqrt(greatest(baseline.variance, poisson_variance, lit(MIN_STDDEV**2)))
    residual = log1p(measure) - baseline.usual
    reason = when(residual >= 0, f"high {measure}").otherwise(f"low {measure}")
    return struct((F.abs(residual) / stddev).alias("score"), reason.alias("reason"))
