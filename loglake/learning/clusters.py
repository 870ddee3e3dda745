"""K-means clustering of IP addresses by behaviour."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, get, lit, log1p

from loglake.learning.features import (
    behaviour_features,
    repartition_deterministically,
    log_moments,
)
from loglake.operators.records import filter_valid_ip_events
from loglake.session import materialize_and_aggregate

MEASURES = ("connections", "distinct_agents", "active_days", "peak_count")


def behaviour_clusters(logs: DataFrame, clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return each IP with its four features and ``cluster``, numbered by increasing activity.

    The features span orders of magnitude, so they are log-transformed and standardised. Many IPs
    have identical features, so duplicates are fitted as a single weighted point.
    """
    profiles, moments = materialize_and_aggregate(
        behaviour_features(filter_valid_ip_events(logs), ["ip"]).select(
            "ip", *MEASURES
        ),
        log_moments(MEASURES),
    )
    standardised = [
        (log1p(name) - mean) / variance**0.5
        for name, (mean, variance) in zip(MEASURES, moments)
        if variance
    ]
    points, num_points = materialize_and_aggregate(
        profiles.groupBy(*MEASURES).count(), count("*")
    )
    if num_points < 2:
        return profiles.withColumn("cluster", lit(0))
    features = array_to_vector(array(*standardised))
    k_means = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-2, weightCol="count")
    model = k_means.fit(
        repartition_deterministically(points, num_points, MEASURES).withColumn(
            "features", features
        )
    )
    predictions = model.transform(profiles.withColumn("features", features))
    ranks = np.argsort(np.argsort(np.sum(model.clusterCenters(), axis=1))).tolist()
    return predictions.select(
        "ip", *MEASURES, get(lit(ranks), "prediction").alias("cluster")
    )
