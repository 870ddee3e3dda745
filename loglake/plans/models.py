"""Queries that train a model on the lake table and apply it."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from loglake.learning.anomalies import anomaly_scores
from loglake.learning.automation import classify_addresses
from loglake.learning.clusters import behaviour_clusters
from loglake.learning.forecast import forecast_next_week
from loglake.learning.templates import agent_templates
from loglake.plans.rehearsal import create_scratch_lake
from loglake.sources.capture import read_captured
from loglake.sources.storage import join

LABEL_HOLDOUT_START = datetime(2024, 3, 31, tzinfo=UTC)
FORECAST_TRAINING_DAYS = (date(2024, 2, 26), date(2024, 3, 21))


def automated_ip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a bot score for each IP, holding out the last day's labels from training."""
    return classify_addresses(
        read_captured(spark, data_dir, "lake_logs"),
        read_captured(spark, data_dir, "ip_labels"),
        LABEL_HOLDOUT_START,
        join(create_scratch_lake(spark).root, "models", "automation"),
    )


def ip_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each IP to one of five behaviour clusters."""
    return behaviour_clusters(read_captured(spark, data_dir, "lake_logs"))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly traffic for the week after the training period."""
    return forecast_next_week(
        read_captured(spark, data_dir, "lake_logs"), *FORECAST_TRAINING_DAYS
    )


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score per IP and active day, with the feature that drives it."""
    return anomaly_scores(read_captured(spark, data_dir, "lake_logs"))


def agent_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct user agent to the template it shares with its variants."""
    return agent_templates(read_captured(spark, data_dir, "lake_logs"))
