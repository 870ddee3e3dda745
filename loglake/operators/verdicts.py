"""Classification of IP addresses as robot or person, based on review labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

ROBOT = "robot"
PERSON = "person"
UNKNOWN = "unknown"


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return each labelled ``ip`` with the ``sender`` type from its latest non-null verdict.

    If verdicts with the same review time conflict, the address is classified as a robot.
    """
    is_automated = F.max(struct("reviewed_at", "automated")).getField("automated")
    sender = when(is_automated, ROBOT).otherwise(PERSON).alias("sender")
    return labels.filter(col("automated").isNotNull()).groupBy("ip").agg(sender)


def with_sender(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``sender`` type for each ``ip``, or ``UNKNOWN`` if it has no non-null verdict."""
    return df.join(get_latest_verdicts(labels), "ip", "left").fillna(
        {"sender": UNKNOWN}
    )
