"""Bot detection: classify IP addresses by their connection timing and user agents."""

from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loglake.functions.time import DAY, HOUR, MINUTE, as_utc, slot_index
from loglake.learning.features import repartition_deterministically, is_night
from loglake.operators.grouping import reduce_by_key, estimate_task_count
from loglake.operators.records import with_event_time
from loglake.session import cached, materialize_and_aggregate

# Score assigned to every address when there is no training data.
DEFAULT_SCORE = 0.5

# User agent patterns. The fraction of connections that match each one is a feature.
AGENT_FEATURE_PATTERNS = {
    "names_platform": r"\(",
    "gives_contact": r"https?://|@",
    "lower_case_name": r"^[a-z]",
}


def classify_addresses(
    logs: DataFrame, labels: DataFrame, holdout_start: datetime, model_path: str
) -> DataFrame:
    """Train on the verdicts before ``holdout_start``, save the model, and score every address.

    Returns each ``ip`` with its ``split`` (train, test or none) and a ``score`` between 0 and 1.
    Later verdicts only define the test split. If there are no training labels, no model is saved.
    """
    is_training = col("split") == "train"
    examples, train_count = materialize_and_aggregate(
        address_features(logs)
        .join(split_labels(labels, holdout_start), "ip", "left")
        .fillna({"split": "none"}),
        F.count_if(is_training),
    )
    if not train_count:
        return examples.select("ip", "split", lit(DEFAULT_SCORE).alias("score"))
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=0
    )
    with cached(
        repartition_deterministically(examples.filter(is_training), train_count, ["ip"])
    ) as train_set:
        model = classifier.fit(_with_feature_vector(train_set))
    model.save(model_path)
    return _score_examples(examples, model).select("ip", "split", "score")


def score_addresses(logs: DataFrame, model_path: str) -> DataFrame:
    """Score the IP addresses in new traffic with a saved model."""
    model = RandomForestClassificationModel.load(model_path)
    return _score_examples(address_features(logs), model).select("ip", "score")


def split_labels(labels: DataFrame, holdout_start: datetime) -> DataFrame:
    """Assign a ``split`` and ``label`` to each IP whose verdicts agree, ignoring undecided ones.

    An IP with verdicts before ``holdout_start`` is labelled from those alone and used for training.
    """
    verdict = col("automated").cast("double")
    train_verdict = when(col("reviewed_at") < lit(as_utc(holdout_start)), verdict)
    return (
        labels.groupBy("ip")
        .agg(
            when(count(train_verdict) > 0, "train").otherwise("test").alias("split"),
            coalesce(avg(train_verdict), avg(verdict)).alias("label"),
        )
        .filter(col("label").isin(0.0, 1.0))
    )


def address_features(logs: DataFrame) -> DataFrame:
    """Compute the ``measures`` feature array for each non-null IP address."""
    logs_with_ip = logs.filter(col("ip").isNotNull())
    return reduce_by_key(
        logs_with_ip, ["ip"], _aggregate_measures, estimate_task_count(logs)
    )


def _aggregate_measures(logs: DataFrame) -> DataFrame:
    slot_seconds = {"minute": MINUTE, "hour": HOUR, "day_no": DAY}
    dimensions = (*slot_seconds, "agent")
    # Unlike grouping sets, a generator preserves existing partitioning by IP, avoiding a shuffle.
    grouping_structs = (
        struct(
            *(
                when(lit(name == dimension), col(name)).alias(name)
                for name in dimensions
            )
        )
        for dimension in dimensions
    )
    group_counts = (
        with_event_time(logs)
        .withColumns(
            {
                name: slot_index("event_time", seconds)
                for name, seconds in slot_seconds.items()
            }
        )
        .fillna({"agent": ""})
        .select("ip", inline(array(*grouping_structs)))
        .groupBy("ip", *dimensions)
        .count()
    )

    def count_if(condition: Column) -> Column:
        return when(condition, col("count"))

    per_minute, per_hour, per_day, per_agent = (
        count_if(col(name).isNotNull()) for name in dimensions
    )
    timestamped_rows = F.sum(per_day)
    total_rows = F.sum(per_agent)
    features = [
        total_rows,
        *(count(name) for name in dimensions),
        *(avg(counts) for counts in (per_minute, per_hour, per_day)),
        *(
            stddev_pop(counts) / avg(counts)
            for counts in (per_minute, per_hour, per_day)
        ),
        F.max(per_minute),
        try_divide(count("minute"), count("hour")),
        try_divide(count("hour"), count("day_no")),
        F.sum(count_if(is_night(col("hour"), HOUR))) / timestamped_rows,
        F.max(per_agent) / total_rows,
        *(
            F.sum(count_if(col("agent").rlike(pattern))) / total_rows
            for pattern in AGENT_FEATURE_PATTERNS.values()
        ),
    ]
    imputed_features = (zeroifnull(feature.cast("float")) for feature in features)
    return group_counts.groupBy("ip").agg(array(*imputed_features).alias("measures"))


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("measures"))


def _score_examples(
    examples: DataFrame, model: RandomForestClassificationModel
) -> DataFrame:
    """Add the bot probability as ``score``, or 0 if the model was trained without bot examples."""
    bot_probability = zeroifnull(get(vector_to_array("probability"), 1))
    return model.transform(_with_feature_vector(examples)).withColumn(
        "score", bot_probability
    )
