"""Training for the candidate span classifier: boosted trees, calibration and thresholds."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exists,
    explode_outer,
    lit,
    xxhash64,
)

from loglake.llm.boosting import BoostedTrees, fit_boosted_trees, sigmoid
from loglake.llm.pii.candidates import KINDS, find_candidates
from loglake.llm.pii.examples import generate_examples
from loglake.llm.pii.features import extract_span_features

# Threshold search grid. Spans below the minimum are too unlikely at any target precision.
_THRESHOLDS = np.linspace(0.3, 1.0, 71)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling coefficients and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def probability_sql(self, features: str) -> str:
        """Return a SQL expression for the calibrated probability given the array ``features``."""
        log_odds = (
            f"{self.slope:.17g}D * {self.trees.sql(features)} + {self.intercept:.17g}D"
        )
        return f"1 / (1 + exp(-({log_odds})))"

    def threshold(self, kind_index: Column) -> Column:
        """Return the minimum probability required to accept a span of the given kind."""
        return array(*map(lit, self.thresholds))[kind_index]


def fit_span_model(
    annotated_df: DataFrame, min_precision: float = 0.98, max_candidates: int = 100_000
) -> SpanModel:
    """Fit a model on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Only a deterministic sample of at most ``max_candidates`` candidates is collected to the driver.
    Candidates from a third of the texts are held out to calibrate the trees and to find the lowest
    threshold that achieves ``min_precision`` for each kind.
    """
    candidate = col("proposal")

    def matches_candidate(span: Column) -> Column:
        same_kind = (
            array_position(lit(list(KINDS)), span["kind"]) == candidate["kind"] + 1
        )
        return (
            same_kind
            & (span["start"] == candidate["start"])
            & (span["end"] == candidate["end"])
        )

    candidates = explode_outer(find_candidates(col("text"))).alias("proposal")
    sample = (
        annotated_df.dropna(subset=["text", "spans"])
        .select("spans", xxhash64("text").alias("draw"), candidates)
        .filter(~candidate["certain"])
        .orderBy("draw", candidate)
        .limit(max_candidates)
        .select(
            extract_span_features(candidate),
            exists("spans", matches_candidate),
            "proposal.kind",
            "draw",
        )
        .collect()
    )
    if not sample:
        raise ValueError("the annotated texts give no proposals to learn from")
    features, labels, kinds, text_hashes = map(np.array, zip(*sample))
    features = features.astype(float)
    held_out = text_hashes % 3 == 0
    trees = fit_boosted_trees(
        features[~held_out], labels[~held_out], trees=40, depth=5, feature_share=0.7
    )
    log_odds, labels, kinds = (
        trees.log_odds(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_platt_scaling(log_odds, labels)
    probabilities = sigmoid(slope * log_odds + intercept)
    thresholds = (
        _lowest_threshold(probabilities[kinds == i], labels[kinds == i], min_precision)
        for i in range(len(KINDS))
    )
    return SpanModel(trees, slope, intercept, tuple(thresholds))


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model fitted on synthetic examples. Takes a few seconds, once per session."""
    return fit_span_model(generate_examples(spark, 9000))


def fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map raw scores to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([log_odds, np.ones(len(log_odds))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return float(coefficients[0]), float(coefficients[1])


def _lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    selected = probabilities >= _THRESHOLDS[:, None]
    meets_precision = (selected & labels).sum(axis=1) >= min_precision * selected.sum(
        axis=1
    )
    return float(_THRESHOLDS[meets_precision].min(initial=1.0))
