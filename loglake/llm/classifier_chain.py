"""Classifier chains of sparse logistic regression models (Read et al., 2009).

Each category's model takes a text's word features and the probabilities of all earlier categories.
Training uses out-of-fold predictions (Wolpert, 1992), whose errors resemble those on unseen texts.
True labels or in-sample predictions would cause later models to overweight these inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loglake.llm.arrays import lengths_to_offsets
from loglake.llm.boosting import sigmoid
from loglake.llm.word_bags import NUM_FEATURES, NO_FEATURE, WordBags

# Maximum candidate features per model, ranked by association with its category.
_CANDIDATE_FEATURES = 500
_MIN_ENRICHMENT = 2.0
# A feature gets a nonzero weight only if it explains about as much as one word of one text.
_L1_PENALTY = 0.05
_ITERATIONS = 600


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression model for one category."""

    features: np.ndarray
    weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float

    def predict(
        self, bags: Sequence[WordBags], earlier_probs: np.ndarray
    ) -> np.ndarray:
        """Predict each text's probability, given a column of probabilities per earlier category."""
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[self.features] = self.weights
        word_scores = np.concatenate([batch.dot(weights) for batch in bags])
        return sigmoid(
            word_scores + earlier_probs @ self.earlier_weights + self.intercept
        )


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier per category, in the order in which they are applied."""

    links: dict[str, CategoryClassifier]

    def predict(self, bags: WordBags) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        probabilities = np.empty((bags.count, 0))
        for classifier in self.links.values():
            probabilities = np.column_stack(
                [probabilities, classifier.predict([bags], probabilities)]
            )
        return probabilities


def fit_chain(
    bags: Sequence[WordBags], labels: dict[str, np.ndarray], fold_ids: np.ndarray
) -> ClassifierChain:
    """Fit the categories in the order of ``labels``, whose values are 0, 1 or NaN for unknown."""
    classifiers = {}
    earlier_probs = np.empty((len(fold_ids), 0))
    for category, targets in labels.items():
        classifiers[category] = fit_category_classifier(bags, earlier_probs, targets)
        if len(classifiers) < len(labels):
            earlier_probs = np.column_stack(
                [
                    earlier_probs,
                    predict_out_of_fold(bags, earlier_probs, targets, fold_ids),
                ]
            )
    return ClassifierChain(classifiers)


def predict_out_of_fold(
    bags: Sequence[WordBags],
    earlier_probs: np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each text's probability with a model trained without the labels of its fold."""
    predictions = np.empty(len(fold_ids))
    for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
        classifier = fit_category_classifier(
            bags, earlier_probs, np.where(held_out, np.nan, targets)
        )
        predictions[held_out] = classifier.predict(bags, earlier_probs)[held_out]
    return predictions


def fit_category_classifier(
    bags: Sequence[WordBags], earlier_probs: np.ndarray, targets: np.ndarray
) -> CategoryClassifier:
    """Select features and fit their weights on the labelled texts."""
    batch_offsets = lengths_to_offsets(np.array([batch.count for batch in bags]))
    features = _select_enriched_features(bags, np.split(targets, batch_offsets[1:-1]))
    feature_to_column = np.full(NUM_FEATURES, -1, np.int16)
    feature_to_column[features] = np.arange(len(features))
    local_rows, columns, values = zip(
        *(batch.entries(feature_to_column) for batch in bags)
    )
    rows = np.concatenate(
        [indices + offset for indices, offset in zip(local_rows, batch_offsets)]
    )
    is_labelled = ~np.isnan(targets)
    design = _DesignMatrix(
        (is_labelled.cumsum() - 1)[rows[is_labelled[rows]]],
        np.concatenate(columns)[is_labelled[rows]].astype(int),
        np.concatenate(values)[is_labelled[rows]].astype(float),
        len(features),
        np.column_stack([earlier_probs[is_labelled], np.ones(is_labelled.sum())]),
    )
    weights, earlier_weights, [intercept] = np.split(
        _fit_l1_logistic(design, targets[is_labelled]), [len(features), -1]
    )
    return CategoryClassifier(
        features[weights != 0], weights[weights != 0], earlier_weights, intercept
    )


def _select_enriched_features(
    bags: Sequence[WordBags], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the features most overrepresented in positive texts relative to negative ones."""
    negative, positive = np.zeros((2, NUM_FEATURES), np.int32)
    for batch, batch_targets in zip(bags, targets):
        batch.count_features(batch_targets == 0, negative)
        batch.count_features(batch_targets == 1, positive)
    negative[NO_FEATURE] = positive[NO_FEATURE] = 0
    candidates = np.flatnonzero(positive)
    enrichment = (
        positive[candidates]
        / (negative[candidates] + 1)
        * (negative.sum() + 1)
        / (positive.sum() + 1)
    )
    candidates, enrichment = (
        array[enrichment >= _MIN_ENRICHMENT] for array in (candidates, enrichment)
    )
    order = np.argsort(-positive[candidates] * np.log(enrichment), kind="stable")
    return candidates[order[:_CANDIDATE_FEATURES]]


@dataclass(frozen=True)
class _DesignMatrix:
    """A matrix of ``width`` sparse columns in COO format, followed by a few dense columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(
            self.rows, self.values * weights.take(self.columns), len(self.dense)
        )
        return sparse + self.dense @ weights[self.width :]

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        sparse = np.bincount(
            self.columns, self.values * vector.take(self.rows), self.width
        )
        return np.concatenate([sparse, vector @ self.dense])


def _fit_l1_logistic(design: _DesignMatrix, targets: np.ndarray) -> np.ndarray:
    """Minimise L1-regularised logistic loss with FISTA (Beck and Teboulle).

    All entries are non-negative, so the row sums of the Gram matrix bound each weight's curvature.
    """
    weights = lookahead = np.zeros(design.width + design.dense.shape[1])
    step_size = 4 / (
        design.transposed_times(design.times(np.ones_like(weights))) + 1e-9
    )
    for iteration in range(_ITERATIONS):
        updated = lookahead + step_size * design.transposed_times(
            targets - sigmoid(design.times(lookahead))
        )
        updated -= np.clip(updated, -step_size * _L1_PENALTY, step_size * _L1_PENALTY)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights
