"""Classifier chains of sparse logistic models, based on Read et al., "Classifier chains for
multi-label classification" (2011)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 22

# Minimum G-test statistic for feature selection, corresponding to a p-value of about 0.0001.
_MIN_FEATURE_SCORE = 15.0
_MAX_FEATURES = 2048
_L1, _L2 = 0.1, 0.05
_GRADIENT_STEPS = 200


@dataclass(frozen=True)
class SparseFeatures:
    """Binary matrix of hashed features in COO format: row `rows[i]` has feature `columns[i]`."""

    count: int
    rows: np.ndarray
    columns: np.ndarray

    def slices(
        self, chunk_size: int = 2**21
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (rows, columns) chunks to limit memory, as NumPy upcasts them to index or count."""
        for start in range(0, len(self.rows) + 1, chunk_size):
            yield self.rows[start : start + chunk_size], self.columns[
                start : start + chunk_size
            ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression model for one category.

    `weights` holds the coefficients of the selected feature `columns`, and `earlier` holds the
    coefficients of the preceding categories in the chain.
    """

    columns: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def dense_weights(self) -> np.ndarray:
        dense = np.zeros(2**FEATURE_BITS, np.float32)
        dense[self.columns] = self.weights
        return dense

    def predict(
        self,
        features: SparseFeatures,
        previous_probs: np.ndarray,
        dense_weights: np.ndarray,
    ) -> np.ndarray:
        chunks = features.slices()
        feature_logits = sum(
            np.bincount(rows, dense_weights[columns], features.count)
            for rows, columns in chunks
        )
        return _sigmoid(feature_logits + previous_probs @ self.earlier + self.bias)


def fit_chain(
    features: SparseFeatures, labels: np.ndarray, folds: np.ndarray
) -> list[CategoryClassifier]:
    """Fit one classifier per column of `labels`, where NaN marks a missing label.

    Each classifier also takes the probabilities of the preceding categories as features. Training
    uses out-of-fold predictions for these, so their errors resemble those on unseen data.
    """
    classifiers = []
    previous_probs = np.empty((features.count, 0))
    for position, category_labels in enumerate(labels.T, 1):
        classifiers.append(
            _fit_logistic_regression(features, previous_probs, category_labels)
        )
        if position < labels.shape[1]:
            previous_probs = np.column_stack(
                [
                    previous_probs,
                    predict_out_of_fold(
                        features, previous_probs, category_labels, folds
                    ),
                ]
            )
    return classifiers


def predict_out_of_fold(
    features: SparseFeatures,
    previous_probs: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each row's probability using a model trained without the labels of its fold."""
    probabilities = np.zeros(features.count)
    for fold in np.unique(folds):
        is_held_out = folds == fold
        classifier = _fit_logistic_regression(
            features, previous_probs, np.where(is_held_out, np.nan, labels)
        )
        probabilities[is_held_out] = classifier.predict(
            features, previous_probs, classifier.dense_weights()
        )[is_held_out]
    return probabilities


def predict_chain(
    classifiers: Sequence[CategoryClassifier],
    dense_weights: Sequence[np.ndarray],
    features: SparseFeatures,
) -> np.ndarray:
    """Return one probability column per classifier, given each classifier's `dense_weights`."""
    probabilities = np.empty((features.count, 0))
    for classifier, weights in zip(classifiers, dense_weights):
        probabilities = np.column_stack(
            [probabilities, classifier.predict(features, probabilities, weights)]
        )
    return probabilities


def _select_features(features: SparseFeatures, labels: np.ndarray) -> np.ndarray:
    """Select features that are significantly more frequent in the minority class (G-test)."""
    minority_class = int((labels == 1).sum() <= (labels == 0).sum())
    class_masks = [labels == minority_class, labels == 1 - minority_class]
    class_sizes = np.array([mask.sum() for mask in class_masks])[:, None]
    if not class_sizes.all():
        return np.empty(0, np.int64)
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for rows, columns in features.slices():
        for class_counts, mask in zip(counts, class_masks):
            class_counts += np.bincount(columns[mask[rows]], minlength=2**FEATURE_BITS)
    columns = np.flatnonzero(counts[0])
    feature_counts = counts[:, columns]
    observed = np.array([feature_counts, class_sizes - feature_counts])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    g_scores = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )
    frequencies = feature_counts / class_sizes
    g_scores[frequencies[0] < 3 * frequencies[1]] = 0
    top_indices = np.argsort(-g_scores, kind="stable")[:_MAX_FEATURES]
    return columns[top_indices[g_scores[top_indices] >= _MIN_FEATURE_SCORE]]


def _fit_logistic_regression(
    features: SparseFeatures, previous_probs: np.ndarray, labels: np.ndarray
) -> CategoryClassifier:
    """Fit an elastic-net logistic regression using accelerated proximal gradient descent."""
    is_labeled = ~np.isnan(labels)
    targets = np.nan_to_num(labels)
    selected_columns = _select_features(features, labels)
    column_index = np.full(2**FEATURE_BITS, -1, np.int16)
    column_index[selected_columns] = np.arange(len(selected_columns))
    chunks = features.slices()
    entry_mask = np.concatenate(
        [(column_index[columns] >= 0) & is_labeled[rows] for rows, columns in chunks]
    )
    rows = features.rows[entry_mask].astype(int)
    columns = column_index[features.columns[entry_mask]].astype(int)
    dense_features = np.column_stack([previous_probs, np.ones(features.count)])
    num_sparse = len(selected_columns)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, weights[columns], features.count)
            + dense_features @ weights[num_sparse:]
        )

    def compute_gradient(residuals: np.ndarray) -> np.ndarray:
        residuals = residuals * is_labeled
        return np.concatenate(
            [
                np.bincount(columns, residuals[rows], num_sparse),
                residuals @ dense_features,
            ]
        )

    weights = np.zeros(num_sparse + dense_features.shape[1])
    # The Hessian's row sums bound the curvature, so these step sizes are stable.
    step_size = 1 / (compute_gradient(compute_logits(weights + 1)) / 4 + _L2)
    l1_threshold = step_size * _L1 * (np.arange(len(weights)) < num_sparse)
    weights[-1] = np.log(
        (targets.sum() + 0.5) / (is_labeled.sum() - targets.sum() + 0.5)
    )
    lookahead = weights
    for iteration in range(_GRADIENT_STEPS):
        updated = lookahead - step_size * (
            compute_gradient(_sigmoid(compute_logits(lookahead)) - targets)
            + _L2 * lookahead
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - l1_threshold, 0)
        lookahead, weights = (
            updated + iteration / (iteration + 3) * (updated - weights),
            updated,
        )
    nonzero = np.flatnonzero(weights[:num_sparse])
    return CategoryClassifier(
        selected_columns[nonzero],
        weights[nonzero],
        weights[num_sparse:-1],
        float(weights[-1]),
    )
