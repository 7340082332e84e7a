"""One-versus-one linear support vector machines on sparse examples."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

Example = tuple[np.ndarray, np.ndarray]

# Log-odds per unit of margin: an example on the margin has a pairwise probability of 95%.
_ODDS_SLOPE = 3.0


def fit_svm(
    positives: Sequence[Example],
    negatives: Sequence[Example],
    n_features: int,
    cost: float = 1.0,
    max_epochs: int = 20,
) -> np.ndarray:
    """Fit weights with squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).

    Class weights are balanced. There is no intercept, so an example that resembles neither class
    has a margin near zero.
    """
    examples = [*positives, *negatives]
    labels = [1.0] * len(positives) + [-1.0] * len(negatives)
    class_counts = {1.0: len(positives), -1.0: len(negatives)}
    weights = np.zeros(n_features, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        largest_step = 0.0
        for row in rng.permutation(len(examples)).tolist():
            (indices, values), label = examples[row], labels[row]
            ridge = class_counts[label] / (cost * len(examples))
            gradient = (
                label * float(weights.take(indices) @ values) - 1 + ridge * duals[row]
            )
            if gradient < 0 or duals[row]:
                step = max(-gradient / (float(values @ values) + ridge), -duals[row])
                duals[row] += step
                weights[indices] += step * label * values
                largest_step = max(largest_step, abs(step))
        if largest_step < 0.05:
            break
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """One binary SVM per pair of ``classes``, in ``itertools.combinations`` order."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: dict[str, list[Example]], n_features: int) -> Self:
        """Train on the examples of each class. No SVM is fitted if there is only one class."""
        classes = tuple(sorted(examples))
        pair_weights = [
            fit_svm(examples[positive_class], examples[negative_class], n_features)
            for positive_class, negative_class in combinations(classes, 2)
        ]
        return cls(
            classes, np.reshape(pair_weights, (-1, n_features)).T.astype(np.float64)
        )

    def predict(self, examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's most probable class (the first on a tie) and its probability."""
        margins = np.zeros((len(examples), len(self.classes), len(self.classes)))
        positive_idx, negative_idx = np.triu_indices(len(self.classes), 1)
        for row, (indices, values) in enumerate(examples):
            margins[row, positive_idx, negative_idx] = values @ self.weights.take(
                indices, 0
            )
        margins -= margins.transpose(0, 2, 1).copy()
        # Pairwise coupling (Price et al., 1994): sum the odds against a class over all its pairs.
        probs = 1 / np.exp(-_ODDS_SLOPE * margins).sum(2)
        return np.array(self.classes, object)[probs.argmax(1)], probs.max(
            1
        ) / probs.sum(1)
