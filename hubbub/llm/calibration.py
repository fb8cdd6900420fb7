"""Calibrate classifier probabilities and decision thresholds on held-out examples."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes cross-entropy against `labels`, or 1 if there are no examples.

    Label smoothing adds one pseudo-observation, so a small, perfectly classified sample does not cause overconfidence.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(1 / 8, 8, 49), key=loss))


def fit_threshold(
    scores: np.ndarray,
    is_correct: np.ndarray,
    precision: float,
    min_threshold: float = 0.5,
) -> float:
    """Return the lowest threshold, at least `min_threshold`, at which accepted examples reach the target `precision`.

    Returns 1 if no threshold reaches it.
    """
    order = np.argsort(scores)
    sorted_scores = scores[order]
    correct_suffix_sums = np.append(np.cumsum(is_correct[order][::-1])[::-1], 0)
    thresholds = np.append(min_threshold, sorted_scores[sorted_scores > min_threshold])
    num_rejected = np.searchsorted(sorted_scores, thresholds)
    return float(
        thresholds[
            correct_suffix_sums[num_rejected]
            >= precision * (len(sorted_scores) - num_rejected)
        ].min(initial=1.0)
    )
