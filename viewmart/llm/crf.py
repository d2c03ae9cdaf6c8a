"""Batched linear-chain conditional random fields (CRFs).

Sequences are concatenated: `scores` has a row per position and a column per tag, and `lengths`
gives the length of each sequence. `transitions[a, b]` is the score of moving from tag a to tag b.
"""

from collections.abc import Callable, Mapping

import numpy as np

Weights = Mapping[str, np.ndarray]


def _rows_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of the active sequences at each time step after the first."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts, start=1)]


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tag path for each sequence. Ties go to the lower tag."""
    steps = _rows_by_step(lengths)
    best_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.uint8)
    for rows in steps:
        path_scores = best_scores[rows - 1][:, None, :] + transitions.T
        backpointers[rows] = path_scores.argmax(axis=2)
        best_scores[rows] += path_scores.max(axis=2)
    tags = best_scores.argmax(axis=1)
    for rows in reversed(steps):
        tags[rows - 1] = backpointers[rows, tags[rows]]
    return tags


def gradients(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute negative log-likelihood gradients with respect to `scores` and `transitions`."""
    steps = _rows_by_step(lengths)
    probs = softmax(scores.astype(float))
    exp_trans = np.exp(transitions)
    forward = probs.copy()
    backward = np.ones_like(probs)
    for rows in steps:
        forward[rows] = _normalise_rows(forward[rows - 1] @ exp_trans * probs[rows])
    for rows in reversed(steps):
        backward[rows - 1] = _normalise_rows(
            (probs[rows] * backward[rows]) @ exp_trans.T
        )

    next_rows = np.concatenate([np.zeros(0, int), *steps])
    suffix_probs = probs[next_rows] * backward[next_rows]
    suffix_probs /= (forward[next_rows - 1] @ exp_trans * suffix_probs).sum(
        axis=1, keepdims=True
    )
    d_transitions = forward[next_rows - 1].T @ suffix_probs * exp_trans
    np.subtract.at(d_transitions, (tags[next_rows - 1], tags[next_rows]), 1)
    return (
        _normalise_rows(forward * backward) - np.eye(len(transitions))[tags],
        d_transitions,
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    return _normalise_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def optimise_adam(
    weights: Weights, grad_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update weights in place with Adam, decaying the learning rate to 0 over the second half."""
    moment1 = dict.fromkeys(weights, 0.0)
    moment2 = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        lr = (
            rate
            * min(1, 2 - 2 * step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grad_fn().items():
            moment1[name] = 0.9 * moment1[name] + 0.1 * grad
            moment2[name] = 0.99 * moment2[name] + 0.01 * grad**2
            weights[name][...] -= lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
