"""Tests for the CRF against brute-force enumeration of all tag paths."""

from itertools import pairwise, product

import numpy as np

from viewmart.llm import crf


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 2])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    tags, best_tags = rng.integers(0, 3, 11), []
    score_grad = np.zeros((11, 3))
    transition_grad = np.zeros((3, 3))
    for indices in filter(len, np.split(np.arange(11), np.cumsum(lengths))):
        paths = list(product(range(3), repeat=len(indices)))
        potentials = np.exp(
            [
                scores[indices, p].sum() + sum(transitions[s] for s in pairwise(p))
                for p in paths
            ]
        )
        best_tags += paths[potentials.argmax()]
        for path, weight in [
            *zip(paths, potentials / potentials.sum()),
            (tags[indices], -1),
        ]:
            score_grad[indices, path] += weight
            for transition in pairwise(path):
                transition_grad[transition] += weight
    assert crf.viterbi(scores, lengths, transitions).tolist() == best_tags
    actual = crf.gradients(scores, lengths, transitions, tags)
    assert np.allclose(actual[0], score_grad) and np.allclose(
        actual[1], transition_grad
    )
