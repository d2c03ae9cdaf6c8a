"""A character-level BiLSTM-CRF tagger that labels spans of text.

Tags use BIO encoding: 0 is outside any span and, for kind index k, 2k + 1 is B and 2k + 2 is I.
Text windows are batched along the last array axis, so each time step processes all of them.

The LSTM uses hard sigmoid gates and softsign activations. These need only basic arithmetic, which
is fast on any CPU, whereas tanh would dominate the runtime on CPUs without wide SIMD units.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from viewmart.llm import crf
from viewmart.llm.batches import lengths_to_offsets

HIDDEN_SIZE = 16
TRAINING_STEPS = 1_100

# Only the middle of a window is scored. The margins overlap adjacent windows to provide context.
_MIDDLE, _MARGIN = 384, 32
_WINDOW_BATCH_SIZE = 384
_TRAINING_WIDTH, _TRAINING_WINDOWS = 64, 48
_EMBEDDING_DIM = 8
_MAX_TRANSITION = 1.5
# Keep gates above zero so cell states do not decay into subnormals, which are slow to multiply.
_SHUT, _OPEN = np.float32(2**-16), np.float32(1)

# The vocabulary is ASCII, with one symbol for all digits, one for whitespace and 127 for non-ASCII.
_BLANK, _FOREIGN = ord(" "), 127
_SYMBOL_TABLE = np.maximum(np.arange(_FOREIGN + 1, dtype=np.uint8), _BLANK)
_SYMBOL_TABLE[ord("0") : ord("9") + 1] = ord("0")


class Span(NamedTuple):
    """A labelled character range from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM-CRF model and the span kinds it predicts."""

    kinds: Sequence[str]
    weights: crf.Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts in the batch.

        Characters are scored in overlapping windows and decoded as a single Viterbi path over the
        full text, so a span may cross any number of windows.
        """
        offsets = lengths_to_offsets(
            [(len(text) // _MIDDLE + 1) * _MIDDLE for text in texts]
        )
        positions, scores = self._contested(
            window for text in texts for window in _make_windows(text)
        )
        text_ids = np.searchsorted(offsets, positions, side="right") - 1
        is_text = (
            positions - offsets[text_ids]
            < np.array([len(text) for text in texts], int)[text_ids]
        )
        positions, tags = positions[is_text], self._decode(
            positions[is_text], scores[is_text]
        )
        positions = positions[tags > 0]
        text_ids = text_ids[is_text][tags > 0]
        tags = tags[tags > 0]

        kind_ids = (tags - 1) // 2
        is_adjacent = np.diff(positions, prepend=-2) == 1
        is_start = (tags % 2 == 1) | ~is_adjacent | (np.diff(kind_ids, prepend=0) != 0)
        span_starts = np.flatnonzero(is_start)
        spans = [[] for _ in texts]
        for idx, length in zip(
            span_starts, np.diff(span_starts, append=len(tags)).tolist()
        ):
            start = int(positions[idx] - offsets[text_ids[idx]])
            spans[text_ids[idx]].append(
                Span(self.kinds[kind_ids[idx]], start, start + length)
            )
        return spans

    def _contested(
        self, windows: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and emission scores of characters that may belong to a span.

        A position is pruned if tag 0 outscores every other tag by more than the transitions could
        offset, because the best path is then guaranteed to use tag 0.
        """
        transitions = self.weights["transitions"]
        two_step_scores = transitions[:, :, None] + transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, :1]).max(axis=(0, 2))[1:, None]
        positions = [np.zeros(0, int)]
        scores = [np.zeros((0, len(transitions)))]
        for batch_idx, batch in enumerate(batched(windows, _WINDOW_BATCH_SIZE)):
            middle = _scores(self.weights, np.stack(batch, axis=1))[_MARGIN:-_MARGIN]
            window, step = np.nonzero(
                ((middle[:, 1:] + max_gain).max(axis=1) >= middle[:, 0]).T
            )
            positions.append((batch_idx * _WINDOW_BATCH_SIZE + window) * _MIDDLE + step)
            scores.append(middle[step, :, window])
        return np.concatenate(positions), np.concatenate(scores)

    def _decode(self, positions: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Viterbi-decode each run of consecutive positions, assuming tag 0 on both sides."""
        transitions = self.weights["transitions"]
        run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        lengths = np.diff(run_starts, append=len(positions))
        scores[run_starts] += transitions[0]
        scores[run_starts + lengths - 1] += transitions[:, 0]
        return crf.viterbi(scores, lengths, transitions)


def _encode_chars(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), mode="clip"
    )


def _make_windows(text: str) -> np.ndarray:
    padded = np.full(
        (len(text) // _MIDDLE + 1) * _MIDDLE + 2 * _MARGIN, _BLANK, np.uint8
    )
    padded[_MARGIN : _MARGIN + len(text)] = _encode_chars(text)
    return sliding_window_view(padded, _MIDDLE + 2 * _MARGIN)[::_MIDDLE]


def _softsign(values: np.ndarray) -> np.ndarray:
    divisor = np.abs(values)
    divisor += 1
    return np.divide(values, divisor, out=divisor)


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activation)) ** 2


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * ((_SHUT < gate) & (gate < _OPEN))


def _scores(
    weights: crf.Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass from symbols (step, window) to emission scores (step, tag, window).

    Both directions run together. If given, `cache` collects each step's activations for backprop.
    """
    (seq_len, batch_size), hidden = symbols.shape, weights["output"].shape[2]
    inputs = np.zeros((2, weights["gates"].shape[2], batch_size), np.float32)
    inputs[:, -1] = 1
    cell = np.zeros((2, hidden, batch_size), np.float32)
    scores = np.tile(weights["bias"][:, None], (seq_len, 1, batch_size))
    # A hard sigmoid is (x + 1) / 2, clipped. Fold the shift and scale into the weights up front.
    gate_weights = weights["gates"].copy()
    gate_weights[:, : 3 * hidden, -1] += 1
    gate_weights[:, : 3 * hidden] *= 0.5
    for step in range(seq_len):
        for direction, pos in enumerate((step, ~step)):
            weights["embedding"].take(
                symbols[pos], 1, inputs[direction, hidden:-1], mode="clip"
            )
        gates = (gate_weights @ inputs).reshape(2, 4, hidden, batch_size).swapaxes(0, 1)
        in_gate, forget_gate, out_gate = gates[:3].clip(_SHUT, _OPEN, out=gates[:3])
        candidate = _softsign(gates[3])
        prev_cell = cell
        cell = forget_gate * cell + in_gate * candidate
        cell_act = _softsign(cell)
        if cache is not None:
            cache.append(
                (
                    inputs.copy(),
                    in_gate,
                    forget_gate,
                    out_gate,
                    candidate,
                    prev_cell,
                    cell_act,
                )
            )
        logits = weights["output"] @ np.multiply(
            out_gate, cell_act, out=inputs[:, :hidden]
        )
        scores[step] += logits[0]
        scores[~step] += logits[1]
    return scores


def _compute_gradient(
    weights: crf.Weights, symbols: np.ndarray, tags: np.ndarray
) -> crf.Weights:
    """Backpropagate the CRF loss plus a per-character cross-entropy that sharpens the scores."""
    cache, (seq_len, batch_size), hidden = [], symbols.shape, weights["output"].shape[2]
    scores = (
        _scores(weights, symbols, cache)
        .transpose(2, 0, 1)
        .reshape(seq_len * batch_size, -1)
    )
    tags = tags.T.ravel()
    d_scores, d_transitions = crf.gradients(
        scores, np.full(batch_size, seq_len), weights["transitions"], tags
    )
    d_scores += crf.softmax(scores) - np.eye(scores.shape[1])[tags]
    d_scores = (
        d_scores.astype(np.float32).reshape(batch_size, seq_len, -1).transpose(1, 2, 0)
    )
    d_logits = np.stack([d_scores, d_scores[::-1]], axis=1)

    inputs, in_gate, forget_gate, out_gate, candidate, prev_cell, cell_act = map(
        np.stack, zip(*cache)
    )
    local_grads = [
        _gate_derivative(in_gate) * candidate,
        _gate_derivative(forget_gate) * prev_cell,
        _gate_derivative(out_gate) * cell_act,
        _softsign_derivative(candidate) * in_gate,
    ]
    d_gates = np.concatenate(local_grads, axis=2)
    dh_dc = out_gate * _softsign_derivative(cell_act)
    d_lstm_out = weights["output"].swapaxes(1, 2) @ d_logits
    d_inputs = np.zeros((seq_len + 1, *inputs.shape[1:]), np.float32)
    d_cell = 0
    for step in reversed(range(seq_len)):
        d_hidden = d_lstm_out[step] + d_inputs[step + 1, :, :hidden]
        d_cell = d_cell + d_hidden * dh_dc[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        np.matmul(weights["gates"].swapaxes(1, 2), d_gates[step], out=d_inputs[step])
        d_cell *= forget_gate[step]

    d_embedded = d_inputs[:seq_len, :, hidden:-1]
    d_symbols = (
        (d_embedded[:, 0] + d_embedded[::-1, 1])
        .swapaxes(0, 1)
        .reshape(_EMBEDDING_DIM, -1)
    )
    return {
        "embedding": np.array(
            [np.bincount(symbols.ravel(), row, len(_SYMBOL_TABLE)) for row in d_symbols]
        ),
        "gates": (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
        "output": (d_logits @ (out_gate * cell_act).swapaxes(2, 3)).sum(axis=0),
        "bias": d_scores.sum(axis=(0, 2)),
        "transitions": d_transitions,
    }


def _init_weights(tags: int, hidden: int, random: np.random.Generator) -> crf.Weights:
    """Initialise weights, with similar letter embeddings so rare letters behave like the rest."""
    embedding = random.normal(0, 1, (_EMBEDDING_DIM, len(_SYMBOL_TABLE)))
    is_letter = [
        chr(symbol).isalpha() or symbol == _FOREIGN
        for symbol in range(len(_SYMBOL_TABLE))
    ]
    embedding[:, is_letter] = embedding[:, [ord("a")]] + 0.1 * embedding[:, is_letter]
    gates = random.normal(0, 0.15, (2, 4 * hidden, hidden + _EMBEDDING_DIM + 1))
    gates[:, hidden : 2 * hidden, -1] = 1
    weights = {
        "embedding": embedding,
        "gates": gates,
        "output": random.normal(0, 0.2, (2, tags, hidden)),
        "bias": np.zeros(tags),
        "transitions": np.zeros((tags, tags)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    hidden: int = HIDDEN_SIZE,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on random windows of labelled texts, deterministically for a given seed."""
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
    if not kinds:
        raise ValueError("The examples have no spans to learn from.")
    symbols = _encode_chars(" ".join(text for text, _ in examples) + " ")
    tags = np.zeros(len(symbols), int)
    span_bounds = np.tile(np.arange(len(symbols)), (2, 1))
    for offset, (_, spans) in zip(
        lengths_to_offsets([len(text) + 1 for text, _ in examples]), examples
    ):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= 1
            if end - start <= _TRAINING_WIDTH // 2:
                span_bounds[:, offset + start : offset + end] = [
                    [offset + start],
                    [offset + end - 1],
                ]

    random = np.random.default_rng(seed)
    weights = _init_weights(2 * len(kinds) + 1, hidden, random)

    def compute_batch_gradient() -> crf.Weights:
        weights["transitions"].clip(
            -_MAX_TRANSITION, _MAX_TRANSITION, out=weights["transitions"]
        )
        positions = np.arange(_TRAINING_WIDTH)[:, None] + random.choice(
            len(tags), _TRAINING_WINDOWS
        )
        # Mask spans truncated by the window so the model does not learn partial patterns.
        first, last = span_bounds.take(positions, axis=1, mode="clip")
        is_complete = (first >= positions[0]) & (last <= positions[-1])
        masked = np.where(is_complete, symbols.take(positions, mode="clip"), _BLANK)
        return _compute_gradient(
            weights, masked, tags.take(positions, mode="clip") * is_complete
        )

    crf.optimise_adam(weights, compute_batch_gradient, steps, rate=0.03)
    return Tagger(kinds, weights)
