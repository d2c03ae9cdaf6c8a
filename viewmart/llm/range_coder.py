"""Token file block format: token ids compressed with an adaptive, context-mixing range coder.

A block is split into lanes of up to 1,024 consecutive ids. Each lane has its own range coder, but
all lanes share one model and advance in lockstep, so each step is a few vectorized operations. The
model is reset for every block, so blocks can be decoded and verified independently.

Layout (little-endian): "VMR1"; the vocabulary size, id count and CRC-32 of the ids, as 32-bit
integers; a 16-bit word count per lane; the lanes' 32-bit words; a CRC-32 of all preceding bytes.
"""

import struct
from math import ceil
from zlib import crc32

import numpy as np

MAX_VOCABULARY = 1 << 19

_HEADER = struct.Struct("<4sIII")
_MAGIC = b"VMR1"
_IDS_PER_LANE = 1_024

_COUNT_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _COUNT_BITS + _WEIGHT_BITS
_WORD = 1 << 32

_PAIR_SLOTS, _PAIR_STRIDE = 1 << 18, 40_503
_TRUST_BITS = 4
_MAX_TRUST = (1 << _TRUST_BITS) - 1
_TRUST_GAIN = 4
_WEIGHING_STEPS, _REFRESH_STEPS = 16, 256


class CorruptBlockError(ValueError):
    """Raised when a token block fails an integrity check."""


class _ContextMixingModel:
    """Predicts each lane's next id as a weighted sum of three models, using integer arithmetic.

    Order 0 uses the frequencies of the ids seen so far. Orders 1 and 2 each predict a single id
    from the previous one or two, with a confidence counter (`_trust`) that rises on hits and falls
    on misses. Mixing weights are learned per pair of confidence values, from each order's share of
    the probability assigned to the observed ids.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self._vocabulary = vocab_size
        self._steps = 0
        self._recent = []
        self._counts = np.zeros(vocab_size, np.int64)
        self._followers = np.zeros(vocab_size + _PAIR_SLOTS, np.int32)
        self._contexts = np.array([[0], [vocab_size]]).repeat(num_lanes, axis=1)
        self._credit = np.zeros((2, 1 << 2 * _TRUST_BITS), np.int64)
        self._occasions = np.zeros(1 << 2 * _TRUST_BITS, np.int64)
        self._refresh()
        self._predict()

    def _refresh(self) -> None:
        """Recompute the frequency table and mixing weights from the accumulated statistics."""
        remaining_mass = (1 << _COUNT_BITS) - self._vocabulary
        smoothed = self._counts * 64 + 1
        self._frequency = (1 + smoothed * remaining_mass // smoothed.sum()).astype(
            np.int32
        )
        self._below = np.cumsum(self._frequency, dtype=np.int32) - self._frequency
        self._id_at = None
        weights = 1 + (self._credit + 16) * 63 // (64 * (self._occasions + 1))
        self._masses = (weights << _COUNT_BITS).astype(np.int32)
        self._credit, self._occasions = self._credit // 4, (self._occasions + 3) // 4

    def _predict(self) -> None:
        entries = self._followers.take(self._contexts)
        self._guess, self._trust = entries >> _TRUST_BITS, entries & _MAX_TRUST
        self._state = (self._trust[0] << _TRUST_BITS | self._trust[1]).astype(np.intp)
        self._mass = self._masses.take(self._state, axis=1)
        self._scale = (1 << _WEIGHT_BITS) - (
            (self._mass[0] + self._mass[1]) >> _COUNT_BITS
        )

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point.

        The probability mass of a prediction sits at the start of the predicted id's interval.
        """
        if self._id_at is None:
            all_ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._id_at = np.repeat(all_ids, self._frequency)
        starts = self._scale * self._below.take(self._guess)
        is_order2_first = self._guess[1] < self._guess[0]
        starts[0] += self._mass[1] * is_order2_first
        starts[1] += self._mass[0] * ~is_order2_first
        mass_below = np.minimum(np.maximum(points - starts, 0), self._mass)
        order0_points = ((points - mass_below[0] - mass_below[1]) / self._scale).astype(
            np.intp
        )
        return self._id_at.take(order0_points, mode="clip").astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, and update the model with the ids."""
        indices = ids.astype(np.intp)
        is_hit = self._guess == ids
        mass_below = self._mass * (self._guess < ids)
        hit_mass = self._mass * is_hit
        start = self._scale * self._below.take(indices) + mass_below[0] + mass_below[1]
        width = self._scale * self._frequency.take(indices) + hit_mass[0] + hit_mass[1]

        confidence = np.minimum(
            self._trust + is_hit * np.int32(_TRUST_GAIN + 1) - 1, _MAX_TRUST
        )
        # -1 where confidence went negative: the observed id replaces the prediction, at confidence 0.
        reset_mask = confidence >> 31
        predicted = self._guess ^ (self._guess ^ ids) & reset_mask
        self._followers[self._contexts.ravel()] = (
            predicted << _TRUST_BITS | confidence - reset_mask
        ).ravel()
        pair_hashes = self._contexts[0] * _PAIR_STRIDE + indices
        self._contexts[1] = self._vocabulary + (pair_hashes & (_PAIR_SLOTS - 1))
        self._contexts[0] = indices
        self._learn(indices, hit_mass, width)
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _learn(self, ids: np.ndarray, hit_mass: np.ndarray, width: np.ndarray) -> None:
        """Update frequencies and weights at increasing intervals, since they converge quickly."""
        self._steps += 1
        self._recent.append(ids)
        should_refresh = (
            self._steps.bit_count() == 1 or self._steps % _REFRESH_STEPS == 0
        )
        if should_refresh or self._steps % _WEIGHING_STEPS == 0:
            np.add.at(self._occasions, self._state, 1)
            for credit, mass in zip(self._credit, hit_mass.astype(np.int64)):
                np.add.at(credit, self._state, (mass << _WEIGHT_BITS) // width)
        if should_refresh:
            self._counts += np.bincount(
                np.concatenate(self._recent), minlength=self._vocabulary
            )
            self._recent.clear()
            self._refresh()


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(ceil(num_ids / _IDS_PER_LANE), 1)
    return num_lanes, ceil(num_ids / num_lanes)


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode token ids as one compressed block. All ids must be in `[0, vocab_size)`."""
    if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCABULARY}."
        )
    num_lanes, num_steps = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T
    )
    model = _ContextMixingModel(vocab_size, num_lanes)
    words = np.zeros((num_steps + 2, num_lanes), np.uint32)
    low, span = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, _WORD * _WORD - 1, np.uint64
    )
    flat_words = words.ravel()
    cursor = np.arange(num_lanes)

    def emit_words(lanes: np.ndarray) -> None:
        lane_low, pos = low[lanes], cursor[lanes]
        flat_words[pos] = lane_low >> 32
        cursor[lanes], low[lanes], span[lanes] = (
            pos + num_lanes,
            lane_low << 32,
            span[lanes] << 32,
        )

    for step_ids in ids_by_step.astype(np.int32, order="C"):
        start, width = model.advance(step_ids)
        span >>= _TOTAL_BITS
        start *= span
        span *= width
        low += start
        carry_pos = cursor[low < start]
        while len(carry_pos):
            carry_pos -= num_lanes
            flat_words[carry_pos] += 1
            carry_pos = carry_pos[flat_words[carry_pos] == 0]
        emit_words(np.flatnonzero(span < _WORD))
    emit_words(np.arange(num_lanes))
    emit_words(np.arange(num_lanes))

    lane_sizes = cursor // num_lanes
    body = words.T[np.arange(num_steps + 2) < lane_sizes[:, None]].astype("<u4")
    header = _HEADER.pack(_MAGIC, vocab_size, len(ids), crc32(ids.astype("<u4")))
    block = header + lane_sizes.astype("<u2").tobytes() + body.tobytes()
    return block + crc32(block).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into uint32 token ids. Raises `CorruptBlockError` on a checksum mismatch."""
    if block[:4] != _MAGIC or crc32(block[:-4]) != int.from_bytes(block[-4:], "little"):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum."
        )
    _, vocab_size, num_ids, checksum = _HEADER.unpack_from(block)
    num_lanes, num_steps = _lane_shape(num_ids)
    lane_sizes = np.frombuffer(block, "<u2", num_lanes, _HEADER.size).astype(np.intp)
    words = np.frombuffer(
        block, "<u4", lane_sizes.sum(), _HEADER.size + 2 * num_lanes
    ).astype(np.uint64)
    cursor = np.cumsum(lane_sizes) - lane_sizes + 2
    code = words[cursor - 2] << 32 | words[cursor - 1]
    model = _ContextMixingModel(vocab_size, num_lanes)
    span = np.full(num_lanes, _WORD * _WORD - 1, np.uint64)

    ids_by_step = np.empty((num_steps, num_lanes), "<u4")
    for step in range(num_steps):
        span >>= _TOTAL_BITS
        ids_by_step[step] = step_ids = model.ids_at((code // span).astype(np.int32))
        start, width = model.advance(step_ids)
        code -= start * span
        span *= width
        refill_lanes = np.flatnonzero(span < _WORD)
        pos = cursor[refill_lanes]
        code[refill_lanes] = code[refill_lanes] << 32 | words[pos]
        cursor[refill_lanes], span[refill_lanes] = pos + 1, span[refill_lanes] << 32
    ids = ids_by_step.T.ravel()[:num_ids]
    if crc32(ids) != checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum.")
    return ids
