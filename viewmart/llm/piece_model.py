"""Tokenize text with a SentencePiece model using a streaming Viterbi search.

For a unigram model, a path's score is the sum of its pieces' log-probabilities. BPE scores are only
merge ranks, so maximising their sum does not reproduce the BPE output. However, a sequence is a
valid BPE tokenization if and only if every adjacent pair is valid on its own (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). For BPE the search therefore allows only valid pairs,
which leaves one path to every boundary. Both model types produce the ids they were trained with.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise
from math import inf

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece model protobuf schema.
_PIECE, _TRAINER = 1, 2
_TYPE = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 1 << 19


@dataclass(slots=True, eq=False)
class _Boundary:
    """A Viterbi lattice node at a character boundary, with the last piece of the best path to it."""

    position: int
    score: float
    piece: str
    previous: "_Boundary | None"


class SentencePieceModel:
    """A unigram or BPE model without user-defined symbols.

    The `sentencepiece` library only loads the model and normalises text; it does not encode or decode.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        fields = list(_fields(model.serialized_model_proto()))
        piece_types = [
            dict(_fields(value)).get(_TYPE, _NORMAL)
            for key, value in fields
            if key == _PIECE
        ]
        trainer_spec = dict(
            _fields(b"".join(value for key, value in fields if key == _TRAINER))
        )
        model_type = trainer_spec.get(_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user symbols are supported."
            )

        pieces = model.id_to_piece(list(range(len(piece_types))))
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._byte_ids = [
            piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _BYTE
        ]
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._merges_to) if model_type == _BPE else None
        )
        self._trie: dict = {}
        for piece in self._ids:
            reduce(lambda node, char: node.setdefault(char, {}), piece, self._trie)[
                ""
            ] = piece

        self.unknown_id: int = model.unk_id()
        self.normalize = model.normalize
        self.adds_space: bool = model.normalize("a").startswith(SPACE_MARK)
        self.surfaces: list[bytes] = list(map(_decode_piece, pieces, piece_types))

    def spanned_pairs(self) -> np.ndarray:
        """Return a 256x256 mask of byte pairs that can be adjacent in a piece or UTF-8 character."""
        pair_mask = np.zeros((256, 256), bool)
        pair_mask[:, 0x80:0xC0] = True
        for left, right in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            pair_mask[left, right] = True
        return pair_mask

    def stream(self, chars: Iterable[str]) -> Iterator[int]:
        """Yield token ids for normalised characters as soon as later input cannot change them.

        A boundary stays in the window while a piece starting there can still be extended, so the
        window is bounded by the longest piece. Once the best paths to all boundaries in the window
        share a common ancestor, everything before that ancestor is emitted and released.
        """
        committed = current = _Boundary(0, 0.0, "", None)
        window = [(self._trie, current)]
        for char in chars:
            window = [(node[char], start) for node, start in window if char in node]
            current = self._best_step(window, current, char)
            window.append((self._trie, current))
            if window[0][1] is not committed:
                common_ancestor = reduce(
                    _find_common_ancestor, [start for _, start in window]
                )
                yield from self._commit(common_ancestor)
                committed = common_ancestor
        yield from self._commit(current)

    def _best_step(
        self, window: list[tuple[dict, _Boundary]], previous: _Boundary, char: str
    ) -> _Boundary:
        """Return the best path after consuming `char`. Ties prefer the longer final piece."""
        candidates = [(node[""], start) for node, start in window if "" in node]
        if char not in self._ids:
            candidates.append((char, previous))
        best = _Boundary(previous.position + 1, -inf, char, previous)
        for piece, start in candidates:
            if self._may_follow is None:
                score = start.score + self._scores.get(piece, self._unknown_score)
                if score > best.score:
                    best.score, best.piece, best.previous = score, piece, start
            elif start is previous or self._may_follow(start.piece, piece):
                best.score, best.piece, best.previous = 0.0, piece, start
                break
        return best

    def _merges_to(self, first: str, second: str) -> bool:
        """Return whether applying BPE merges in rank order to `first + second` yields that pair."""
        symbols = list(first + second)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([first, second] if first else [second])

    def _commit(self, end: _Boundary) -> list[int]:
        ids, boundary = [], end
        while boundary.previous:
            if boundary.piece in self._ids or not self._byte_ids:
                ids.append(self._ids.get(boundary.piece, self.unknown_id))
            else:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(boundary.piece.encode())
                )
            boundary = boundary.previous
        end.previous = None
        return ids[::-1]


def _find_common_ancestor(one: _Boundary, other: _Boundary) -> _Boundary:
    while one is not other:
        if one.position > other.position:
            one = one.previous
        else:
            other = other.previous
    return one


def _decode_piece(piece: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {_UNKNOWN: " ⁇ ", _CONTROL: ""}
        .get(kind, piece)
        .replace(SPACE_MARK, " ")
        .encode()
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : (pos := pos + size)]
