"""Cached tokenization that encodes each distinct text segment once.

Tokenizers have boundaries that no token spans, and the segments between them repeat heavily. Each
batch is split at those boundaries, only segments missing from the worker's cache are encoded, and
the token ids are reassembled per text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewmart.llm.batches import to_binary_array, to_byte_buffers, chunk_texts

ID_LIST_TYPE = pa.list_(pa.int32())

_CHUNK_BYTES = 4 << 20
_ENCODE_BYTES = 4 << 10
_MAX_CACHE_BYTES = 40 << 20


class SegmentEncoder:
    """Encodes texts as token ids, using a bounded segment cache that never affects the result.

    `cuts` takes UTF-8 bytes and returns, for each byte after the first, whether a segment may start
    there. `encode` takes a list of segments and returns the token ids of each.
    """

    def __init__(
        self,
        cuts: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], list[list[int]]],
        max_cache_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._cuts = cuts
        self._encode = encode
        self._memory_bytes = max_cache_bytes
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce empty lists."""
        encoded = [
            self._encode_run(texts[chunk]) for chunk in chunk_texts(texts, _CHUNK_BYTES)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([pa.array([], ID_LIST_TYPE), *encoded])

    def _encode_run(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_byte_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._cuts(data)
        is_start[text_offsets] = True
        segment_offsets = np.flatnonzero(is_start)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        id_offsets = ids.offsets.take(np.searchsorted(segment_offsets, text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values)

    def _look_up(self, distinct_segments: pa.Array) -> pa.ListArray:
        while self._known.nbytes + self._ids.nbytes > self._memory_bytes and len(
            self._known
        ):
            self._forget_rarer_half()
        input_indices = (
            pc.index_in(self._known, value_set=distinct_segments)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices[hits]] = hits
        self._uses[hits] += 1

        misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_ids = []
        for chunk in chunk_texts(misses, _ENCODE_BYTES):
            segments = [
                segment.decode(errors="replace")
                for segment in misses[chunk].to_numpy(False)
            ]
            new_ids.append(pa.array(self._encode(segments), ID_LIST_TYPE))
        self._known = pa.concat_arrays([self._known, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        return self._ids.take(cache_indices)

    def _forget_rarer_half(self) -> None:
        top_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._known, self._ids = self._known.take(top_indices), self._ids.take(
            top_indices
        )
        self._uses = (self._uses[top_indices] + 1) // 2
