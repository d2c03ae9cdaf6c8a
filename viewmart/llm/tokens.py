"""Tokenize text using a tokenizer file from the `tokenizers` library."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from viewmart.llm.batches import to_binary_array, lengths_to_offsets, chunk_texts
from viewmart.llm.segments import SegmentEncoder

# The published split pattern of the word-level BPE vocabulary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BATCH_BYTES = 4 << 20


def tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file in the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document id. `path` must exist on every executor.

    Special token strings in the text are encoded as special ids unless `specials_as_text` is set.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    @property
    def size(self) -> int:
        """The largest token id plus one."""
        return max(
            _load_tokenizer(self.path, self.specials_as_text)[1], self.end_id + 1
        )

    @property
    def id_type(self) -> np.dtype:
        """The narrowest dtype (uint16 or uint32) that holds every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def tokenized(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize (doc_id, text) batches into (doc_id, length, ids).

        `ids` holds the token ids followed by `end_id`, packed as bytes of `id_type`.
        """
        encoder, _ = _load_tokenizer(self.path, self.specials_as_text)
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _BATCH_BYTES):
                id_lists = encoder(batch["text"][chunk])
                ids = id_lists.values.to_numpy().astype(self.id_type)
                terminated_ids = np.insert(
                    ids, id_lists.offsets.to_numpy()[1:], self.end_id
                )
                lengths = id_lists.value_lengths().to_numpy().astype(np.int64) + 1
                columns = [
                    batch["doc_id"][chunk],
                    lengths,
                    to_binary_array(terminated_ids, lengths_to_offsets(lengths)),
                ]
                yield pa.record_batch(columns, ["doc_id", "length", "ids"])


def token_counts(batch: pa.RecordBatch) -> np.ndarray:
    """Return the number of tokens in each row of a tokenized batch."""
    return batch["length"].to_numpy()


@cache
def _load_tokenizer(path: str, specials_as_text: bool) -> tuple[SegmentEncoder, int]:
    """Load the encoder and vocabulary size once per worker.

    Tokenizer parallelism is disabled by default so that each task uses only one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = specials_as_text

    def encode(segments: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    find_boundaries = (
        _find_word_boundaries
        if _supports_word_splitting(json.loads(tokenizer.to_str()))
        else _no_boundaries
    )
    return SegmentEncoder(find_boundaries, encode), tokenizer.get_vocab_size()


def _supports_word_splitting(config: dict) -> bool:
    """Return whether splitting at `_find_word_boundaries` is known to leave token ids unchanged."""
    for token in config["added_tokens"]:
        if token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,"):
            return False
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if any(step.get("add_prefix_space") for step in steps):
        return False
    match [step.get("type") for step in steps]:
        case ["ByteLevel"]:
            return steps[0]["use_regex"] and config["normalizer"] is None
        case ["Split", "ByteLevel"]:
            has_word_normalizers = (config["normalizer"] or {}).get(
                "normalizers"
            ) == _WORD_NORMALIZERS
            return has_word_normalizers and steps[0]["pattern"] == {
                "Regex": _WORD_PATTERN
            }
    return False


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return, for each byte after the first, whether a word boundary precedes it.

    Boundaries fall between a visible character and a space or newline, and between a lowercase
    ASCII letter and a period or comma.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_space = (after == 0x20) | (after == 0x0A)
    is_punct = (after == ord(".")) | (after == ord(","))
    return is_visible & is_space | is_letter & is_punct


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros_like(data[1:], bool)
