"""Per-word tokenization produces the same IDs as the reference tokenizer does on full texts."""

import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, random_text
from viewmart.llm.segments import SegmentEncoder
from viewmart.llm.tokens import Vocabulary, tokenizer_path

# Synthetic fragments that exercise edge cases in the tokenizers' rules.
TEXT_FRAGMENTS = [
    *"ab.,'sAΣéİß09 \n\t\r\x1c\x85\xa0 　́😀",
    "  ",
    " ",
    "'re",
    "<|endoftext|>",
]


def assert_same_ids(path: str, specials_as_text: bool = False) -> None:
    rng = Random(4)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = specials_as_text
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(3_000)] + [
        t for _, t in EDGE_CASE_ROWS
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (tokenized,) = Vocabulary(path, 9, specials_as_text).tokenized([batch])
    for text, ids in zip(texts, tokenized["ids"].to_pylist(), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u2").tolist() == [*expected, 9], text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_tokenization_matches_reference(name, specials_as_text):
    assert_same_ids(tokenizer_path(name), specials_as_text)


def test_unrecognized_tokenizer_falls_back_to_full_texts(tmp_path):
    config = json.loads(
        Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).to_str()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    assert_same_ids(str(tmp_path / "prefixing.json"))


def test_segment_cache_eviction_preserves_ids():
    encoder = SegmentEncoder(
        lambda data: data[1:] == ord(" "),
        lambda words: [list(w.encode()) for w in words],
        2_000,
    )
    for seed in range(8):
        texts = [random_text(100, seed), "", random_text(50, seed // 2)]
        assert encoder(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]
