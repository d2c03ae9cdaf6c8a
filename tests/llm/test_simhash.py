"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_ROWS
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.tables import make_df
from viewmart.llm import simhash


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_components(fingerprints, radius=4) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def expected_rows(rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components([value for _, value in fingerprints])

    def get_component_id(value):
        return min(
            (i for i, v in fingerprints if v in components[value] and i is not None),
            default=None,
        )

    return [(doc_id, value, get_component_id(value)) for doc_id, value in fingerprints]


def test_masks_cover_every_four_bit_difference():
    bit_flips = (
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    ).sum(axis=1)
    masks = np.array(simhash.covering_masks(4)).view(np.uint64)
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32
    assert np.any([bit_flips & mask == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 2_048), (2, 6)])
def test_spanning_edge_components_match_brute_force(spark, radius, max_bucket):
    rng, fingerprints = Random(1), set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(50):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    fingerprints = [value - 2**63 for value in fingerprints]
    df = make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    edges = collect_tuples(simhash.build_spanning_edges(df, radius, max_bucket))
    assert connected_components(fingerprints, edges) == brute_force_components(
        fingerprints, radius
    )


def test_sample_corpus_components_match_brute_force(spark, corpus_dir, sample_rows):
    expected = [
        (i, f"{value:016x}", group) for i, value, group in expected_rows(sample_rows)
    ]
    assert any(doc_id != group for doc_id, _, group in expected)
    assert_rows_equal(simhash.simhash_components(spark, corpus_dir), expected)


def test_assigns_group_to_every_edge_case_row(odd_docs):
    expected = [
        (i, (value + 2**63) % 2**64 - 2**63, g)
        for i, value, g in expected_rows(EDGE_CASE_ROWS)
    ]
    assert_rows_equal(simhash.find_near_duplicate_groups(odd_docs), expected)


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (3, 4, 5)} - {
        (None, None)
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()
