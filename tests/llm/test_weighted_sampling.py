"""Signature collision rates match the generalised Jaccard similarity."""

from collections import Counter
from itertools import combinations
from math import exp, floor, log
from random import Random
from statistics import mean
from struct import pack, unpack

from pyspark.sql.functions import col, lit, sort_array
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_ROWS, documents, random_text, uses_python_udf
from tests.support.compare import assert_rows_equal, collect_tuples
from viewmart.llm import weighted_sampling as sampling


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def signature_similarity(left, right) -> float:
    return mean(a == b for a, b in zip(left, right, strict=True))


def reference_sample_score(term: int, weight: float, sample_index: int) -> float:
    """Compute a term's score `a` from the published formula, using the same hashes as Spark."""
    term_hash = xxh64_intdigest(pack("<q", term), 42)
    hash_bytes = pack(
        "<Q",
        xxh64_intdigest(
            pack("<i", sample_index), xxh64_intdigest(pack("<Q", term_hash), 42)
        ),
    )
    uniforms = [(bits + 0.5) / 65536 for bits in unpack("<4H", hash_bytes)]
    r = -log(uniforms[0] * uniforms[1])
    c = -log(uniforms[2] * uniforms[3])
    b = (xxh64_intdigest(hash_bytes, 42) / 2**64 + 0.5) % 1
    return c / exp(r * (floor(log(weight) / r + b) - b + 1))


def test_each_sample_selects_lowest_scoring_term(spark):
    rng = Random(0)
    weighted_sets = [
        [(term, 1.0) for term in range(300)],
        [(term, 300 / (term + 1)) for term in range(300)],
        [(term, rng.lognormvariate(0, 4)) for term in range(300)],
    ]
    full_set_rows = [
        (set_id, None, terms) for set_id, terms in enumerate(weighted_sets)
    ]
    single_term_rows = [
        (set_id, entry[0], [entry])
        for set_id, terms in enumerate(weighted_sets)
        for entry in terms
    ]
    schema = "set int, only long, terms array<struct<term: long, weight: double>>"
    df = spark.createDataFrame(full_set_rows + single_term_rows, schema)
    signatures_df = sampling.compute_weighted_signatures(
        df, col("terms"), ["set", "only"]
    )
    signatures = {
        (set_id, term): signature
        for set_id, term, signature in collect_tuples(signatures_df)
    }
    for set_id, terms in enumerate(weighted_sets):
        for sample_index, value in enumerate(signatures[set_id, None]):
            _, min_term = min(
                (reference_sample_score(term, weight, sample_index), term)
                for term, weight in terms
            )
            assert value == signatures[set_id, min_term][sample_index]


def test_counts_term_frequencies(spark):
    docs_df = documents(spark, [(1, "b A\ta\nB a 梦梦x"), (2, "  ")])
    weights = sort_array(sampling.term_counts(col("text"))["weight"])
    assert_rows_equal(docs_df.select(weights), [((1, 2, 2, 3),), ((),)])


def test_collision_rate_matches_weighted_jaccard(spark):
    weight_vectors = [(1, 1, 0), (1, 4, 0), (0.2, 4, 0.5), (30, 1, 2.5), (0, 0, 2.5)]
    rows = [
        (
            kind,
            trial,
            [(3 * trial + term, float(weight)) for term, weight in enumerate(weights)],
        )
        for kind, weights in enumerate(weight_vectors)
        for trial in range(1_000)
    ]
    schema = "kind int, trial int, terms array<struct<term: long, weight: double>>"
    df = spark.createDataFrame(rows, schema)
    signatures_df = sampling.compute_weighted_signatures(
        df, col("terms"), ["kind", "trial"], samples=8
    )
    samples = [[] for _ in weight_vectors]
    for kind, _, signature in sorted(collect_tuples(signatures_df)):
        samples[kind] += signature
    for i, j in combinations(range(len(weight_vectors)), 2):
        expected = jaccard(
            *(Counter(dict(enumerate(weight_vectors[kind]))) for kind in (i, j))
        )
        assert abs(signature_similarity(samples[i], samples[j]) - expected) < 0.02


def test_fingerprints_full_texts_and_edge_cases(spark, odd_docs, capsys):
    texts = [
        f"{random_text(3_000 - n, n)} {random_text(n, n + e)}"
        for n in range(75, 3_000, 75)
        for e in (1, 2)
    ]
    docs_df = odd_docs.unionByName(
        documents(spark, enumerate(texts, 100)), allowMissingColumns=True
    )
    signatures_df = sampling.fingerprint_documents(docs_df)
    assert not uses_python_udf(signatures_df, capsys)
    rows = collect_tuples(signatures_df)
    assert Counter(i for i, _ in rows) == Counter(
        [*(i for i, _ in EDGE_CASE_ROWS), *range(100, 178)]
    )

    signatures = dict(rows)
    assert (
        signatures[2] == signatures[3] == signatures[4]
        and rows.count((1, signatures[5])) == 2
    )
    assert signature_similarity(signatures[2], signatures[6]) == 0
    errors = [
        signature_similarity(signatures[100 + i], signatures[101 + i])
        - jaccard(Counter(texts[i].split()), Counter(texts[i + 1].split()))
        for i in range(0, len(texts), 2)
    ]
    assert abs(mean(errors)) < 0.05 and max(map(abs, errors)) < 0.22


def test_similarity_estimate_and_hex_encoding(spark):
    left = lit([1, -1, 3, 255])
    right = lit([1, -1, 4, 255])
    result_df = spark.range(1).select(
        sampling.estimate_similarity(left, right), sampling.signature_to_hex(left)
    )
    assert_rows_equal(result_df, [(0.75, "00000001ffffffff00000003000000ff")])


def test_empty_input(no_docs):
    assert sampling.fingerprint_documents(no_docs, samples=2).isEmpty()
