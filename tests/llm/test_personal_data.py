"""Tests for personal data (PII) detection and masking. All addresses and numbers are fake."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_records
from viewmart.llm import char_tagger, crf, personal_data
from viewmart.llm.char_tagger import Span
from viewmart.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_pattern_spans,
)
from viewmart.llm.personal_examples import generate_labelled_examples


@pytest.fixture(scope="module")
def tagger():
    return personal_data.built_in_tagger()


def reference_spans(text: str) -> list[Span]:
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn_check(value):
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn_check),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_regexes():
    rng, kinds = Random(9), set()
    fragments = [*"0149. -+(@aé٣", "1.", "0025.", "256.", "4111", "0000 ", "b.c"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=16))
        assert find_pattern_spans(text) == reference_spans(text), text
        kinds.update(span.kind for span in find_pattern_spans(text))
    assert len(kinds) == 4
    assert find_pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []


def test_held_out_exact_span_precision_and_recall(tagger):
    texts, expected = zip(*generate_labelled_examples(1_000, seed=77))
    predicted = tagger.spans(texts)
    true_positives = sum(
        len(set(spans) & set(labels)) for spans, labels in zip(predicted, expected)
    )
    assert true_positives > 0.93 * sum(
        map(len, expected)
    ) and true_positives > 0.93 * sum(map(len, predicted))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = char_tagger._init_weights(tags=3, hidden=4, random=rng)
    symbols = rng.integers(32, 128, (6, 1))
    tags = rng.integers(0, 3, (6, 1))
    steps = np.arange(6)
    paths = np.array([tags[:, 0], *product(range(3), repeat=6)])

    def compute_loss(weights):
        scores = char_tagger._scores(weights, symbols)[:, :, 0].astype(float)
        transition_scores = weights["transitions"][paths[:, :-1], paths[:, 1:]]
        gold_score, *path_scores = scores[steps, paths].sum(
            axis=1
        ) + transition_scores.sum(axis=1)
        char_log_likelihood = np.log(crf.softmax(scores)[steps, paths[0]]).sum()
        return np.logaddexp.reduce(path_scores) - gold_score - char_log_likelihood

    for name, grad in char_tagger._compute_gradient(weights, symbols, tags).items():
        perturbation = rng.normal(0, 1e-4, grad.shape).astype(np.float32)
        loss_plus, loss_minus = (
            compute_loss({**weights, name: weights[name] + delta})
            for delta in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * perturbation).sum(), rel=0.02
        ), name


def test_detects_spans_across_window_boundaries(tagger):
    phone, offsets = "(212) 555-0143", range(360, 400)
    texts = [
        f"{random_text(200)[:offset]} {phone} {random_text(200)}" for offset in offsets
    ]
    assert tagger.spans(texts) == [
        [Span("phone", n + 1, n + 1 + len(phone))] for n in offsets
    ]


def test_pruned_decoding_matches_full_viterbi(tagger):
    text = (
        "and "
        + " ".join(text for text, _ in generate_labelled_examples(60, seed=5))
        + " and so on"
    )
    window_scores = char_tagger._scores(
        tagger.weights, char_tagger._make_windows(text).T
    )
    trimmed_scores = window_scores[
        char_tagger._MARGIN : -char_tagger._MARGIN
    ].transpose(2, 0, 1)
    scores = np.concatenate(trimmed_scores)[: len(text)]
    tags = crf.viterbi(scores, np.array([len(text)]), tagger.weights["transitions"])
    kinds = np.full(len(text), -1)
    for kind, start, end in tagger.spans([text])[0]:
        kinds[start:end] = tagger.kinds.index(kind)
    assert (kinds == (tags - 1) // 2).all()


def test_masks_pattern_and_tagger_spans_and_preserves_edge_cases(spark):
    non_pii_text = "On 2024-03-25 at 10:30:00, v2.14.1 cost $19.99"
    cases = {
        "Write to ann@mail.example.org or 10.0.0.7.": "Write to [EMAIL] or [IP].",
        "Write to ann [at] example [dot] org today": "Write to [EMAIL] today",
        "Ring (212) 555-0143 or +1 (212) 555-0144 now": "Ring [PHONE] or [PHONE] now",
        "Paid 4111 1111 1111 1111, ref 4111111111111112": "Paid [CARD], ref 4111111111111112",
        non_pii_text: non_pii_text,
    }
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases)])
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert_rows_equal(
        masked_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, *enumerate(cases.values())],
    )
    spans = {
        row["text"]: row["spans"] for row in collect_records(find_personal_data(docs))
    }
    assert [span["base"] for span in spans[list(cases)[2]]] == [False, True]
    assert spans[None] == spans[""] == []


def test_sample_corpus_report_matches_reference(spark, corpus_dir, sample_rows):
    report = {
        row["doc_id"]: row
        for row in collect_records(
            personal_data.personal_data_report(spark, corpus_dir)
        )
    }
    assert len(report) == len(sample_rows)
    for doc_id, text in sample_rows:
        spans, row = (
            sorted(reference_spans(text), key=lambda span: span.start),
            report[doc_id],
        )
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row["base_sha256"] == sha256(",".join(serialized).encode()).hexdigest()
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )
        assert set(serialized) <= set(row["spans"].split(","))
        assert re.search("[0-9]", text) or not row["spans"]


def test_trains_on_custom_span_kinds(spark):
    rows = [
        (
            f"{random_text(3, n)} #{n:05} {random_text(3, -n)}",
            len(random_text(3, n)) + 1,
        )
        for n in range(300)
    ]
    labelled = [
        (text, [("badge", start, start + 6), ("stray", 5, 900)]) for text, start in rows
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    training_df = spark.createDataFrame([*labelled, (None, []), ("bare", None)], schema)
    tagger = personal_data.train_tagger(training_df, max_rows=200, steps=60)
    assert tagger.spans(["see #70412 there"]) == [[Span("badge", 4, 10)]]


def test_empty_input(no_docs):
    assert find_personal_data(no_docs).isEmpty()
