"""Tests for secret scanning. All keys, passwords and addresses are fake."""

import re
from hashlib import sha256
from random import Random

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_records
from viewmart.llm import credentials
from viewmart.llm.credentials import BASE_KINDS, find_secrets, secret_report
from viewmart.llm.spans import build_span_report

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 2
FAKE_OPAQUE_TOKEN = "madeUp0/madeUp1+madeUp2madeUp3"
REFERENCE_RULES = [
    (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    (r"AKIA[A-Z0-9]+", 0, 16),
    (r"[0-9a-f]+", 0, 32),
]


def expected_base_report(doc_id, text) -> tuple:
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(
        f"{BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    counts = (sum(span[1] == kind for span in spans) for kind in range(3))
    return (doc_id, *counts, sha256(serialized.encode()).hexdigest())


def test_base_spans_match_reference_regexes_including_edge_cases(spark):
    fragments = [
        "toKen",
        "secret",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        "'",
        "AKIA",
        "A1B2C3",
        "0af9" * 4,
    ]
    rng = Random(8)
    texts = ["".join(rng.choices([*fragments, *" \n😀é"], k=30)) for _ in range(400)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        *[(None, FAKE_ACCESS_KEY)] * 2,
        (9, f"😀 {FAKE_ACCESS_KEY} " * 5_000),
    ]
    secrets_df = find_secrets(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        build_span_report(secrets_df, BASE_KINDS).drop("spans"),
        [expected_base_report(*row) for row in rows],
    )


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"{FAKE_OPAQUE_TOKEN} alone": [],
        "user=ann at https://db.example/x": [],
        f"{FAKE_OPAQUE_TOKEN} and {FAKE_OPAQUE_TOKEN}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_OPAQUE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_OPAQUE_TOKEN),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_OPAQUE_TOKEN}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_OPAQUE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY)
        ],
        f"{FAKE_ACCESS_KEY} {'x' * 30}": [("access", FAKE_ACCESS_KEY)],
        f"https://a.example/?q={FAKE_OPAQUE_TOKEN}": [],
        "host=db.example:5432 user=ann password=abc": [
            ("host", "host=db.example:5432"),
            ("account", "user=ann"),
            ("short", "password=abc"),
        ],
        "server: https://a.example token=madeup123": [
            ("endpoint", "https://a.example"),
            ("assign", "token=madeup123"),
        ],
    }
    for offset in (0, 170, 183, 399):
        cases[" " * offset + FAKE_ACCESS_KEY + " " * 200 + FAKE_OPAQUE_TOKEN] = [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_OPAQUE_TOKEN),
        ]
        cases[" " * offset + FAKE_OPAQUE_TOKEN + " " * 200 + FAKE_ACCESS_KEY] = [
            ("opaque", FAKE_OPAQUE_TOKEN),
            ("access", FAKE_ACCESS_KEY),
        ]
        cases[" " * offset + FAKE_OPAQUE_TOKEN + " " * 201 + FAKE_ACCESS_KEY] = [
            ("access", FAKE_ACCESS_KEY)
        ]
    rows = collect_records(find_secrets(documents(spark, enumerate(cases))))
    assert len(rows) == len(cases)
    for row in rows:
        text, spans = row["text"], row["spans"]
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == cases[text]
        assert all(span["linked"] == (len(spans) > 1) for span in spans)


def test_scans_sample_corpus_without_python_udfs(
    spark, corpus_dir, sample_rows, capsys
):
    report_df = secret_report(spark, corpus_dir)
    assert_rows_equal(
        report_df.drop("spans"), [expected_base_report(*row) for row in sample_rows]
    )
    assert not uses_python_udf(report_df, capsys)
    assert not uses_python_udf(
        credentials._parts(documents(spark, EDGE_CASE_ROWS[:1])), capsys
    )


def test_empty_input(no_docs):
    assert find_secrets(no_docs).isEmpty()
