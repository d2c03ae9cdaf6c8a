"""Detect and mask personal data (PII) using regex patterns and a trained character-level tagger.

The patterns match standard formats. The tagger adds what they miss: national phone numbers,
obfuscated email addresses, IPv6, social security numbers, and adjacent values that a pattern
consumes as a single match. Texts are processed within their partition, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from viewmart.llm.batches import chunk_texts
from viewmart.llm.char_tagger import Span, Tagger, fit_tagger
from viewmart.llm.corpus import read_corpus, with_text
from viewmart.llm.personal_examples import generate_labelled_examples
from viewmart.llm.spans import build_span_report

MAX_TRAINING_ROWS = 8_000

# Standard PII formats. A match only counts if group 1 is captured. The prefix is consumed either
# way, so a long run of letters or digits is scanned once rather than from every offset.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9][0-9]*+(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}

_CHUNK_BYTES = 1 << 20
_EMAIL_LIKE_PATTERN = re.compile(
    r"\w ?(@|[\[(]at[\])]) ?\w.*(\.|[\[(]dot[\])]) ?\w", re.IGNORECASE
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": "string", "start": "int64", "end": "int64", "base": "bool"})
)


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value passes the validation rules for its kind, such as the Luhn checksum."""
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    match kind:
        case "email":
            return (
                "@" in value and "." in value or bool(_EMAIL_LIKE_PATTERN.search(value))
            )
        case "ip":
            return _is_ip_address(value)
        case "card":
            doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
            return (
                12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
            )
        case "phone":
            return 9 <= len(digits) <= 15 and len(value) > len(digits)
        case "ssn":
            return len(digits) == 9 and len(value) == 11
    return True


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        octets = [octet.lstrip("0") or octet[:1] for octet in value.split(".")]
        return len(octets) == 4 and all(
            o.isdecimal() and len(o) < 4 and int(o) < 256 for o in octets
        )
    try:
        return bool(IPv6Address(value))
    except ValueError:
        return False


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass `is_plausible`."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and is_plausible(kind, match[0])
    ]


def _merge_spans(text: str, tagged: Sequence[Span]) -> list[tuple[str, int, int, bool]]:
    """Merge pattern spans with plausible, whole-word tagger spans that cover additional text."""
    spans = [(*span, True) for span in find_pattern_spans(text)]
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in tagged:
        is_whole_word = not (
            text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
        )
        if (
            is_whole_word
            and 0 in covered[start:end]
            and is_plausible(kind, text[start:end])
        ):
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: span[1])


def _scan_texts(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list]]:
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        batch = [
            (text or b"").decode(errors="replace") for text in texts[chunk].to_pylist()
        ]
        yield from zip(batch, map(_merge_spans, batch, tagger.spans(batch)))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, last_end = [], 0
    for kind, start, end, _ in spans:
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:]


@cache
def built_in_tagger() -> Tagger:
    """Return a tagger for the formats in `personal_examples`, trained in seconds on first use."""
    return fit_tagger(generate_labelled_examples(MAX_TRAINING_ROWS))


def train_tagger(
    labelled_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS, **options: int
) -> Tagger:
    """Train a tagger on `text` and `spans`, an array of (kind, start, end) with arbitrary kinds.

    At most `max_rows` rows, sampled by text hash, are collected to the driver for training. Null
    texts and out-of-bounds spans are ignored. `options` are passed to `fit_tagger`.
    """
    is_valid_span = "s -> s.kind <> '' AND 0 <= s.start AND s.start < s.end AND s.end <= length(text)"
    valid_df = labelled_df.filter("text IS NOT NULL").selectExpr(
        "text", f"filter(spans, {is_valid_span})"
    )
    sampled_rows = valid_df.orderBy(xxhash64("text")).take(max_rows)
    examples = [
        (text, [Span(s.kind, s.start, s.end) for s in spans or []])
        for text, spans in sampled_rows
    ]
    return fit_tagger(examples, **options)


def find_personal_data(docs_df: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add a `spans` column of (kind, start, end, base), where `base` is true for pattern matches.

    Spans are sorted by start, with ties in `PATTERNS` order and tagger spans last. Null and empty
    texts have no spans, and long texts are never truncated. Rows are processed independently,
    regardless of id. An existing `spans` column is replaced and all other columns are preserved.
    Empty input returns an empty DataFrame.
    """
    tagger = tagger or built_in_tagger()

    @arrow_udf("array<struct<kind: string, start: long, end: long, base: boolean>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _scan_texts(texts, tagger)], _SPANS_TYPE)

    return docs_df.withColumn("spans", detect_spans(col("text").cast("binary")))


def mask_personal_data(docs_df: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each span that `find_personal_data` detects with a [KIND] placeholder.

    Overlapping spans are merged into one placeholder with the first span's kind. All rows and
    columns are preserved, and null texts stay null.
    """
    tagger = tagger or built_in_tagger()

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked_texts = [
            _mask_spans(text, spans) for text, spans in _scan_texts(texts, tagger)
        ]
        return pa.array(masked_texts, pa.string(), mask=texts.is_null().to_numpy(False))

    return with_text(docs_df, mask_texts(col("text").cast("binary")))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where PII occurs in each document, without including the values themselves."""
    return build_span_report(find_personal_data(read_corpus(spark, data_dir)), PATTERNS)
