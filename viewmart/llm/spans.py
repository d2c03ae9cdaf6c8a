"""Reports on text spans: arrays of (kind, start, end, base) with end-exclusive code point offsets.

`base` marks spans matched by a fixed pattern, as opposed to those added from context or by a model.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform


def build_span_report(docs: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Return each document's base span counts by kind, base span hash and `spans` as a string."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return docs.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
