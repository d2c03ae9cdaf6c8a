"""Scan for secrets and link related credential parts, using only built-in Spark functions.

A credential has up to three roles: identifier, secret and endpoint. Some parts can be detected by
format alone. Others, such as usernames, addresses and random-looking tokens, are too common, so
they are reported only when a complementary part occurs nearby in the same scope.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from viewmart.llm.corpus import read_corpus, row_key, join_findings
from viewmart.llm.spans import build_span_report
from viewmart.workspace import materialize

MAX_LINK_DISTANCE = 200
MIN_VALUE_LENGTH = 8

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Detection patterns. Each one yields leftmost, non-overlapping matches.
PATTERNS = {
    "assign": r"(?i)(?:password|passwd|secret|token|api_?key)" + _ASSIGNMENT_PATTERN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "opaque": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
    "account": r"(?i)(?:user(?:_?name)?|login|(?:client|account|app|key)_?s?id)"
    + _ASSIGNMENT_PATTERN,
    "endpoint": r"""(?<![a-z])[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+""",
    "host": r"(?i)(?:host(?:name)?|server|endpoint)(?>"
    + _ASSIGNMENT_PATTERN
    + r")(?!://)(?::[0-9]+)?",
    # A blank line, a horizontal rule or a section header such as [default] starts a new scope.
    "scope": r"\n[\x20\t\r]*+(?=\n|---|\[[\w .-]{1,80}\])",
}
BASE_KINDS = ("assign", "access", "hex")
# Maps each kind of part to its role. The order breaks ties between parts with the same start.
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "short": "secret",
    "opaque": "secret",
    "account": "identifier",
    "endpoint": "endpoint",
    "host": "endpoint",
}


def find_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add `spans`, an array of (kind, start, end, base, role, linked) sorted by start and kind.

    Parts in `BASE_KINDS` are always reported. Others are reported only if `linked`: a secret and
    an identifier or endpoint share a scope, are at most `max_distance` code points apart and do
    not overlap.

    Null and empty texts have no spans, and long texts are not truncated. Each input row is returned
    once, even with a null or duplicate id. An existing `spans` column is replaced and all other
    columns are preserved. Empty input produces empty output.
    """
    parts = materialize(_parts(docs))
    linked = _find_linked_parts(parts, max_distance).withColumn("linked", lit(True))
    kind_order = array_position(lit(list(ROLES)), col("kind"))
    span = struct("kind", "start", "end", "base", "role", "linked").alias("span")
    findings = (
        parts.join(linked, ["key", "kind", "start"], "left")
        .withColumns(
            {"base": col("kind").isin(*BASE_KINDS), "linked": isnotnull("linked")}
        )
        .filter("base OR linked")
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", kind_order, span)))["span"].alias(
                "spans"
            )
        )
    )
    return join_findings(
        docs, row_key(), findings, spans=coalesce("found.spans", array())
    )


def _parts(docs: DataFrame) -> DataFrame:
    """Extract (key, scope, kind, role, start, end) for each candidate, without shuffling text."""
    matches = (regexp_extract_all("text", lit(regex), 0) for regex in PATTERNS.values())
    scanned = docs.select(row_key(), "text", *matches).toDF("key", "text", *PATTERNS)
    offset_deltas = scanned.select(
        "key", inline(concat(*map(_steps, PATTERNS)))
    ).distinct()

    pattern_window = Window.partitionBy("key", "pattern").orderBy("number")
    scope = count_if(col("kind") == "scope").over(
        Window.partitionBy("key").orderBy("start")
    )
    roles = create_map(*(lit(name) for pair in ROLES.items() for name in pair))
    return (
        offset_deltas.repartition("key")
        .withColumn("end", F.sum("advance").over(pattern_window))
        .withColumn("start", col("end") - col("length"))
        .withColumns({"scope": scope, "role": try_element_at(roles, col("kind"))})
        .filter(isnotnull("role"))
        .select("key", "scope", "kind", "role", "start", "end")
    )


def _steps(pattern: str) -> Column:
    """Build a struct per match, with `advance` as its end offset relative to the previous end."""
    matches = col(pattern)
    gaps = F.slice(split("text", PATTERNS[pattern]), 1, size(matches))

    def build_match_struct(pair: Column, index: Column) -> Column:
        return struct(
            lit(pattern).alias("pattern"),
            index.alias("number"),
            _classify_match(pattern, pair["match"]).alias("kind"),
            length(pair["match"]).alias("length"),
            (length(pair["gap"]) + length(pair["match"])).alias("advance"),
        )

    pairs = arrays_zip(matches.alias("match"), gaps.alias("gap"))
    return when(size(matches) > 0, transform(pairs, build_match_struct)).otherwise(
        array()
    )


def _classify_match(pattern: str, match: Column) -> Column:
    """Return the kind of a match, or null if it is not a valid candidate."""
    if pattern == "assign":
        value = regexp_extract(match, PATTERNS[pattern], 1)
        return when(length(value) >= MIN_VALUE_LENGTH, "assign").otherwise("short")
    if pattern == "opaque":
        return when(
            match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]"), pattern
        )
    return lit(pattern)


def _find_linked_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return (key, kind, start) for parts that have a complementary part within `max_distance`.

    This range join assigns start and end offsets to bins of `max_distance` code points. Each bin
    holds a bounded number of parts, so the cost stays linear even for texts with many matches.
    """

    def explode_bins(*shifts: int) -> Column:
        bins = (
            floor(col(bound) / max(max_distance, 1)) + s
            for bound in ("start", "end")
            for s in shifts
        )
        return explode(array_distinct(array(*bins)))

    part = parts.withColumn("cell", explode_bins(-1, 0, 1)).alias("part")
    other = parts.withColumn("cell", explode_bins(0)).alias("other")
    join_condition = expr(f"""
        part.key = other.key AND part.scope = other.scope AND part.cell = other.cell
        AND (part.role = 'secret') = (other.role <> 'secret')
        AND greatest(part.start - other.end, other.start - part.end) BETWEEN 0 AND {max_distance:d}
    """)
    return (
        part.join(other, join_condition, "left_semi")
        .select("key", "kind", "start")
        .distinct()
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where secrets and linked credential parts occur, without exposing their values."""
    return build_span_report(find_secrets(read_corpus(spark, data_dir)), BASE_KINDS)
