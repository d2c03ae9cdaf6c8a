"""Document fingerprints by consistent weighted sampling, using only built-in Spark functions.

Implements Ioffe's ICWS ("Improved consistent sampling, weighted minhash and L1 sketching", 2010).
For each sample, a term's hash is used to draw r and c from Gamma(2, 1) and b from Uniform(0, 1).
Given the term's weight w,

    t = floor(ln w / r + b)    and    a = c / exp(r (t - b + 1)),

and the sample is the (term, t) with the minimum score a. The probability that two documents share a
sample equals their generalised Jaccard similarity: the sum of the per-term minimum weights divided
by the sum of the per-term maximum weights.

Logarithms dominate the cost, so most terms are pruned first: if a cheap lower bound on a term's
score exceeds the score of the highest-weight term, it cannot be the minimum. Pruning does not
affect the result.
"""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    count_if,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from viewmart.llm.corpus import WHITESPACE_CHARS, quoted, read_corpus, text_or_empty

DEFAULT_NUM_SAMPLES = 64

# A term is a word or a single CJK character, since those scripts are written without spaces.
_CJK_RANGE = r"\x{2E80}-\x{9FFF}"
TERM_PATTERN = f"[^{WHITESPACE_CHARS}{_CJK_RANGE}]+|[{_CJK_RANGE}]"


def term_counts(text: Column) -> Column:
    """Return an array of (term, weight) with the hash and frequency of each lower-cased term."""

    def run_length_encode(terms: Column) -> Column:
        def build_entries(run_ends: Column) -> Column:
            def build_entry(end: Column, run_index: Column) -> Column:
                weight = end - coalesce(get(run_ends, run_index - 1), lit(-1))
                return struct(get(terms, end).alias("term"), weight.alias("weight"))

            return transform(run_ends, build_entry)

        run_ends = transform(
            terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i)
        )
        return _evaluate_once(array_compact(run_ends), build_entries)

    words = regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)
    return _evaluate_once(
        sort_array(transform(words, lambda word: xxhash64(word))), run_length_encode
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is used per array element."""
    return transform(array(value), func)[0]


def compute_weighted_signatures(
    df: DataFrame,
    terms: Column,
    keys: Sequence[str],
    samples: int = DEFAULT_NUM_SAMPLES,
) -> DataFrame:
    """Return each row's `keys` and the `signature` of its array of distinct (term, weight).

    Terms with a null or non-positive weight are ignored. Each row's terms are aggregated map-side,
    so only signatures are shuffled. The score a is a function of (term, t), so each sample is
    represented by a hash of the minimum score.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    positive_terms = F.filter(terms, lambda term: term["weight"] > 0)
    term_sets = df.select(*map(quoted, keys), positive_terms).toDF(
        *key_aliases, "terms"
    )
    top_term = expr(
        "array_max(transform(terms, entry -> struct(entry.weight, entry.term)))"
    )
    top_term_score = _icws_score_sql(
        "xxhash64(xxhash64(heaviest.term), sample)", "ln(heaviest.weight)"
    )
    upper_bounds = expr(
        f"transform(sequence(0, {samples - 1}), sample -> {top_term_score})"
    )
    exploded = (
        term_sets.withColumn("heaviest", top_term)
        .withColumns({"content": xxhash64("terms"), "ceilings": upper_bounds})
        .select(
            *key_aliases,
            "content",
            "ceilings",
            posexplode_outer("terms").alias("number", "entry"),
        )
        .withColumns(
            {"term": xxhash64("entry.term"), "weight": expr("double(entry.weight)")}
        )
        .withColumn("log_weight", log("weight"))
    )
    min_scores = (F.min(_pruned_icws_score(sample)) for sample in range(samples))
    aggregated = exploded.groupBy(*key_aliases, "content").agg(
        count_if(zeroifnull("number") == 0).cast("int").alias("copies"),
        array(*map(F.hash, min_scores)).alias("signature"),
    )
    signatures = explode(array_repeat("signature", "copies"))
    return aggregated.select(*key_aliases, signatures).toDF(*keys, "signature")


def _uniform_products_sql(hash_sql: str) -> list[str]:
    """Build SQL for two products of two uniform variates. Their negative logs are Gamma(2, 1)."""
    uniforms = [
        f"((shiftright({hash_sql}, {shift}) & 65535) + 0.5D)"
        for shift in range(0, 64, 16)
    ]
    return [f"({u1} * {u2} * {2.0**-32}D)" for u1, u2 in batched(uniforms, 2)]


def _icws_score_sql(hash_sql: str, log_weight: str) -> str:
    """Build SQL for a term's ICWS score a, from its 64-bit hash for one sample."""
    r, c = (f"(-ln({product}))" for product in _uniform_products_sql(hash_sql))
    b = f"(xxhash64({hash_sql}) * {2.0**-64}D + 0.5D)"
    t = f"IF({log_weight} = 0, 0, floor({log_weight} / {r} + {b}))"
    return f"{c} * exp({r} * ({b} - {t} - 1))"


def _pruned_icws_score(sample: int) -> Column:
    """Return a term's ICWS score for one sample, or null if the term is pruned.

    A term is pruned when its lower bound, c exp(-r) / w, exceeds the highest-weight term's score.
    """
    hash_sql = f"xxhash64(term, {sample})"
    r_product, c_product = _uniform_products_sql(hash_sql)
    is_candidate = (
        f"(1 - {c_product}) * {r_product} <= weight * get(ceilings, {sample})"
    )
    return expr(f"IF({is_candidate}, {_icws_score_sql(hash_sql, 'log_weight')}, NULL)")


def fingerprint_documents(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = DEFAULT_NUM_SAMPLES,
) -> DataFrame:
    """Return each row's `keys` and the `signature` of its full text, weighted by term frequency.

    Identical texts have identical signatures. Null texts and texts without terms share one
    signature, distinct from all others. Every input row produces one output row, even with null or
    duplicate keys. Other columns are ignored, and empty input produces empty output.
    """
    return compute_weighted_signatures(
        docs, term_counts(text_or_empty()), keys, samples
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching signature samples."""
    matches = F.filter(
        zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return size(matches) / size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string of eight hexadecimal digits per sample."""
    digits = transform(
        signature, lambda sample: F.right(lpad(F.hex(sample), 16, "0"), lit(8))
    )
    return lower(array_join(digits, ""))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's signature, for comparison with `estimate_similarity`."""
    return fingerprint_documents(read_corpus(spark, data_dir))
