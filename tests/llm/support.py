"""Small test corpora and helpers. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from viewmart.llm.filler import word

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key key_ doc found copy row group size shard Slot spans ids length start pool fingerprint "
    "signature terms kept measures lines host _salt _block a.b c`d"
).split()


def random_text(num_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join(word(rng) for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, random_text(80, 1)),
    (1, random_text(80, 1)),
    (1, random_text(70, 2)),
    (2, None),
    (3, ""),
    (4, " \t\n\v\f\r"),
    (None, random_text(60, 3)),
    (None, None),
    (5, random_text(80, 1)),
    (6, "One"),
    (7, "Ünï ÇODE 😀 梦里 é. don't  <|endoftext|> \0 x,  y\r\n\n z "),
    (-(2**63), random_text(55, 4)),
    (2**63 - 1, random_text(30_000, 5)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    schema = pa.schema({"doc_id": "int64", "text": "string", "source": "string"})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    placeholder = create_map(lit("not"), lit("yours"))
    return df.select(
        "*", *(placeholder.alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def uses_python_udf(df: DataFrame, capsys) -> bool:
    df.explain()
    plan = capsys.readouterr().out
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
