"""A star schema with integer surrogate keys for products, referrers and user agents."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, zeroifnull

from viewmart.catalog import job
from viewmart.operators.counts import union_all
from viewmart.operators.events import select_distinct_non_null
from viewmart.operators.ordered import BLOCK_COLUMN, with_preceding_sums
from viewmart.operators.skew import find_hot_keys, salted_join
from viewmart.schemas import DIMENSION_FIELDS, FACT_FIELDS, FACT_TABLE
from viewmart.sinks.tables import Table
from viewmart.sinks.versions import BatchId
from viewmart.sources.datasets import read_stored_star
from viewmart.workspace import (
    materialize,
    new_output_path,
    parallelism,
    release,
    run_concurrently,
)

# Each dimension's natural key, and the surrogate key column that replaces it in the fact table.
NATURAL_KEYS = {
    "dim_product": "product_id",
    "dim_referrer": "referrer_url",
    "dim_user_agent": "user_agent",
}
SURROGATE_KEYS = {name: f"{name.removeprefix('dim_')}_key" for name in NATURAL_KEYS}

# Default cutoff between the two loads of the `star_surrogate_keys` job.
DEFAULT_SECOND_LOAD_FROM = datetime(2024, 2, 5, tzinfo=UTC)


class SurrogateKeyStar:
    """Three dimensions and a fact table, all append-only, in subdirectories of `path`.

    Loads must run sequentially. Each assigns the next available surrogate keys to new natural keys.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        metadata_fields = {
            "surrogate": "bigint",
            "load_no": "int",
            "was_stored": "boolean",
        }
        self.dimensions = {
            name: Table(
                spark, f"{path}/{name}", {**DIMENSION_FIELDS[name], **metadata_fields}
            )
            for name in NATURAL_KEYS
        }
        base_fields = {
            name: dtype
            for name, dtype in FACT_FIELDS.items()
            if name not in NATURAL_KEYS.values()
        }
        foreign_keys = dict.fromkeys(SURROGATE_KEYS.values(), "bigint")
        self.facts = Table(
            spark, f"{path}/{FACT_TABLE}", {**base_fields, **foreign_keys}
        )

    def load(
        self,
        load_number: int,
        facts: DataFrame,
        stored_tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Assign surrogate keys to new natural keys, then append the facts.

        Natural keys come from `facts` and the dimensions in `stored_tables`. Loads are idempotent:
        a retry, even after a partial failure, performs only the remaining writes.
        """
        batch_id = BatchId("load", load_number)
        if self.facts.version().holds(batch_id):
            return

        def load_dimension(name: str) -> None:
            natural_keys = select_distinct_non_null(facts, [NATURAL_KEYS[name]])
            stored_dim = (
                stored_tables[name]
                if stored_tables
                else self.dimensions[name].read().limit(0)
            )
            attributes = stored_dim.select(
                *DIMENSION_FIELDS[name], lit(True).alias("was_stored")
            )
            self._number_new(
                name,
                natural_keys.join(attributes, NATURAL_KEYS[name], "full"),
                batch_id,
            )

        run_concurrently(self._spark, load_dimension, NATURAL_KEYS)
        hot_keys_by_dim = find_hot_keys(
            facts, *([natural_key] for natural_key in NATURAL_KEYS.values())
        )
        for (name, natural_key), hot_keys in zip(
            NATURAL_KEYS.items(), hot_keys_by_dim, strict=True
        ):
            lookup = self.dimensions[name].read().select(natural_key, "surrogate")
            facts = salted_join(
                facts,
                lookup.toDF(natural_key, SURROGATE_KEYS[name]),
                [natural_key],
                "left",
                hot_keys,
            )
        self.facts.append(facts.select(*self.facts.fields), batch_id)

    def _number_new(self, name: str, df: DataFrame, batch_id: BatchId) -> None:
        table = self.dimensions[name]
        natural_key = NATURAL_KEYS[name]
        block = pmod(F.hash(natural_key), parallelism(self._spark))
        new_rows = materialize(
            df.join(table.read(), natural_key, "left_anti").withColumn(
                BLOCK_COLUMN, block
            )
        )
        metadata = {
            "surrogate": col("surrogate") + table.read().count() + 1,
            "load_no": lit(batch_id.number),
            "was_stored": isnotnull("was_stored"),
        }
        keyed_rows = with_preceding_sums(
            new_rows, [], [natural_key], surrogate=lit(1)
        ).withColumns(metadata)
        table.append(keyed_rows.select(*table.fields), batch_id)
        release(new_rows)

    def usage(self) -> DataFrame:
        """Return every natural key with its surrogate key, load metadata and fact count."""
        return union_all(map(self._usage_of, NATURAL_KEYS))

    def _usage_of(self, name: str) -> DataFrame:
        fact_counts = (
            self.facts.read()
            .groupBy(col(SURROGATE_KEYS[name]).alias("surrogate"))
            .count()
        )
        dim_with_counts = (
            self.dimensions[name].read().join(fact_counts, "surrogate", "left")
        )
        return dim_with_counts.select(
            lit(name).alias("dimension"),
            col(NATURAL_KEYS[name]).alias("key_text"),
            "surrogate",
            "load_no",
            "was_stored",
            zeroifnull("count").alias("facts"),
        )


@job
def star_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = DEFAULT_SECOND_LOAD_FROM,
) -> DataFrame:
    """Migrate the stored warehouse to surrogate keys in two loads, and return the assigned keys."""
    stored_tables = read_stored_star(spark, data_dir)
    star = SurrogateKeyStar(spark, new_output_path(spark, "star"))
    in_second_load = (col("inserted_at") >= lit(second_load_from)).eqNullSafe(True)
    star.load(1, stored_tables[FACT_TABLE].filter(~in_second_load), stored_tables)
    star.load(2, stored_tables[FACT_TABLE].filter(in_second_load))
    return star.usage()
