"""Product embeddings that place co-viewed products close together.

Each product starts with a random vector that is repeatedly smoothed over its neighbours in the
co-view graph. The result is a random projection of the product's multi-step transitions
(Chen et al., "Fast and accurate network embeddings via very sparse random projection", 2019).
Unlike word2vec, this never needs the whole catalogue on a single machine.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, sqrt

from viewmart.catalog import job
from viewmart.operators.graph import sending_along
from viewmart.operators.timeline import count_co_views, device_views
from viewmart.sources.datasets import read_table
from viewmart.workspace import materialize

DEFAULT_TRAIN_UNTIL = datetime(2024, 1, 29, tzinfo=UTC)

_SMOOTHING_STEPS = 3


def train_embeddings(
    views: DataFrame, vector_size: int = 16, min_views: int = 5
) -> DataFrame:
    """Train a unit vector for each product with at least `min_views` deduplicated device `views`.

    Less frequent products are omitted from the output but still connect their graph neighbours.
    """
    dims = [f"axis_{i}" for i in range(vector_size)]
    products = materialize(views.groupBy(col("product_id").alias("node")).count())
    edges = count_co_views(views).union(products.select("node", "node", lit(1)))
    vectors = products.selectExpr(
        "node", *(f"double(xxhash64('{dim}', node)) AS {dim}" for dim in dims)
    )
    with sending_along(edges.toDF("source", "target", "weight")) as propagate:
        for _ in range(_SMOOTHING_STEPS):
            messages = propagate(_normalize_vectors(vectors, dims)).groupBy("node")
            vectors = messages.agg(
                *(expr(f"sum(weight * {dim}) AS {dim}") for dim in dims)
            )
        vectors = materialize(_normalize_vectors(vectors, dims))
    return (
        products.filter(col("count") >= min_views)
        .join(vectors, "node")
        .select("node", "count", array(*dims))
        .toDF("product_id", "training_views", "vector")
    )


def _normalize_vectors(vectors: DataFrame, dims: list[str]) -> DataFrame:
    l2_norm = sqrt(expr(" + ".join(f"{dim} * {dim}" for dim in dims)))
    scaled = (f"zeroifnull(try_divide({dim}, length)) AS {dim}" for dim in dims)
    return vectors.withColumn("length", l2_norm).selectExpr("node", *scaled)


@job
def product_vectors(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Train product embeddings on views before `train_until`."""
    views = device_views(read_table(spark, data_dir, "stored_views"))
    return train_embeddings(
        views.filter(col("time_stamp") < int(train_until.timestamp()))
    )
