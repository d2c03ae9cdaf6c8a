"""Predict the probability that a product view leads to an add-to-cart event.

The model is a logistic regression on features of the view itself, so a view can be scored on
arrival. Views with identical features are aggregated into one weighted row, which bounds the
training set to a few thousand rows regardless of the length of the history.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, count, count_if, exp, lit

from viewmart.catalog import job
from viewmart.functions.urls import referrer_domain
from viewmart.operators.events import filter_collection, filter_valid_timestamps
from viewmart.operators.timeline import with_follow_up_flag
from viewmart.schemas import CART
from viewmart.sources.datasets import read_table
from viewmart.workspace import materialize_with_metrics

DEFAULT_TRAIN_UNTIL = datetime(2024, 3, 11, tzinfo=UTC)
CART_WINDOW_SECONDS = 1_800

# Pseudo-count added to both outcomes of every feature combination. This keeps the coefficients
# finite when a feature separates the outcomes perfectly.
_PRIOR_VIEWS = 0.05


def _feature_columns() -> dict[str, Column]:
    signed_in = col("email_address") != ""
    chose_option = array_size("option") > 0
    return {
        "signed_in": signed_in,
        "chose_option": chose_option,
        "signed_in_and_chose_option": signed_in & chose_option,
        "from_recommendation": col("recommendation"),
        "from_campaign": col("utm_source"),
        "from_own_site": referrer_domain("referrer_url")
        == referrer_domain("current_url"),
        "on_mobile": col("user_agent").contains("Mobile"),
        "is_crawler": col("user_agent").rlike("(?i)bot/|spider|crawler"),
    }


@dataclass(frozen=True)
class CartModel:
    """Intercept and per-feature weights of the add-to-cart model, in log-odds."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability for rows produced by `with_features`."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def with_features(views: DataFrame) -> DataFrame:
    """Add a 0/1 column for each feature, treating null as 0."""
    return views.withColumns(
        {
            name: condition.eqNullSafe(True).cast("tinyint")
            for name, condition in _feature_columns().items()
        }
    )


def build_labelled_views(archive: DataFrame) -> DataFrame:
    """Return each view's features and its `carted` label.

    The label is true if the same device added the product to its cart within 30 minutes.
    """
    keys = ["device_id", "product_id"]
    events = filter_valid_timestamps(archive, *keys)
    views = with_features(filter_collection(events))
    views = views.select("archive_id", *keys, "time_stamp", *_feature_columns())
    return with_follow_up_flag(
        views, filter_collection(events, CART), keys, CART_WINDOW_SECONDS, "carted"
    )


def fit(labelled_views: DataFrame) -> CartModel:
    """Fit the model to labelled views, including duplicates. With no rows, it predicts 0.5."""
    feature_names = list(_feature_columns())
    smoothed_count = count("*") + 2 * _PRIOR_VIEWS
    cart_rate = (count_if("carted") + _PRIOR_VIEWS) / smoothed_count
    training_df, metrics = materialize_with_metrics(
        labelled_views.groupBy(*feature_names).agg(
            smoothed_count.alias("views"), cart_rate.alias("label")
        ),
        views=F.sum("views"),
    )
    if not metrics["views"]:
        return CartModel(0.0, {})
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="views", regParam=1 / metrics["views"], tol=1e-3
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(array(*feature_names)))
    )
    return CartModel(
        model.intercept, dict(zip(feature_names, map(float, model.coefficients)))
    )


@job
def cart_propensity(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Train an add-to-cart model on views before `train_until` and score the remaining views.

    Views in the 30 minutes before the cutoff are excluded from training, as their labels were not
    yet known.
    """
    views = build_labelled_views(read_table(spark, data_dir, "event_archive"))
    event_time = col("time_stamp")
    cutoff = int(train_until.timestamp())
    model = fit(views.filter(event_time < cutoff - CART_WINDOW_SECONDS))
    return views.filter(event_time >= cutoff).select(
        "archive_id", "carted", model.probability().alias("probability")
    )
