"""Predict which sessions will convert to a recipe view."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, isnotnull, lit, struct, when

from pantrylens.functions.payload import VIEW_EVENT, with_payload_fields
from pantrylens.models.cutoff import DEFAULT_CUTOFF, is_before_cutoff
from pantrylens.models.fitting import UNBOUNDED_MAX_ITER
from pantrylens.plans.entities import filter_session_events
from pantrylens.sources.scratch import Snapshots, materialize
from pantrylens.sources.tables import Source, read_table

PAYLOAD_KEYS = ("event", "page", "device")

# SQL expressions for the model's features, evaluated on a session's first event.
FEATURE_EXPRS = (*PAYLOAD_KEYS, "isnull(customer_id)", "hour(event_timestamp)")

# Number of buckets for feature hashing. Each feature=value pair is hashed to one bucket.
NUM_HASHED_FEATURES = 1 << 16


def session_view_prediction(
    spark: SparkSession, source: Source, *, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict recipe views from the first event of each session starting on or after ``cutoff``.

    Sessions that start with a view are excluded. A logistic regression is trained on data before
    the cutoff. ``viewed`` is the ground truth for evaluating ``view_probability``.
    """
    events_df = with_payload_fields(
        filter_session_events(read_table(spark, source, "website_activity")),
        *PAYLOAD_KEYS
    )
    first_event = F.min(
        struct("event_timestamp", "event_id", "customer_id", *PAYLOAD_KEYS)
    )
    first_view = F.min(when(col("event") == VIEW_EVENT, col("event_timestamp")))
    features = array(
        *[concat_ws("=", lit(expr), F.expr(expr)) for expr in FEATURE_EXPRS]
    )
    sessions_df = (
        events_df.groupBy("session_id")
        .agg(first_event.alias("first"), first_view.alias("viewed_at"))
        .select("session_id", "viewed_at", "first.*")
        .filter(~col("event").eqNullSafe(VIEW_EVENT))
        .select("session_id", "event_timestamp", "viewed_at", features.alias("traits"))
    )
    sessions_df = materialize(sessions_df, "sessions")

    label = is_before_cutoff(cutoff, "viewed_at").eqNullSafe(True).cast("double")
    train_df = sessions_df.filter(is_before_cutoff(cutoff)).withColumn("label", label)
    return _predict_view_probability(
        train_df, sessions_df.filter(~is_before_cutoff(cutoff))
    ).select("session_id", isnotnull("viewed_at").alias("viewed"), "view_probability")


def _predict_view_probability(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit on the ``traits`` of ``train_df`` and add ``view_probability`` to ``test_df``.

    Identical examples are aggregated into weighted rows, so the training set stays small at any scale.
    """
    weighted_df, num_examples, num_views = Snapshots("examples").save_and_measure(
        train_df.groupBy("traits", "label").count(),
        F.sum("count"),
        F.expr("sum(count * label)"),
    )
    if num_views in (0, num_examples):
        return test_df.withColumn(
            "view_probability", lit((num_views + 1) / (num_examples + 2))
        )

    hasher = HashingTF(
        numFeatures=NUM_HASHED_FEATURES, inputCol="traits", outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=2 / num_examples, standardization=False
    )
    model = (
        regression.setMaxIter(UNBOUNDED_MAX_ITER)
        .setTol(1e-4)
        .fit(hasher.transform(weighted_df))
    )
    scored_df = model.transform(hasher.transform(test_df))
    return scored_df.withColumn("view_probability", vector_to_array("probability")[1])
