"""K-means clustering of customers by taste and of places by location."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from pantrylens.functions.geo import great_circle_miles, unit_vector
from pantrylens.models.fitting import UNBOUNDED_MAX_ITER
from pantrylens.operators.relational import broadcast_if_small
from pantrylens.plans.entities import address_places, liked_tags, offered_tags
from pantrylens.sources.scratch import Snapshots, materialize
from pantrylens.sources.tables import Source, Tables


def customer_taste_segments(
    spark: SparkSession, source: Source, *, segments: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster customers with at least one liked tag into segments numbered from 1.

    Each customer is represented by an L2-normalized multi-hot vector of liked tags.
    ``distance_to_center`` is the Euclidean distance to the segment's mean vector.
    """
    tables = Tables(spark, source)
    customers_df, num_customers = Snapshots("tastes").save_and_measure(
        liked_tags(tables), count("*")
    )
    if num_customers:
        # Customers choose from a fixed list of tags, which defines the feature dimensions.
        vocabulary = sorted(
            row.tag for row in offered_tags(tables).select("tag").distinct().collect()
        )
        vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "liked", "counts")
        normalizer = Normalizer(inputCol="counts", outputCol="features")
        features_df = normalizer.transform(
            vectorizer.transform(customers_df.groupBy("liked").count())
        )
        model = _fit_kmeans(
            features_df,
            "liked",
            num_customers,
            KMeans(k=segments, seed=seed, weightCol="count"),
        )
        customers_df = model.transform(
            normalizer.transform(vectorizer.transform(customers_df))
        )
    segment = col("prediction") + 1 if num_customers else lit(None)
    assignments_df = customers_df.select(
        "customer_id", "liked", segment.cast("long").alias("segment")
    )
    return _with_distances(
        materialize(assignments_df, "segments"), tables["recipe_tags"], segments
    )


def _with_distances(
    assignments_df: DataFrame, tags_df: DataFrame, num_segments: int
) -> DataFrame:
    """Compute distances to the exact segment means, which can differ from the fitted centroids."""
    customer_tags_df = assignments_df.selectExpr(
        "customer_id", "segment", "1 / sqrt(size(liked)) AS x", "explode(liked) AS tag"
    )
    means_df = (
        customer_tags_df.groupBy("segment", "tag")
        .agg(F.sum("x").alias("sum"))
        .join(assignments_df.groupBy("segment").count(), "segment")
        .selectExpr("segment", "tag", "sum / count AS mean")
        .selectExpr("*", "sum(mean * mean) OVER (PARTITION BY segment) AS square")
    )
    return (
        customer_tags_df.join(
            broadcast_if_small(means_df, bound=tags_df, factor=num_segments),
            ["segment", "tag"],
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("liked_tags"),
            F.min("segment").alias("segment"),
            expr(
                "sqrt(greatest(1 - 2 * sum(x * mean) + min(square), 0)) AS distance_to_center"
            ),
        )
    )


def delivery_territories(
    spark: SparkSession, source: Source, *, territories: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster places with addresses into compact territories, each with a centroid for a depot.

    Places are weighted by address count and clustered on the unit sphere, so a territory may cross
    the antimeridian. Each place is assigned to its nearest centroid.
    """
    places_df = address_places(Tables(spark, source))
    places_df, num_places = Snapshots("places").save_and_measure(places_df, count("*"))
    centroids = []
    if num_places:
        features_df = places_df.withColumn(
            "features", array_to_vector(array(*unit_vector("lat", "lon")))
        )
        kmeans = KMeans(k=territories, seed=seed, weightCol="addresses")
        centroids = [
            [
                math.degrees(math.atan2(z, math.hypot(x, y))),
                math.degrees(math.atan2(y, x)),
            ]
            for x, y, z in _fit_kmeans(
                features_df, "city_id", num_places, kmeans
            ).clusterCenters()
        ]
    candidates = transform(
        lit(centroids).cast("array<array<double>>"),
        lambda centroid, index: struct(
            great_circle_miles("lat", "lon", centroid[0], centroid[1]).alias(
                "distance_in_miles"
            ),
            (index + 1).cast("long").alias("territory"),
            centroid[0].alias("center_lat"),
            centroid[1].alias("center_lon"),
        ),
    )
    return places_df.select("*", inline(array(array_min(candidates)))).select(
        "city_id",
        "addresses",
        "territory",
        "center_lat",
        "center_lon",
        "distance_in_miles",
    )


def _fit_kmeans(
    features_df: DataFrame, key_col: str, num_points: int, kmeans: KMeans
) -> KMeansModel:
    """Fit k-means on deterministic, sorted partitions, since initialization samples by position."""
    # About a dozen partitions for 100,000 points and a thousand for a billion.
    partitioned_df = features_df.repartition(
        math.ceil(math.sqrt(num_points) / 30), key_col
    )
    return kmeans.setMaxIter(UNBOUNDED_MAX_ITER).fit(
        partitioned_df.sortWithinPartitions(key_col)
    )
