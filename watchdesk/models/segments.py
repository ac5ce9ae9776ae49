"""Segment objects by their distribution of event categories, using k-means."""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    from_json,
    lit,
    sqrt,
    zip_with,
)

from watchdesk.functions.aggregates import sum_if
from watchdesk.functions.coercion import MAX_CODE
from watchdesk.functions.keys import OBJECT_ID, is_sentinel
from watchdesk.plans.star import StarSchema
from watchdesk.runtime import materialize, store

MAX_ITERATIONS = 20


def cluster_objects(
    star: StarSchema, profiles_dir: str, num_clusters: int = 4, min_events: int = 20
) -> DataFrame:
    """Cluster objects by the share of their events in each category, which helps identify problematic objects.

    Writes the centroids to the new directory ``profiles_dir``. Returns each object with its
    cluster and its Euclidean distance from that cluster's centroid.
    """
    # Event codes are one byte, so there are at most 256 categories; ``None`` represents an unknown category.
    category_by_code = dict(star.signal_types("category_id").collect())
    categories = [*sorted(set(category_by_code.values()) - {None}), None]
    category_lookup = _bigint_array_literal(
        [category_by_code.get(code) for code in range(MAX_CODE + 1)]
    )
    category = col("category_id")
    shares = [
        sum_if(category.eqNullSafe(value), "events") / F.sum("events")
        for value in categories
    ]
    activity_by_object = star.activity(
        category_lookup[col("mess_low")].alias("category_id")
    ).groupBy(OBJECT_ID)
    all_profiles = activity_by_object.agg(
        F.sum("events").alias("events"), array(*shares).alias("profile")
    )
    profiles = materialize(
        all_profiles.filter(
            (col("events") >= min_events) & ~is_sentinel(col(OBJECT_ID))
        ),
        "profiles",
    )

    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_no", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector(col("profile")))
        # Unlike the default solver, the row solver handles fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=0,
            maxIter=MAX_ITERATIONS,
            solver="row",
            predictionCol="cluster_no",
        )
        assignments = kmeans.fit(features).transform(features)

    mean_profile = array(*(avg(col("profile")[i]) for i in range(len(categories))))
    centroids = assignments.groupBy("cluster_no").agg(
        count("*").alias("objects"),
        _bigint_array_literal(categories).alias("categories"),
        mean_profile.alias("mean_profile"),
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = assignments.join(
        broadcast(store(centroids, profiles_dir)), "cluster_no"
    )
    return with_centroids.select(
        OBJECT_ID, "events", "cluster_no", distance.alias("distance")
    )


def _bigint_array_literal(values: list[int | None]) -> Column:
    return from_json(lit(json.dumps(values)), "array<bigint>")
