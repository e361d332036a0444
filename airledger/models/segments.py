"""Cluster route-carrier combinations into operating profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, stddev_pop

from airledger.columns import CODE_COLUMNS
from airledger.functions import scores
from airledger.operators.cleaning import drop_nulls
from airledger.operators.summary import summarize
from airledger.sources.scratch import snapshot

# A standard deviation this small is floating-point noise, so the score is treated as constant.
_MIN_STDDEV = 1e-9


def segment_routes(
    flights: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return the four scores, computed over all dates, and the k-means ``segment`` per route and carrier.

    The scores are scaled to unit variance before clustering so that none dominates because of its units.
    """
    score_exprs = {
        "friction": scores.friction(),
        "bottleneck": scores.bottleneck(),
        "reliability": scores.reliability(),
        "weather": scores.weather_disruption(),
    }
    summary = summarize(drop_nulls(flights, *CODE_COLUMNS), CODE_COLUMNS).filter(
        "avg_air_time > 0"
    )
    routes = snapshot(
        summary.withColumns(score_exprs).select(*CODE_COLUMNS, *score_exprs)
    )
    stddevs = (
        routes.agg(*(stddev_pop(name).alias(name) for name in score_exprs))
        .first()
        .asDict()
    )
    scaled_scores = [
        col(name) / stddev
        for name, stddev in stddevs.items()
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_scores:
        return routes.withColumn("segment", lit(0))
    features_df = routes.withColumn("features", array_to_vector(array(*scaled_scores)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
