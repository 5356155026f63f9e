"""Shoe segmentation by premium level, volatility and trading volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.sources.scratch import materialize

METRIC_COLUMNS = ("sales_count", "avg_pct_premium", "premium_volatility")

# Clustering features, before standardization.
_FEATURES = {
    "premium_score": "double(avg_pct_premium)",
    "volatility_score": "double(premium_volatility)",
    "volume_score": "ln(sales_count)",
}
_SEEDS = range(5)


def segment_shoes(
    performance: DataFrame, num_segments: int = 5, min_sales: int = 10
) -> DataFrame:
    """Return the performance mart's priced shoes with their z-scores and ``segment``.

    Segments are k-means clusters, numbered from 0 in ascending order of mean premium.
    """
    eligible_shoes = performance.filter(
        f"sales_count >= {min_sales} AND avg_pct_premium IS NOT NULL"
    )
    shoes = materialize(
        eligible_shoes.select("shoe_key", *METRIC_COLUMNS), "traded-shoes"
    )
    features = _standardize_features(shoes).withColumn(
        "features", array_to_vector(F.array(*_FEATURES))
    )
    num_clusters = features.select(*_FEATURES).distinct().limit(num_segments).count()
    if num_clusters < 2:
        return features.drop("features").withColumn("segment", F.lit(0))

    # An initialization can leave a cluster empty; retrying with a new seed almost always fixes it.
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(features)
        clustered_df = model.transform(features)
        mean_premiums = dict(
            clustered_df.groupBy("prediction").agg(F.avg("avg_pct_premium")).collect()
        )
        if len(mean_premiums) == num_clusters:
            break
    sorted_clusters = F.lit(
        sorted(mean_premiums, key=lambda cluster: (mean_premiums[cluster], cluster))
    )
    segment = (F.array_position(sorted_clusters, F.col("prediction")) - 1).cast("int")
    return clustered_df.withColumn("segment", segment).drop("features", "prediction")


def compute_segment_centroids(segmented_shoes: DataFrame) -> DataFrame:
    """Compute each segment's size and centroid, in both z-scores and raw metrics."""
    means = {name: F.avg(name) for name in (*_FEATURES, *METRIC_COLUMNS)}
    return segmented_shoes.groupBy("segment").agg(
        *alias_columns(shoe_count="count(*)", **means)
    )


def _standardize_features(shoes: DataFrame) -> DataFrame:
    moments = {
        name: f"array(avg({expr}), stddev_pop({expr}))"
        for name, expr in _FEATURES.items()
    }
    z_scores = {
        name: (F.expr(_FEATURES[name]) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in shoes.agg(*alias_columns(**moments))
        .first()
        .asDict()
        .items()
    }
    return shoes.withColumns(z_scores)
