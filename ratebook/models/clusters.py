"""Clustering of providers into peer groups by the distribution of rates they bill."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ratebook.sources.scratch import materialize

RATE_BANDS = {
    "share_low": "rate < 1",
    "share_mid": "rate >= 1 AND rate < 2",
    "share_high": "rate >= 2 AND rate < 4",
    "share_top": "rate >= 4",
}


def cluster_providers(valued_charges: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each provider's share of rated charges per rate band, and their k-means cluster."""
    rated_charges = valued_charges.filter(
        "rate IS NOT NULL AND provider_id IS NOT NULL"
    )
    shares = [
        expr(f"count_if({band}) / count(*) AS {name}")
        for name, band in RATE_BANDS.items()
    ]
    providers = materialize(rated_charges.groupBy("provider_id").agg(*shares))
    if providers.isEmpty():
        return providers.withColumn("cluster_id", lit(0))
    features = VectorAssembler(
        inputCols=list(RATE_BANDS), outputCol="features"
    ).transform(providers)
    # The default solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=n_clusters, predictionCol="cluster_id", tol=1e-3, seed=0, solver="row"
    )
    return kmeans.fit(features).transform(features).drop("features")
