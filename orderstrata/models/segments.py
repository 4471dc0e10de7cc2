"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    greatest,
    lit,
    log1p,
    unix_date,
)

from orderstrata.analytics.sales import filter_dated_sales
from orderstrata.functions.money import total_amount
from orderstrata.sources.workspace import materialise

_RFM_COLUMNS = ("recency_days", "order_count", "revenue")


def build_rfm_features(silver: DataFrame) -> DataFrame:
    """Compute RFM features per customer, with recency relative to the latest sale in the data."""
    customers = materialise(
        filter_dated_sales(silver)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_sale"),
            count("*").alias("order_count"),
            total_amount("net_revenue").alias("revenue"),
        ),
        "customers",
    )
    latest_sale_day = customers.agg(F.max(unix_date("last_sale"))).first()[0]
    recency = lit(latest_sale_day).cast("int") - unix_date("last_sale")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_COLUMNS
    )


def segment_customers(
    silver: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means, numbering segments in ascending order of revenue.

    The features are heavy-tailed, so they are log-transformed and scaled to unit variance.
    """
    rfm = build_rfm_features(silver)
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))

    log_cols = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    features = rfm.withColumn("logs", array_to_vector(array(*log_cols)))
    features = (
        StandardScaler(inputCol="logs", outputCol="features")
        .fit(features)
        .transform(features)
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        features
    )

    revenues = [
        centroid[_RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(range(len(revenues)), key=revenues.__getitem__)
    segment = array_position(lit(clusters_by_revenue), col("prediction")) - 1
    return model.transform(features).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )
