"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, greatest, lit, log1p

from tallyhouse.reports.customers import rfm_metrics
from tallyhouse.sources.scratch import materialize

_RFM_FEATURES = ("recency_days", "frequency", "monetary")


def segment_customers(
    headers: DataFrame,
    as_of: date,
    model_dir: str,
    num_segments: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Return each customer's RFM metrics and assigned `segment`.

    The fitted scaler and centroids are saved as a pipeline to `model_dir`, which must not exist yet.
    """
    rfm = materialize(rfm_metrics(headers, as_of))
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    # Log-transform the features so that a few very large customers do not form their own clusters.
    log_features = array(
        *(log1p(greatest(feature, lit(0))) for feature in _RFM_FEATURES)
    )
    features = rfm.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(
        withMean=True, withStd=True, inputCol="logs", outputCol="features"
    )
    clustering = KMeans(
        k=num_segments, seed=seed, tol=0.005, maxIter=50, predictionCol="segment"
    )
    if rfm.select(log_features).distinct().limit(2).count() == 1:
        # K-means needs two distinct points. With only one, the centroid is the mean stored by the scaler.
        clustering = SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")
    model = Pipeline(stages=[scaler, clustering]).fit(features)
    model.save(model_dir)
    return model.transform(features).select(*rfm.columns, "segment")
