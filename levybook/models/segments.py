"""Segment levied accounts by receipt frequency, amount and channel."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from levybook.models.classifier import (
    MAX_ITERATIONS,
    warn_if_not_converged,
    with_features,
)
from levybook.session import run_concurrently
from levybook.storage.scratch import materialize

FEATURES = {
    "frequency": "ln(1 + receipts)",
    "size": "ln(1 + mean_amount)",
    "cash": "cash_share",
    "web": "web_share",
    "interbank": "interbank_share",
}


def profile_receivers(receipts: DataFrame) -> DataFrame:
    """Compute the receipt count, mean absolute amount and category shares per receiving account."""
    return receipts.groupBy(
        col("receiving_bank_account_number").alias("account_no")
    ).agg(
        count("*").alias("receipts"),
        expr("CAST(sum(abs(amount)) AS DOUBLE) / count(*) AS mean_amount"),
        *(
            expr(f"count_if(category = '{name}') / count(*) AS {name.lower()}_share")
            for name in ("CASH", "WEB", "INTERBANK")
        ),
    )


def segment_receivers(
    receipts: DataFrame, num_segments: int = 6, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Return each receiver's profile and k-means ``segment``, fitted on standardized `FEATURES`.

    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is used.
    """
    profiles = materialize(profile_receivers(receipts))
    if len(profiles.drop("account_no").distinct().take(2)) < 2:
        return profiles.withColumn("segment", lit(0))
    features = with_features(profiles, FEATURES)
    scaler = StandardScaler(inputCol="features", outputCol="point", withMean=True)
    scaled_features = scaler.fit(features).transform(features)

    def fit_kmeans(run_index: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed + run_index, maxIter=MAX_ITERATIONS, tol=0.005
        )
        return (
            kmeans.setFeaturesCol("point")
            .setPredictionCol("segment")
            .fit(scaled_features)
        )

    models = run_concurrently(receipts.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged(best_model.summary.numIter)
    return best_model.transform(scaled_features).select(*profiles.columns, "segment")
