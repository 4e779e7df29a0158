"""Customer segmentation by payment activity, spend, review rate and risk."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.models.training import save_model
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.sources.workspace import materialize, output_folder


def build_customer_features(decisions: DataFrame) -> DataFrame:
    """Aggregate decisions into the four per-customer segmentation features."""
    return decisions.groupBy("customer_id").agg(
        F.log(F.count("*")).alias("log_pairs"),
        F.avg(F.log1p("paid_amount")).alias("mean_log_amount"),
        (F.count_if(~F.col("is_fulfillment_ready")) / F.count("*")).alias(
            "review_share"
        ),
        F.avg("fraud_score").alias("mean_fraud_score"),
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers into segments (five by default) with k-means on standardized features.

    The scaler and centroids are saved as one pipeline in `model`, for scoring new customers.
    """
    customers = materialize(
        build_customer_features(History(spark, data_dir, policy).decisions())
    )
    feature_cols = [name for name in customers.columns if name != "customer_id"]
    feature_struct = F.struct(*feature_cols)
    [has_variance] = customers.agg(
        F.min(feature_struct) < F.max(feature_struct)
    ).first()
    if not has_variance:
        return customers.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        # Converged once no centroid moves by more than 0.01 standard deviations.
        KMeans(k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"),
    ]
    model = Pipeline(stages=stages).fit(customers)
    save_model(model, output_folder(spark, output_dir))
    return model.transform(customers).select(*customers.columns, "segment")
