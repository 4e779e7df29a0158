"""Predictive models that score new payments, checkouts and pairs.

Each job trains on the events before `holdout_from_ms` and returns predictions for the rest. It
saves the model to `model` and its holdout metrics to `quality`, both under `output_dir`.
"""

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS
from tillstream.models.training import (
    DEFAULT_HOLDOUT_FROM_MS,
    amount_ramp_features,
    categorical_features,
    fit_and_predict,
    time_of_day_bucket,
    ramp_features,
    report_metrics,
    compute_roc_auc,
    with_probability,
)
from tillstream.operators.groups import salted_left_join, union_by_name
from tillstream.operators.pairing import paired, unpaired
from tillstream.operators.validation import AUTHORIZED, FAILED, has_status
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.sources.workspace import materialize, output_folder

GUEST_ACCOUNT = "cust_00000000"

# Scale of the asinh transform on latency: roughly logarithmic above this value, linear near zero.
_LATENCY_SCALE_MS = 30 * SECOND_MS


def fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    holdout_from_ms: int = DEFAULT_HOLDOUT_FROM_MS,
) -> DataFrame:
    """Train a fraud classifier on investigators' labels to improve on the gateway's score.

    A payment is fraudulent if any of its labels says so. The gateway score is the metrics baseline.
    """
    history = History(spark, data_dir, policy)
    folder = output_folder(spark, output_dir)
    labels = history.inputs.fraud_labels()
    payment_labels = labels.groupBy("payment_id").agg(
        F.bool_or("is_fraud").alias("is_fraud")
    )
    payments = history.payments().drop("order_id", "failure_reason")
    payments = materialize(
        salted_left_join(
            payments, payment_labels, "payment_id", ["event_id", "received_at"]
        )
    )
    features = {
        **ramp_features("score", F.col("fraud_score"), (0, 0.2, 0.35, 0.5, 0.65, 1)),
        **amount_ramp_features("amount"),
        **categorical_features(
            "payment_method", "payment_status", "gateway", "currency"
        ),
        "part_of_day": time_of_day_bucket("event_ts", policy.time_zone, 3 * HOUR_MS),
    }
    is_train = F.col("event_ts") < holdout_from_ms
    train_df = payments.filter(is_train).dropna(subset=["is_fraud"])
    holdout_df = payments.filter(~is_train)
    scored_df = with_probability(
        train_df, holdout_df, features, "is_fraud", "fraud_probability", folder
    )
    result = materialize(
        scored_df.select(
            "event_id",
            "payment_id",
            "event_ts",
            "fraud_score",
            "is_fraud",
            "fraud_probability",
        )
    )
    report_metrics(
        compute_roc_auc(result, "is_fraud", ["fraud_probability", "fraud_score"]),
        folder,
    )
    return result


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    holdout_from_ms: int = DEFAULT_HOLDOUT_FROM_MS,
) -> DataFrame:
    """Predict payment failure from method, gateway, amount and time, to inform routing."""
    folder = output_folder(spark, output_dir)
    attempts = (
        History(spark, data_dir, policy)
        .payments()
        .filter(has_status(AUTHORIZED) | has_status(FAILED))
        .withColumn("is_failed", has_status(FAILED))
    )
    features = {
        **amount_ramp_features("amount"),
        **categorical_features("payment_method", "gateway", "currency"),
        "half_hour": time_of_day_bucket("event_ts", policy.time_zone, 30 * MINUTE_MS),
    }
    is_train = F.col("event_ts") < holdout_from_ms
    train_df = attempts.filter(is_train)
    holdout_df = attempts.filter(~is_train)
    scored_df = with_probability(
        train_df, holdout_df, features, "is_failed", "failure_probability", folder
    )
    result = materialize(
        scored_df.select(
            "event_id", "payment_id", "event_ts", "is_failed", "failure_probability"
        )
    )
    report_metrics(
        compute_roc_auc(result, "is_failed", ["failure_probability"]), folder
    )
    return result


def unpaid_checkout_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    holdout_from_ms: int = DEFAULT_HOLDOUT_FROM_MS,
    guest_account: str = GUEST_ACCOUNT,
) -> DataFrame:
    """Predict which checkouts get no payment within the match interval, to target reminders."""
    history = History(spark, data_dir, policy)
    folder = output_folder(spark, output_dir)
    categorical_cols = ["sales_channel", "customer_tier", "currency"]
    is_guest = (F.col("customer_id") == guest_account).alias("is_guest")
    unlabelled_df = history.checkouts().select(
        "event_id",
        "order_id",
        "event_ts",
        "expected_amount",
        is_guest,
        *categorical_cols
    )
    payments = history.payments()
    checkouts = materialize(
        union_by_name(
            filter_fn(unlabelled_df, payments, policy).withColumn(
                "is_unpaid", F.lit(is_unpaid)
            )
            for filter_fn, is_unpaid in [(paired, False), (unpaired, True)]
        )
    )
    features = amount_ramp_features("expected_amount") | categorical_features(
        "is_guest", *categorical_cols
    )
    is_train = F.col("event_ts") < holdout_from_ms
    train_df = checkouts.filter(is_train)
    holdout_df = checkouts.filter(~is_train)
    scored_df = with_probability(
        train_df, holdout_df, features, "is_unpaid", "unpaid_probability", folder
    )
    result = materialize(
        scored_df.select(
            "event_id", "order_id", "event_ts", "is_unpaid", "unpaid_probability"
        )
    )
    report_metrics(compute_roc_auc(result, "is_unpaid", ["unpaid_probability"]), folder)
    return result


def payment_latency_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    holdout_from_ms: int = DEFAULT_HOLDOUT_FROM_MS,
) -> DataFrame:
    """Predict checkout-to-payment latency from the payment method, gateway and order attributes.

    Effects are multiplicative and latency is long-tailed, so a linear model is fitted on a
    log-like (asinh) scale. Its error is reported against a baseline that predicts the median.
    """
    folder = output_folder(spark, output_dir)
    output_cols = ["order_id", "payment_event_id", "checkout_ts", "payment_latency_ms"]
    categorical_cols = [
        "payment_method",
        "payment_gateway",
        "sales_channel",
        "order_value_band",
    ]
    pairs = materialize(
        History(spark, data_dir, policy)
        .decisions()
        .select(*output_cols, *categorical_cols)
    )
    latency = F.col("payment_latency_ms")
    is_train = F.col("checkout_ts") < holdout_from_ms
    label = F.round(F.asinh(latency / _LATENCY_SCALE_MS), 1)
    train_df = pairs.filter(is_train).withColumn("label", label)
    holdout_df = pairs.filter(~is_train)

    def build_estimator(num_rows: int) -> Estimator:
        # Huber loss is robust to outliers, here the few payments that precede their checkout.
        return LinearRegression(
            loss="huber", regParam=3 / num_rows, standardization=False, maxIter=20
        )

    scored_df = fit_and_predict(
        train_df,
        holdout_df,
        categorical_features(*categorical_cols),
        build_estimator,
        folder,
    )
    if scored_df is None:
        scored_df = holdout_df.withColumn("prediction", F.lit(0.0))
    max_latency = F.lit(float(policy.match_interval_ms))
    predicted = F.greatest(
        F.least(F.sinh("prediction") * _LATENCY_SCALE_MS, max_latency), -max_latency
    )
    result = materialize(
        scored_df.select(*output_cols, predicted.alias("predicted_latency_ms"))
    )

    median = train_df.agg(F.percentile_approx(latency, 0.5, accuracy=200)).first()[0]
    metrics = result.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(latency - F.col("predicted_latency_ms"))).alias(
            "mean_absolute_error_ms"
        ),
        F.avg(F.abs(latency - F.lit(median))).alias("median_only_error_ms"),
    )
    report_metrics(metrics, folder)
    return result
