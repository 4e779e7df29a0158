"""Payment gateway reports: authorization rates, failure reasons, latency and outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_to
from tillstream.operators.decisions import decision_date, is_high_risk
from tillstream.operators.groups import sum_where
from tillstream.operators.validation import AUTHORIZED, FAILED, has_status
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy

# Allow a relative rank error of up to 0.1% per group to keep each sketch small.
_QUANTILE_ACCURACY = 1_000


def gateway_scorecard(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute authorization and risk metrics over a cube of gateway and payment method."""
    breakdown = F.lit(["gateway_method", "gateway", "method", "total"])[F.grouping_id()]
    measures = {
        "payment_count": F.count("*"),
        "order_count": F.count_distinct("order_id"),
        "authorized_count": F.count_if(has_status(AUTHORIZED)),
        "failed_count": F.count_if(has_status(FAILED)),
        "high_risk_count": F.count_if(is_high_risk(policy)),
        "authorization_rate": F.count_if(has_status(AUTHORIZED)) / F.count("*"),
        "mean_fraud_score": F.avg("fraud_score"),
    }
    return (
        History(spark, data_dir, policy)
        .payments()
        .cube("gateway", "payment_method")
        .agg(
            breakdown.alias("breakdown"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select("breakdown", "gateway", "payment_method", *measures)
    )


def rank_failure_reasons(payments: DataFrame) -> DataFrame:
    """Return the failed payment count, share and rank of each reason code per gateway.

    Reasons are free text with unbounded cardinality, so ranks are computed over the distinct
    counts. For n failures, there are fewer than sqrt(2n) of these.
    """
    code = F.upper(F.trim(F.substring_index("failure_reason", ":", 1)))
    code = F.coalesce(F.nullif(code, F.lit("")), F.lit("UNKNOWN"))
    failed_count = F.col("failed_payments")
    # Wrap the gateway in a struct to make the join key null-safe.
    reason_counts = (
        payments.filter(has_status(FAILED))
        .groupBy(F.struct("gateway").alias("gateway_key"), code.alias("reason_code"))
        .agg(F.count_distinct("payment_id").alias("failed_payments"))
    )
    gateway_window = Window.partitionBy("gateway_key")
    preceding_window = gateway_window.orderBy(failed_count.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        reason_counts.groupBy("gateway_key", failed_count)
        .agg(F.count("reason_code").alias("tied"))
        .select(
            "gateway_key",
            failed_count,
            (
                failed_count / F.sum(failed_count * F.col("tied")).over(gateway_window)
            ).alias("failure_share"),
            (1 + F.coalesce(F.sum("tied").over(preceding_window), F.lit(0)))
            .cast("int")
            .alias("reason_rank"),
        )
    )
    return reason_counts.join(ranks, ["gateway_key", "failed_payments"]).select(
        "gateway_key.gateway",
        "reason_code",
        failed_count,
        "failure_share",
        "reason_rank",
    )


def failure_reason_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment failure reasons for each gateway."""
    return rank_failure_reasons(History(spark, data_dir).payments())


def payment_latency_percentiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute exact checkout-to-payment latency percentiles by gateway and payment method.

    Uses a histogram whose size is bounded by the match interval, regardless of the number of pairs.
    """
    group_cols = ["payment_gateway", "payment_method"]
    latency = F.col("payment_latency_ms")
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        History(spark, data_dir, policy)
        .decisions()
        .groupBy(*group_cols, latency)
        .agg(F.count("*").alias("pairs"))
        .withColumn("so_far", F.sum("pairs").over(group_window.orderBy(latency)))
        .withColumn("total", F.sum("pairs").over(group_window))
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * F.col("so_far") >= percent * F.col("total")
        return F.min(F.when(reaches_percentile, latency)).alias(f"p{percent}_ms")

    return histogram.groupBy(*group_cols).agg(
        F.sum("pairs").alias("pair_count"),
        sum_where(latency < 0, "pairs").alias("payment_first_count"),
        F.min(latency).alias("min_ms"),
        *map(percentile, (50, 90, 99)),
        F.max(latency).alias("max_ms"),
    )


def approx_latency_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate p50, p95 and p99 payment latency by gateway and day using mergeable sketches."""
    percents = (50, 95, 99)
    probabilities = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(
        "payment_latency_ms", probabilities, _QUANTILE_ACCURACY
    )
    return (
        History(spark, data_dir, policy)
        .decisions()
        .groupBy("payment_gateway", decision_date(policy))
        .agg(
            F.count("*").alias("pair_count"),
            *(
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ),
        )
    )


def find_outages(payments: DataFrame, window_ms: int, least_payments: int) -> DataFrame:
    """Find runs of consecutive windows in which a gateway's failure rate is at least 50%."""
    window_start = F.col("window_start")
    total_count = F.col("payments")
    failed_count = F.col("failures")
    windowed_payments = payments.filter(F.col("gateway").isNotNull()).withColumn(
        "window_start", floor_to(F.col("event_ts"), window_ms)
    )
    # Each gateway partition has one row per time window, regardless of payment volume.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("gateway").orderBy(window_start))
        .cast("long")
    )
    episode_window = Window.partitionBy("gateway", "run")
    measures = {
        "episode_start": F.min(window_start).over(episode_window),
        "episode_end": F.max(window_start).over(episode_window) + window_ms,
        "payment_count": F.sum(total_count).over(episode_window),
        "failed_count": F.sum(failed_count).over(episode_window),
    }
    outage_windows = (
        windowed_payments.groupBy("gateway", window_start)
        .agg(
            F.count("*").alias("payments"),
            F.count_if(has_status(FAILED)).alias("failures"),
        )
        .filter((total_count >= least_payments) & (2 * failed_count >= total_count))
        .withColumn("run", window_start - row_number * window_ms)
        .withColumns(measures)
    )
    return (
        windowed_payments.filter(has_status(FAILED))
        .join(outage_windows, ["gateway", "window_start"])
        .groupBy("gateway", *measures)
        .agg(F.count_distinct("order_id").alias("affected_orders"))
    )


def gateway_outage_episodes(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    least_payments: int = 3,
) -> DataFrame:
    """Group consecutive failing windows (five minutes by default) into outages per gateway."""
    payments = History(spark, data_dir, policy).payments()
    return find_outages(payments, policy.window_ms, least_payments)
