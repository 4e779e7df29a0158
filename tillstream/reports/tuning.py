"""Rule tuning reports: sensitivity to amount tolerances, fraud thresholds and match intervals."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE_MS, local_date
from tillstream.operators import decisions as rules
from tillstream.operators.groups import union_by_name, sum_where, aggregate_cases
from tillstream.operators.nearest import count_partners, first_and_last_per_step
from tillstream.operators.running import (
    Reach,
    Running,
    segment_by_range,
    with_running_aggregates,
)
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.sources.workspace import materialize

_RULE_FLAGS = {
    rules.NOT_AUTHORIZED: "not_authorized",
    rules.CURRENCY_MISMATCH: "currency_differs",
    rules.AMOUNT_MISMATCH: "amount_differs",
    rules.HIGH_FRAUD_RISK: "high_risk",
}


def rule_failure_overlap(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count each combination of failed payment rules, since a decision records only the first."""
    flags = [
        fails.alias(_RULE_FLAGS[rule])
        for rule, fails in rules.rule_failures(policy).items()
    ]
    return (
        History(spark, data_dir, policy)
        .decisions()
        .groupBy(*flags, "decision")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def decision_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    tolerances: Sequence[float] = (0.0, 0.5, 1.0, 5.0, 50.0),
    fraud_limits: Sequence[float] = (0.5, 0.6, 0.7, 0.8, 0.9),
) -> DataFrame:
    """Compute fulfillment and review volumes for a grid of amount tolerances and fraud thresholds.

    Pairs that behave identically under every setting are pre-aggregated, so each setting is
    evaluated against one representative row per group.
    """
    gap = F.col("amount_gap")
    score = F.col("fraud_score")
    baseline = F.col("decision")
    pair_groups = (
        History(spark, data_dir, policy)
        .decisions()
        .withColumn("amount_gap", rules.amount_gap())
        .groupBy(
            baseline,
            *(gap > t for t in tolerances),
            *(score >= f for f in fraud_limits),
        )
        .agg(
            F.min(gap).alias("amount_gap"),
            F.min(score).alias("fraud_score"),
            F.count("*").alias("pairs"),
        )
        .select(baseline, gap, score, "pairs")
    )
    param_grid = [
        F.struct(
            F.lit(float(t)).alias("amount_tolerance"),
            F.lit(float(f)).alias("fraud_limit"),
        )
        for t, f in product(tolerances, fraud_limits)
    ]
    # A zero-count row ensures every setting appears in the output, even with no decisions.
    zero_row = spark.range(1).select(F.lit(0).alias("pairs"))
    scenarios = union_by_name([pair_groups, zero_row]).select(
        "*", F.inline(F.array(*param_grid))
    )
    new_decision = (
        F.when(baseline.isin(rules.NOT_AUTHORIZED, rules.CURRENCY_MISMATCH), baseline)
        .when(gap > F.col("amount_tolerance"), rules.AMOUNT_MISMATCH)
        .when(score >= F.col("fraud_limit"), rules.HIGH_FRAUD_RISK)
        .otherwise(rules.READY)
    )
    return scenarios.groupBy("amount_tolerance", "fraud_limit").agg(
        sum_where(new_decision == rules.READY, "pairs").alias("ready_count"),
        sum_where(new_decision != rules.READY, "pairs").alias("review_count"),
        sum_where(new_decision == rules.AMOUNT_MISMATCH, "pairs").alias(
            "amount_mismatch_count"
        ),
        sum_where(new_decision == rules.HIGH_FRAUD_RISK, "pairs").alias(
            "high_risk_count"
        ),
        sum_where(new_decision != baseline, "pairs").alias("changed_count"),
    )


def match_interval_sweep(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    interval_minutes: Sequence[int] = (1, 2, 5, 10, 15, 30, 60),
) -> DataFrame:
    """Count the pairs and ready orders that each candidate match interval would produce.

    Pairs are counted along each order's timeline without running the full join. Only events that
    could form a ready pair are joined, once, to find the minimum interval each order requires.
    """
    history = History(spark, data_dir, policy)
    checkouts = history.checkouts()
    payments = history.payments()
    intervals_ms = [minutes * MINUTE_MS for minutes in interval_minutes]
    match_counts = count_partners(
        {"checkouts": checkouts, "payments": payments}, intervals_ms
    )
    eligible_payments = payments.filter(rules.passes_payment_rules(policy))
    ready_pairs = rules.pair_by_currency_and_amount(
        first_and_last_per_step(
            checkouts, ["currency", "expected_amount"], min(intervals_ms)
        ),
        first_and_last_per_step(
            eligible_payments, ["currency", "amount"], min(intervals_ms)
        ),
        replace(policy, match_interval_ms=max(intervals_ms)),
    )
    gap_ms = F.abs(F.col("payment_ts") - F.col("checkout_ts"))
    ready_orders = ready_pairs.groupBy("order_id").agg(F.min(gap_ms).alias("needed"))

    def build_metrics(interval_ms: int) -> dict[str, Column]:
        payments_in_interval = F.col(f"payments_within_{interval_ms}")
        return {
            "interval_minutes": F.lit(interval_ms // MINUTE_MS),
            "pair_count": F.coalesce(
                F.sum(F.col("checkouts") * payments_in_interval), F.lit(0)
            ),
            "paired_checkouts": sum_where(payments_in_interval > 0, "checkouts"),
            "paired_payments": sum_where(
                F.col(f"checkouts_within_{interval_ms}") > 0, "payments"
            ),
            "ready_orders": F.count_if(F.col("needed") <= interval_ms),
        }

    return aggregate_cases(
        union_by_name([match_counts, ready_orders]), map(build_metrics, intervals_ms)
    )


def evaluate_limits(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall using each labeled payment's score as the blocking threshold."""
    threshold = F.col("fraud_limit")
    counts_by_score = (
        union_by_name([payments.select("payment_id", "fraud_score"), labels])
        .groupBy("payment_id")
        .agg(
            F.max("fraud_score").alias("fraud_limit"),
            F.bool_or("is_fraud").alias("is_fraud"),
        )
        .dropna()
        .groupBy(threshold)
        .agg(F.count("*").alias("cases"), F.count_if("is_fraud").alias("frauds"))
    )
    cumulative_counts = with_running_aggregates(
        segment_by_range(counts_by_score, [], ["fraud_limit"]),
        key=[],
        order_by=["fraud_limit"],
        flagged_count=Running(F.sum, F.col("cases"), Reach.FROM),
        caught_count=Running(F.sum, F.col("frauds"), Reach.FROM),
        missed_count=Running(F.sum, F.col("frauds"), Reach.BEFORE),
    )
    predicted_positives = F.col("flagged_count")
    true_positives = F.col("caught_count")
    actual_positives = true_positives + F.coalesce("missed_count", F.lit(0))
    return cumulative_counts.select(
        threshold,
        predicted_positives,
        true_positives,
        (true_positives / predicted_positives).alias("precision_rate"),
        F.try_divide(true_positives, actual_positives).alias("recall_rate"),
    )


def fraud_limit_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the precision and recall of each fraud threshold against investigators' labels."""
    history = History(spark, data_dir)
    return evaluate_limits(history.payments(), history.inputs.fraud_labels())


def measure_drift(payments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between successive days' scores for each gateway."""
    score = F.col("fraud_score")
    payment_count = F.col("payment_count")
    keys = ["gateway_key", "payment_date"]
    # Wrap the gateway in a struct to make the join key null-safe.
    histogram = materialize(
        payments.groupBy(
            F.struct("gateway").alias("gateway_key"),
            local_date(F.col("event_ts"), policy.time_zone).alias("payment_date"),
            score,
        ).agg(F.count("*").alias("payments"))
    )
    date_window = Window.partitionBy("gateway_key").orderBy("payment_date")
    daily_stats = histogram.groupBy(*keys).agg(
        F.sum("payments").alias("payment_count"),
        (F.sum(score * F.col("payments")) / F.sum("payments")).alias("mean_score"),
        (sum_where(rules.is_high_risk(policy), "payments") / F.sum("payments")).alias(
            "high_risk_share"
        ),
        F.lag("payment_date").over(date_window).alias("previous_date"),
        F.lead("payment_date").over(date_window).alias("next_date"),
    )

    # Add each share to its own day and subtract it from the next; the running sum is the CDF gap.
    share = F.col("payments") / payment_count
    share_deltas = (
        histogram.join(daily_stats.select(*keys, payment_count, "next_date"), keys)
        .select(
            "gateway_key",
            score,
            F.stack(F.lit(2), "payment_date", share, "next_date", -share).alias(
                "day", "share"
            ),
        )
        .dropna(subset=["day"])
        .groupBy("gateway_key", F.col("day").alias("payment_date"), score)
        .agg(F.sum("share").alias("share"))
    )
    segmented = segment_by_range(share_deltas, keys, ["fraud_score"])
    cdf_gaps = with_running_aggregates(
        segmented, keys, ["fraud_score"], gap=Running(F.sum, F.col("share"))
    )
    drift = cdf_gaps.groupBy(*keys).agg(
        F.least(F.max(F.abs("gap")), F.lit(1.0)).alias("drift")
    )
    return daily_stats.join(drift, keys).select(
        "gateway_key.gateway",
        "payment_date",
        payment_count,
        "mean_score",
        "high_risk_share",
        "previous_date",
        F.when(F.col("previous_date").isNotNull(), F.col("drift")).alias("drift"),
    )


def fraud_score_drift(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect daily drift in each gateway's fraud scores, which affects what gets blocked."""
    return measure_drift(History(spark, data_dir, policy).payments(), policy)
