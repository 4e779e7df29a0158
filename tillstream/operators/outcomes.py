"""The outcome table: decisions aggregated by window, city and decision."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.times import format_duration, event_time
from tillstream.operators.decisions import decision_time
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import OUTCOME_KEY


def outcome_sums(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY, *extra_aggs: Column
) -> DataFrame:
    """Compute unrounded partial sums per key, which can be merged without losing precision.

    A decision is assigned to the window of its later event. Decisions without a city are excluded,
    though on a stream they still advance the watermark. `extra_aggs` adds further aggregates.
    """
    digit_cols = {
        "amount_digits": money.to_digits(F.col("paid_amount")),
        "score_digits": money.to_digits(F.col("fraud_score")),
    }
    sums = _group_by_outcome_key(decisions.withColumns(digit_cols), policy).agg(
        F.count("paid_amount").alias("order_count"),
        money.sum_limbs(F.col("amount_digits")).alias("exact_amount"),
        money.sum_limbs(F.col("score_digits"), money.SCORE_LIMBS).alias("exact_score"),
        *extra_aggs,
    )
    bounds = {
        f"window_{bound}": F.unix_millis(F.col("window")[bound])
        for bound in ("start", "end")
    }
    value_cols = [name for name in sums.columns if name not in ("window", *OUTCOME_KEY)]
    return sums.withColumns(bounds).select(*OUTCOME_KEY, *value_cols)


def _group_by_outcome_key(decisions: DataFrame, policy: Policy) -> GroupedData:
    df = decisions.withColumn("clock", event_time(decision_time()))
    if decisions.isStreaming:
        df = df.withWatermark("clock", format_duration(policy.grace_ms))
    # Referencing `clock` prevents this filter from being pushed down below the watermark.
    with_city = df.filter(F.col("shipping_city").isNotNull() | F.col("clock").isNull())
    window = F.window("clock", format_duration(policy.window_ms))
    return with_city.groupBy(window, "shipping_city", "decision")


def merge_sum_aggregates() -> list[Column]:
    """Return aggregate expressions that merge the partial sums from `outcome_sums`."""
    return [
        F.sum("order_count").alias("order_count"),
        money.merge_limb_sums(F.col("exact_amount")).alias("exact_amount"),
        money.merge_limb_sums(F.col("exact_score"), money.SCORE_LIMBS).alias(
            "exact_score"
        ),
    ]


def finalize_outcomes(sums: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert exact sums to the table's published columns, rounding only once."""
    order_count = F.col("order_count")
    return sums.select(
        *OUTCOME_KEY,
        order_count,
        money.to_cents(F.col("exact_amount")).alias("total_payment_amount"),
        money.mean_in_thousandths(F.col("exact_score"), order_count).alias(
            "average_fraud_score"
        ),
        *extra_cols,
    )


def summarize_outcomes(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the pair count, payment total and mean fraud score per window, city and decision.

    On a stream, a window accepts late decisions until the grace period after its end has passed.
    """
    return finalize_outcomes(outcome_sums(decisions, policy))
