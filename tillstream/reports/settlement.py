"""Finance reports: duplicate charges, order balances and payment-to-checkout matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.choices import first_matching_label
from tillstream.functions.money import (
    added_subtotals,
    to_digits,
    exact_difference,
    exact_sum,
    limb_offset,
    subtotal,
)
from tillstream.operators.decisions import decision_column
from tillstream.operators.groups import union_by_name
from tillstream.operators.matching import match_fifo
from tillstream.operators.nearest import with_nearest_partner
from tillstream.operators.pairing import paired
from tillstream.operators.validation import AUTHORIZED, has_status
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import BRIEF_DECISION_COLUMNS


def _charges(payments: DataFrame) -> DataFrame:
    """Count and subtotal distinct payments by order, currency and magnitude (limb offset)."""
    digits = F.col("digits")
    return (
        payments.groupBy("order_id", "currency", "payment_id")
        .agg(to_digits(F.max("amount")).alias("digits"))
        .groupBy("order_id", "currency", limb_offset(digits))
        .agg(F.count("*").alias("charges"), subtotal(digits).alias("charged"))
        .select("order_id", "currency", "charges", "charged")
    )


def double_charges(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find orders matched to multiple distinct authorized payments and compute the refund due.

    Charges are deduplicated by payment id, so resent events and repeat checkouts do not add any.
    """
    history = History(spark, data_dir, policy)
    # Add the currency to the join key so that only events in the same currency match.
    checkouts, payments = (
        events.withColumn("order_id", F.struct("order_id", "currency"))
        for events in (
            history.checkouts(),
            history.payments().filter(has_status(AUTHORIZED)),
        )
    )
    # Pre-aggregate so that no task holds both this join's sort buffers and the totals below.
    amounts_due = (
        paired(checkouts, payments, policy)
        .groupBy("order_id.order_id", "currency")
        .agg(F.max("expected_amount").alias("due"))
    )
    charges = _charges(
        paired(payments, checkouts, policy).select("order_id.*", "payment_id", "amount")
    )
    charge_count = F.coalesce(F.sum("charges"), F.lit(0))
    charged_amount = exact_sum(F.col("charged"), added_subtotals)
    excess_amount = exact_difference(F.col("charged"), F.max("due"), added_subtotals)
    # Finalizing an exact sum is slow, so do it only for the orders that are reported.
    return (
        union_by_name([amounts_due, charges])
        .groupBy("order_id", "currency")
        .agg(
            charge_count.alias("charge_count"),
            F.when(charge_count > 1, charged_amount).alias("charged_amount"),
            F.max("due").alias("expected_amount"),
            F.greatest(F.when(charge_count > 1, excess_amount), F.lit(0.0)).alias(
                "excess_amount"
            ),
        )
        .filter(F.col("charge_count") > 1)
    )


def settle_orders(
    checkouts: DataFrame, payments: DataFrame, tolerance: float
) -> DataFrame:
    """Subtract the latest checkout total from distinct authorized payments by order and currency."""
    charges = _charges(payments.filter(has_status(AUTHORIZED)))
    checkout_amounts = checkouts.select(
        "order_id",
        "currency",
        F.struct("event_ts", "expected_amount").alias("checkout"),
    )
    due_amount = F.coalesce(F.max("checkout")["expected_amount"], F.lit(0.0))
    balance = F.col("balance")
    state_conditions = {
        "OVERPAID": balance > tolerance,
        "UNDERPAID": balance < -tolerance,
    }
    return (
        union_by_name([checkout_amounts, charges])
        .groupBy("order_id", "currency")
        .agg(
            due_amount.alias("due_amount"),
            exact_sum(F.col("charged"), added_subtotals).alias("authorized_amount"),
            exact_difference(F.col("charged"), due_amount, added_subtotals).alias(
                "balance"
            ),
        )
        .withColumn("balance_state", first_matching_label(state_conditions, "SETTLED"))
    )


def order_balances(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each order's amount due with authorized payments, ignoring the match interval."""
    history = History(spark, data_dir, policy)
    return settle_orders(
        history.checkouts(), history.payments(), policy.amount_tolerance
    )


def nearest_checkout_match(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate each payment against its nearest checkout to avoid fan-out from resubmissions."""
    history = History(spark, data_dir, policy)
    nearest_matches = with_nearest_partner(
        history.payments(),
        history.checkouts(),
        policy.match_interval_ms,
        ties_by=["expected_amount", "currency", "event_id"],
    )
    pairs = nearest_matches.withColumns(
        {
            "checkout_event_id": F.col("nearest.event_id"),
            "checkout_ts": F.col("nearest.event_ts"),
            "expected_amount": F.col("nearest.expected_amount"),
            "order_currency": F.col("nearest.currency"),
            "payment_event_id": F.col("event_id"),
            "payment_ts": F.col("event_ts"),
            "paid_amount": F.col("amount"),
            "payment_currency": F.col("currency"),
        }
    )
    decisions = pairs.withColumn("decision", decision_column(policy))
    return decisions.select(*BRIEF_DECISION_COLUMNS, "candidate_count")


def one_to_one_matching(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Match authorized payments to checkouts one-to-one in FIFO order."""
    history = History(spark, data_dir, policy)
    authorized_payments = history.payments().filter(has_status(AUTHORIZED))
    return match_fifo(history.checkouts(), authorized_payments, policy)
