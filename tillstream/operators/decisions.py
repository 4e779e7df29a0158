"""Payment decision rules and routing for checkout-payment pairs."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.choices import first_matching_label
from tillstream.functions.times import local_date, format_local_time
from tillstream.operators.nearest import first_and_last_per_step
from tillstream.operators.pairing import pair_events
from tillstream.operators.validation import AUTHORIZED, has_status
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import FULFILLMENT_COLUMNS, REVIEW_COLUMNS

NOT_AUTHORIZED = "PAYMENT_NOT_AUTHORIZED"
CURRENCY_MISMATCH = "CURRENCY_MISMATCH"
AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
HIGH_FRAUD_RISK = "HIGH_FRAUD_RISK"
READY = "READY_FOR_FULFILLMENT"

# Maps each decision to its next action, in order of precedence.
NEXT_ACTIONS = {
    NOT_AUTHORIZED: "RETRY_OR_CONTACT_CUSTOMER",
    CURRENCY_MISMATCH: "VERIFY_CURRENCY",
    AMOUNT_MISMATCH: "VERIFY_ORDER_TOTAL",
    HIGH_FRAUD_RISK: "SEND_TO_FRAUD_TEAM",
    READY: "ALLOCATE_INVENTORY",
}

_MARGINS_PER_BAND = 31
_LAST_BAND = 1e12


def amount_gap() -> Column:
    """Return the absolute difference between the expected and paid amounts."""
    return F.abs(F.col("expected_amount") - F.col("paid_amount"))


def is_high_risk(policy: Policy = DEFAULT_POLICY) -> Column:
    return F.col("fraud_score") >= policy.fraud_limit


def rule_failures(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Return the failure condition for each rule, in order of precedence."""
    return {
        NOT_AUTHORIZED: ~has_status(AUTHORIZED),
        CURRENCY_MISMATCH: F.col("order_currency") != F.col("payment_currency"),
        AMOUNT_MISMATCH: amount_gap() > policy.amount_tolerance,
        HIGH_FRAUD_RISK: is_high_risk(policy),
    }


def decision_column(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return a pair's decision: the first rule it fails, or `READY` if it passes them all."""
    return first_matching_label(rule_failures(policy), READY)


def next_action() -> Column:
    """Map a row's `decision` to its next action."""
    decision = F.col("decision")
    return first_matching_label(
        {action: decision == name for name, action in NEXT_ACTIONS.items()}
    )


def decision_time() -> Column:
    """Return the time a pair became complete: the later of its two event times."""
    return F.greatest("checkout_ts", "payment_ts")


def decision_date(policy: Policy = DEFAULT_POLICY) -> Column:
    return local_date(decision_time(), policy.time_zone).alias("decision_date")


@cache
def _decision_columns(policy: Policy) -> dict[str, Column]:
    checkout_ts = F.col("checkout_ts")
    payment_ts = F.col("payment_ts")
    decision = decision_column(policy)
    return {
        "payment_latency_ms": payment_ts - checkout_ts,
        "checkout_time_ist": format_local_time(checkout_ts, policy.time_zone),
        "payment_time_ist": format_local_time(payment_ts, policy.time_zone),
        "decision": decision,
        "is_fulfillment_ready": decision == READY,
    }


def with_decision(pairs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the decision, payment latency and both local event times to each pair."""
    return pairs.withColumns(_decision_columns(policy))


def correlate(
    checkouts: DataFrame, payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join validated events into pairs and apply the decision rules, in batch or streaming."""
    return with_decision(pair_events(checkouts, payments, policy), policy)


def passes_payment_rules(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether a valid payment passes the rules that do not depend on the checkout."""
    return has_status(AUTHORIZED) & ~is_high_risk(policy)


def pair_by_currency_and_amount(
    checkouts: DataFrame, payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the pairs with the same currency and amounts within tolerance. Batch only.

    The currency and a coarse amount band become part of the join key, so unrelated events that
    share a placeholder id are never joined.
    """
    margin = policy.amount_tolerance + 1
    expected = F.col("expected_amount")

    def to_band(amount: Column) -> Column:
        return F.floor(
            F.least(amount / (_MARGINS_PER_BAND * margin), F.lit(_LAST_BAND))
        )

    pairs = pair_events(
        checkouts.withColumn(
            "band",
            F.explode(
                F.sequence(to_band(expected - margin), to_band(expected + margin))
            ),
        ),
        payments.withColumn("band", to_band(F.col("amount"))),
        policy,
    )
    return pairs.filter(
        (F.col("checkout_band") == F.col("payment_band"))
        & (F.col("order_currency") == F.col("payment_currency"))
        & (amount_gap() <= policy.amount_tolerance)
    ).drop("checkout_band", "payment_band")


def ready_orders(
    checkouts: DataFrame, payments: DataFrame, policy: Policy, *group_cols: str
) -> DataFrame:
    """Return `order_id` and the checkout's `group_cols` for orders with a fulfillment-ready pair.

    The result may contain duplicates. Events with the same amount are first reduced to the first
    and last per interval, which avoids a join explosion when an order is a hot key in both feeds.
    """
    interval_ms = policy.match_interval_ms
    eligible_payments = payments.filter(passes_payment_rules(policy))
    pruned_checkouts = first_and_last_per_step(
        checkouts, [*group_cols, "currency", "expected_amount"], interval_ms
    )
    pruned_payments = first_and_last_per_step(
        eligible_payments, ["currency", "amount"], interval_ms
    )
    return pair_by_currency_and_amount(
        pruned_checkouts, pruned_payments, policy
    ).select(*group_cols, "order_id")


def route_to_fulfillment(decisions: DataFrame) -> DataFrame:
    """Select the fulfillment columns for the pairs that pass all rules."""
    ready_df = decisions.filter(F.col("is_fulfillment_ready"))
    return ready_df.withColumn("next_action", next_action()).select(
        *FULFILLMENT_COLUMNS
    )


def route_to_review(decisions: DataFrame) -> DataFrame:
    """Select the review columns for the pairs that fail a rule."""
    failed_df = decisions.filter(~F.col("is_fulfillment_ready"))
    return failed_df.withColumn("next_action", next_action()).select(*REVIEW_COLUMNS)


def release_candidates(decisions: DataFrame) -> DataFrame:
    """Return ready pairs as release candidates. The minimum row per order is the one to release."""
    return decisions.filter(F.col("is_fulfillment_ready")).select(
        "order_id",
        decision_time().alias("released_ts"),
        "payment_id",
        "paid_amount",
        F.col("order_currency").alias("currency"),
        "customer_id",
        "product_id",
        "category",
        "quantity",
        "shipping_city",
    )
