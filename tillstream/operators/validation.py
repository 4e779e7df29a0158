"""Event validation and standardization. All functions support batch and streaming input.

An event is *unreadable* if it has no valid timestamp or contains NaN or infinity. A readable event
is either *valid* or *rejected* with the first rule it fails. Columns outside the event schema, such
as `received_at`, pass through validation unchanged.
"""

from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillstream.functions.choices import first_matching_label
from tillstream.functions.money import is_non_finite
from tillstream.functions.times import is_valid_timestamp
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import CHECKOUT, EVENT_SCHEMAS, PAYMENT

AUTHORIZED = "AUTHORIZED"
FAILED = "FAILED"
PENDING = "PENDING"
REVERSED = "REVERSED"

_UPPERCASE_COLUMNS = {
    CHECKOUT: ("customer_tier", "category", "currency", "sales_channel"),
    PAYMENT: ("payment_method", "payment_status", "currency", "gateway"),
}


def _subtotal() -> Column:
    return F.col("quantity") * F.col("unit_price")


def _validation_rules(kind: str) -> dict[str, Column]:
    """Return the predicates a valid event satisfies, keyed by rejection reason, in check order."""
    if kind == CHECKOUT:
        return {
            "MISSING_ORDER_ID": F.col("order_id").isNotNull(),
            "MISSING_CUSTOMER_ID": F.col("customer_id").isNotNull(),
            "INVALID_QUANTITY": F.col("quantity") > 0,
            "INVALID_UNIT_PRICE": F.col("unit_price") > 0,
            "INVALID_DISCOUNT": F.col("discount_amount") >= 0,
            "DISCOUNT_EXCEEDS_SUBTOTAL": F.col("discount_amount") < _subtotal(),
            "MISSING_CURRENCY": F.col("currency").isNotNull(),
        }
    return {
        "MISSING_ORDER_ID": F.col("order_id").isNotNull(),
        "MISSING_PAYMENT_ID": F.col("payment_id").isNotNull(),
        "INVALID_AMOUNT": F.col("amount") > 0,
        "MISSING_CURRENCY": F.col("currency").isNotNull(),
        "MISSING_STATUS": F.col("payment_status").isNotNull(),
        "INVALID_FRAUD_SCORE": F.col("fraud_score").between(0.0, 1.0),
    }


def has_non_finite_number(kind: str) -> Column:
    """Return whether any double column of the event is NaN or infinite. Never null."""
    double_cols = [
        field.name for field in EVENT_SCHEMAS[kind] if field.dataType == DoubleType()
    ]
    return reduce(or_, (is_non_finite(F.col(name)) for name in double_cols))


def is_readable(kind: str) -> Column:
    """Return whether the event has a valid timestamp and no NaN or infinite values. Never null."""
    return is_valid_timestamp(F.col("event_ts")) & ~has_non_finite_number(kind)


@cache
def _is_valid(kind: str) -> Column:
    # Keep this a plain conjunction so that its predicates are pushed down to the scan.
    return reduce(and_, _validation_rules(kind).values(), is_readable(kind))


def is_valid(kind: str) -> Column:
    """Return whether the event passes `validate`. Never null."""
    return _is_valid(kind).eqNullSafe(True)


@cache
def _standardized_columns(kind: str, policy: Policy) -> dict[str, Column]:
    columns = {name: F.upper(name) for name in _UPPERCASE_COLUMNS[kind]}
    if kind == CHECKOUT:
        net = _subtotal() - F.col("discount_amount")
        bands = {"HIGH": net >= policy.high_value, "MEDIUM": net >= policy.medium_value}
        columns["expected_amount"] = F.round(net, 2)
        columns["order_value_band"] = first_matching_label(bands, "STANDARD")
    return columns


def validate(
    events: DataFrame, kind: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Filter to valid events and uppercase their code columns. Does not trim or deduplicate.

    For checkouts, also add `expected_amount`, the net amount rounded to two decimal places, and
    `order_value_band`, which is based on the unrounded net amount.
    """
    return events.filter(_is_valid(kind)).withColumns(
        _standardized_columns(kind, policy)
    )


def rejected_events(events: DataFrame, kind: str) -> DataFrame:
    """Return readable events that fail a rule, with their raw values and a `rejection_reason`."""
    violations = {
        reason: ~rule.eqNullSafe(True)
        for reason, rule in _validation_rules(kind).items()
    }
    return (
        events.filter(is_readable(kind))
        .select(
            *EVENT_SCHEMAS[kind].names,
            first_matching_label(violations).alias("rejection_reason")
        )
        .filter(F.col("rejection_reason").isNotNull())
    )


def unreadable_events(events: DataFrame, kind: str) -> DataFrame:
    """Return events with an invalid timestamp or a non-finite number, unchanged."""
    return events.filter(~is_readable(kind))


def has_status(status: str) -> Column:
    """Return whether a validated payment or a decision has the given payment status."""
    return F.col("payment_status") == status
