"""Input schemas and the column order of derived tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def delivered(event_schema: StructType) -> StructType:
    """Return the event schema with the broker's `received_at` timestamp appended."""
    return StructType(
        [*event_schema.fields, StructField("received_at", TimestampType())]
    )


CHECKOUT_EVENT = _build_schema(
    event_id=StringType(),
    event_ts=LongType(),
    order_id=StringType(),
    customer_id=StringType(),
    customer_name=StringType(),
    customer_email=StringType(),
    customer_tier=StringType(),
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    discount_amount=DoubleType(),
    currency=StringType(),
    shipping_city=StringType(),
    sales_channel=StringType(),
)

PAYMENT_EVENT = _build_schema(
    event_id=StringType(),
    event_ts=LongType(),
    order_id=StringType(),
    payment_id=StringType(),
    payment_method=StringType(),
    payment_status=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    gateway=StringType(),
    fraud_score=DoubleType(),
    failure_reason=StringType(),
)

CART_REQUEST = _build_schema(
    event_id=StringType(),
    event_ts=LongType(),
    order_id=StringType(),
    customer_id=StringType(),
    customer_tier=StringType(),
    product_id=StringType(),
    quantity=IntegerType(),
)

MESSAGE = _build_schema(
    message_id=LongType(),
    topic_partition=IntegerType(),
    received_at=TimestampType(),
    payload=StringType(),
)

PRODUCT = _build_schema(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    list_price=DoubleType(),
)

FRAUD_LABEL = _build_schema(payment_id=StringType(), is_fraud=BooleanType())

CHECKOUT = "checkout"
PAYMENT = "payment"
EVENT_KINDS = (CHECKOUT, PAYMENT)
EVENT_SCHEMAS = {CHECKOUT: CHECKOUT_EVENT, PAYMENT: PAYMENT_EVENT}
OTHER_KIND = {CHECKOUT: PAYMENT, PAYMENT: CHECKOUT}

VALID_CHECKOUT_COLUMNS = """
    event_id event_ts order_id customer_id customer_name customer_email customer_tier
    product_id product_name category quantity unit_price discount_amount expected_amount
    currency shipping_city sales_channel order_value_band
""".split()

VALID_COLUMNS = {CHECKOUT: VALID_CHECKOUT_COLUMNS, PAYMENT: PAYMENT_EVENT.names}

# The only columns of a valid event that pairing and the payment rules require.
RULE_INPUTS = {
    CHECKOUT: ["order_id", "event_ts", "expected_amount", "currency"],
    PAYMENT: [
        "order_id",
        "event_ts",
        "amount",
        "currency",
        "payment_status",
        "fraud_score",
    ],
}

DECISION_COLUMNS = """
    order_id checkout_event_id payment_event_id customer_id customer_name customer_email
    customer_tier product_id product_name category quantity expected_amount paid_amount
    order_currency payment_currency payment_id payment_method payment_status payment_gateway
    fraud_score failure_reason shipping_city sales_channel order_value_band checkout_ts
    payment_ts payment_latency_ms checkout_time_ist payment_time_ist decision
    is_fulfillment_ready
""".split()

BRIEF_DECISION_COLUMNS = """
    order_id checkout_event_id payment_event_id checkout_ts payment_ts expected_amount
    paid_amount decision
""".split()

FULFILLMENT_COLUMNS = """
    order_id customer_id customer_name customer_email product_id product_name quantity
    paid_amount payment_id payment_method shipping_city order_value_band checkout_time_ist
    payment_time_ist payment_latency_ms next_action
""".split()

REVIEW_COLUMNS = """
    order_id customer_id customer_name customer_email payment_id payment_status
    expected_amount paid_amount fraud_score failure_reason decision next_action
""".split()

OUTCOME_KEY = ["window_start", "window_end", "shipping_city", "decision"]
OUTCOME_VALUES = ["order_count", "total_payment_amount", "average_fraud_score"]

# Output table names, shared by the batch and streaming pipelines.
VALID_CHECKOUTS = "valid_checkouts"
REJECTED_CHECKOUTS = "rejected_checkouts"
VALID_PAYMENTS = "valid_payments"
DECISIONS = "order_payment_decisions"
FULFILLMENT = "fulfillment_ready_orders"
REVIEW = "payment_review_orders"
OUTCOMES = "payment_outcomes_5_minute"
ERROR_LOG = "processing_error_log"

VALID_OUTPUTS = {CHECKOUT: VALID_CHECKOUTS, PAYMENT: VALID_PAYMENTS}
