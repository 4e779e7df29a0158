"""Catalogue prices and tier discounts for pricing carts and auditing checkouts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.choices import first_matching_label
from tillstream.functions.money import product_in_cents, product_as_double

# Discount rate applied to the subtotal for each customer tier, lowest tier first.
TIER_RATES = {
    "STANDARD": Decimal("0.00"),
    "SILVER": Decimal("0.05"),
    "GOLD": Decimal("0.10"),
}


def with_catalogue(df: DataFrame, catalogue: DataFrame, *columns: str) -> DataFrame:
    """Left join catalogue columns on `product_id`; they are null for unknown products.

    There is no broadcast hint: Spark broadcasts the catalogue while its measured size is under
    `spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles and splits skewed partitions.
    """
    return df.join(catalogue.select("product_id", *columns), "product_id", "left")


def _tier_rate() -> Column:
    rates = F.create_map(
        *(F.lit(part) for entry in TIER_RATES.items() for part in entry)
    )
    return F.try_element_at(rates, F.col("customer_tier"))


def _discount_and_net() -> tuple[Column, Column]:
    """Return the tier discount and net amount for `quantity` units at `unit_price`."""
    unit_price = F.col("unit_price")
    quantity = F.col("quantity")
    rate = _tier_rate()
    discount = product_in_cents(unit_price, quantity * rate)
    net = product_in_cents(unit_price, quantity) - discount
    return (
        F.coalesce(
            discount.cast("double"), product_as_double(unit_price, quantity * rate)
        ),
        F.coalesce(
            net.cast("double"), product_as_double(unit_price, quantity * (1 - rate))
        ),
    )


def price(carts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Price each cart, or record the failure reason in `pricing_error`. Supports streaming."""
    enriched_carts = (
        with_catalogue(carts, catalogue, "product_name", "category", "list_price")
        .withColumnRenamed("list_price", "unit_price")
        .withColumn("customer_tier", F.upper("customer_tier"))
    )
    error = first_matching_label(
        {
            "UNKNOWN_PRODUCT": F.col("unit_price").isNull(),
            "UNKNOWN_TIER": _tier_rate().isNull(),
            "INVALID_QUANTITY": F.coalesce("quantity", F.lit(0)) <= 0,
        }
    )
    discount, net = _discount_and_net()
    is_priced = F.col("pricing_error").isNull()
    return enriched_carts.withColumn("pricing_error", error).select(
        "event_id",
        "order_id",
        "customer_tier",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        F.when(is_priced, discount).alias("discount_amount"),
        F.when(is_priced, net).alias("expected_amount"),
        "pricing_error",
    )


def audit_prices(
    checkouts: DataFrame, catalogue: DataFrame, currency: str = "INR"
) -> DataFrame:
    """Return valid checkouts that differ from the catalogue or tier discount, with a `finding`.

    Prices are only compared for checkouts in `currency`, the currency of the catalogue.
    """
    in_catalogue_currency = F.col("currency") == currency
    finding = first_matching_label(
        {
            "UNKNOWN_PRODUCT": F.col("list_price").isNull(),
            "PRICE_DIFFERS": in_catalogue_currency
            & (F.col("unit_price") != F.col("list_price")),
            "UNKNOWN_TIER": F.col("due_discount").isNull(),
            "DISCOUNT_DIFFERS": F.col("discount_amount") != F.col("due_discount"),
        }
    )
    return (
        with_catalogue(checkouts, catalogue, "list_price")
        .select(
            "event_id",
            "order_id",
            "product_id",
            "customer_tier",
            "currency",
            "quantity",
            "unit_price",
            "list_price",
            "discount_amount",
            _discount_and_net()[0].alias("due_discount"),
        )
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
    )
