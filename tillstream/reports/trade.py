"""Sales reports: outcomes by city, revenue, conversion, products and customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_to, local_date
from tillstream.operators import decisions as rules
from tillstream.operators.groups import union_by_name
from tillstream.operators.nearest import with_surrounding_times
from tillstream.operators.pairing import paired
from tillstream.operators.pricing import TIER_RATES, with_catalogue
from tillstream.operators.running import (
    INSTANT,
    Reach,
    Running,
    segment_by_time,
    with_running_aggregates,
)
from tillstream.operators.validation import AUTHORIZED, has_status
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.sources.tables import ResultTable
from tillstream.sources.workspace import materialize, output_folder

_DECISION_COUNTS = {
    rules.READY: "ready_count",
    rules.NOT_AUTHORIZED: "not_authorized_count",
    rules.CURRENCY_MISMATCH: "currency_mismatch_count",
    rules.AMOUNT_MISMATCH: "amount_mismatch_count",
    rules.HIGH_FRAUD_RISK: "high_risk_count",
}

# 2^14 registers: 16 KB per sketch, with a standard error below 1%.
_SKETCH_PRECISION = 14


def city_outcome_dashboard(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize decisions by city and day, with the previous day's ready share for comparison."""
    decision = F.col("decision")
    counts = (
        F.count_if(decision == value).alias(name)
        for value, name in _DECISION_COUNTS.items()
    )
    window = Window.partitionBy("shipping_city").orderBy(F.unix_date("decision_date"))
    return (
        History(spark, data_dir, policy)
        .decisions()
        .filter(F.col("shipping_city").isNotNull())
        .groupBy(rules.decision_date(policy), "shipping_city")
        .agg(
            *counts,
            (F.count_if(decision == rules.READY) / F.count("*")).alias("ready_share"),
            F.avg("fraud_score").alias("mean_fraud_score"),
        )
        .withColumn(
            "previous_ready_share",
            F.max("ready_share").over(window.rangeBetween(-1, -1)),
        )
    )


def revenue_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up fulfilled revenue by day, city and category within each currency.

    Each order is counted once. `depth` is the number of grouped dimensions, which distinguishes a
    subtotal from a group with a null city or category.
    """
    dimensions = ["release_date", "shipping_city", "category"]
    grouping_sets = [
        ["currency", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    depth = sum(1 - F.grouping(dimension).cast("int") for dimension in dimensions)
    return (
        History(spark, data_dir, policy)
        .releases()
        .withColumn("release_date", local_date(F.col("released_ts"), policy.time_zone))
        .groupingSets(grouping_sets, "currency", *dimensions)
        .agg(
            depth.alias("depth"),
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("unit_count"),
            F.sum("paid_amount").alias("revenue"),
        )
        .select(
            "currency", "depth", *dimensions, "order_count", "unit_count", "revenue"
        )
    )


def checkout_funnel(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the checkout-to-fulfillment conversion funnel by channel, tier and value band."""
    history = History(spark, data_dir, policy)
    dimensions = ["sales_channel", "customer_tier", "order_value_band"]
    steps = ["checked_out", "payment_seen", "authorized", "ready"]
    checkouts = history.checkouts()
    payments = history.payments()
    step_dfs = [
        checkouts,
        paired(checkouts, payments, policy),
        paired(checkouts, payments.filter(has_status(AUTHORIZED)), policy),
        rules.ready_orders(checkouts, payments, policy, *dimensions),
    ]
    tagged_dfs = (
        df.select(*dimensions, "order_id", F.lit(step).alias("step"))
        for step, df in enumerate(step_dfs)
    )
    return (
        union_by_name(tagged_dfs)
        .groupBy(*dimensions, "order_id")
        .agg(F.max("step").alias("step"))
        .groupBy(*dimensions)
        .agg(
            *(
                F.count_if(F.col("step") >= step).alias(name)
                for step, name in enumerate(steps)
            )
        )
        .withColumn("conversion_rate", F.col("ready") / F.col("checked_out"))
    )


def top_products_by_city(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY, top: int = 5
) -> DataFrame:
    """List the `top` products with the most units to ship in each city."""
    history = History(spark, data_dir, policy)
    product_totals = (
        history.releases()
        .dropna(subset=["shipping_city", "product_id"])
        .groupBy("shipping_city", "product_id")
        .agg(F.sum("quantity").alias("unit_count"), F.count("*").alias("order_count"))
    )
    city_units = product_totals.groupBy("shipping_city").agg(
        F.sum("unit_count").alias("city_units")
    )
    # Spark applies the top-N limit within each task before shuffling by city.
    rank_window = Window.partitionBy("shipping_city").orderBy(
        F.desc("unit_count"), "product_id"
    )
    ranked = product_totals.withColumn("product_rank", F.row_number().over(rank_window))
    top_products = ranked.filter(F.col("product_rank") <= top).join(
        city_units, "shipping_city"
    )
    return with_catalogue(
        top_products, history.inputs.catalogue(), "product_name"
    ).select(
        "shipping_city",
        "product_rank",
        "product_id",
        "product_name",
        "unit_count",
        "order_count",
        (F.col("unit_count") / F.col("city_units")).alias("unit_share"),
    )


def peak_concurrent_waits(
    checkouts: DataFrame, payments: DataFrame, policy: Policy
) -> DataFrame:
    """Compute the peak number of concurrent payment waits for each window in which a wait starts.

    A wait ends with its first authorized payment, or times out after the match interval.
    """
    event_ts = F.col("event_ts")
    interval_ms = policy.match_interval_ms
    # Prefer a payment in the interval leading up to the checkout; otherwise use the first after it.
    prior_payment_ts = F.when(
        F.col("last_before") >= event_ts - interval_ms, F.col("last_before")
    )
    paid_at = F.coalesce(prior_payment_ts, "first_within", "first_after")
    waits = (
        with_surrounding_times(
            checkouts, payments.filter(has_status(AUTHORIZED)), interval_ms
        )
        .select(
            event_ts,
            F.least(paid_at, event_ts + interval_ms).alias("ends_at"),
            F.when(paid_at <= event_ts + interval_ms, 0)
            .otherwise(1)
            .alias("times_out"),
        )
        .filter(F.col("ends_at") > event_ts)
    )
    deltas = materialize(
        waits.selectExpr(
            "stack(2, event_ts, 1, times_out, ends_at, -1, 0) AS (instant, change, times_out)"
        )
        .groupBy(INSTANT)
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
            F.sum("times_out").alias("timed_out"),
        )
    )
    open_waits = Running(F.sum, F.col("change"))
    wait_counts = with_running_aggregates(
        segment_by_time(deltas, INSTANT), [], [INSTANT], level=open_waits
    )

    window_start = floor_to(F.col(INSTANT), policy.window_ms)
    concurrency = F.col("level")
    previous_concurrency = F.when(
        F.col(INSTANT) > window_start, concurrency - F.col("change")
    )
    return (
        wait_counts.groupBy(window_start.alias("window_start"))
        .agg(
            F.sum("started").alias("started_count"),
            F.sum("timed_out").alias("timed_out_count"),
            F.max(F.greatest(concurrency, previous_concurrency)).alias("peak_waiting"),
        )
        .filter(F.col("started_count") > 0)
    )


def awaiting_payment_peaks(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report peak concurrent checkouts awaiting payment, to size stock reservations for sales."""
    history = History(spark, data_dir, policy)
    return peak_concurrent_waits(history.checkouts(), history.payments(), policy)


def tier_periods(checkouts: DataFrame) -> DataFrame:
    """Compute the validity periods of each customer's tiers. The highest tier wins timestamp ties.

    Each period is keyed by `valid_to`, the customer's next timestamp with a different tier, so all
    periods can be assigned in a single pass.
    """
    tiers = list(TIER_RATES)
    event_ts = F.col("event_ts")
    tier_index = F.col("level")
    known_tier_checkouts = checkouts.filter(F.col("customer_tier").isin(tiers))
    tier_observations = known_tier_checkouts.groupBy("customer_id", event_ts).agg(
        (F.max(F.array_position(F.lit(tiers), F.col("customer_tier"))) - 1).alias(
            "level"
        )
    )
    next_ts_by_tier = {
        tier: Running(F.min, F.when(tier_index == index, event_ts), Reach.AFTER)
        for index, tier in enumerate(tiers)
    }
    other_tier_ts = (
        F.when(tier_index != index, F.col(tier)) for index, tier in enumerate(tiers)
    )
    periods = with_running_aggregates(
        segment_by_time(tier_observations, "event_ts"),
        ["customer_id"],
        ["event_ts"],
        **next_ts_by_tier,
    ).select(
        "customer_id", event_ts, tier_index, F.least(*other_tier_ts).alias("valid_to")
    )
    return (
        known_tier_checkouts.join(periods, ["customer_id", "event_ts"])
        .groupBy("customer_id", "valid_to", tier_index)
        .agg(
            F.min(event_ts).alias("valid_from"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .withColumn("customer_tier", F.lit(tiers)[tier_index])
        .select("customer_id", "valid_from", "valid_to", "customer_tier", "order_count")
    )


def customer_tier_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 history of each customer's discount tier."""
    table = ResultTable(output_folder(spark, output_dir) / "customer_tier_history")
    return table.replace(tier_periods(History(spark, data_dir).checkouts()))


def customer_sketches(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count ready pairs and build a HyperLogLog sketch of their customers by city and day."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_PRECISION)
    return (
        decisions.filter(
            F.col("is_fulfillment_ready") & F.col("shipping_city").isNotNull()
        )
        .groupBy("shipping_city", rules.decision_date(policy))
        .agg(F.count("*").alias("pair_count"), sketch.alias("customers"))
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of sketches into estimates by city and day, by city, by day and overall."""
    breakdown = F.lit(["city_day", "city", "day", "total"])[F.grouping_id()]
    return (
        sketches.cube("shipping_city", "decision_date")
        .agg(
            breakdown.alias("breakdown"),
            F.sum("pair_count").alias("pair_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
        )
        .select(
            "breakdown",
            "shipping_city",
            "decision_date",
            "pair_count",
            "customer_estimate",
        )
    )


def approx_distinct_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Store mergeable daily sketches and use them to estimate distinct paying customers."""
    sketches = customer_sketches(
        History(spark, data_dir, policy).ready_decisions(), policy
    )
    table = ResultTable(output_folder(spark, output_dir) / "customer_sketches")
    return combine_sketches(table.replace(sketches))
