"""Manual review reports: unresolved orders, join fan-out by order and audit samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators.decisions import correlate, next_action, ready_orders
from tillstream.operators.groups import union_by_name
from tillstream.operators.nearest import count_partners
from tillstream.operators.running import with_row_number
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.sources.workspace import materialize


def build_review_queue(
    checkouts: DataFrame, payments: DataFrame, policy: Policy
) -> DataFrame:
    """Return the latest matched payment and queue position for each order without a ready pair.

    All pairs are counted, but only the latest matched payment is joined to its checkouts. The
    earliest matched checkout and payment always match each other, which gives the oldest decision.
    """
    interval_ms = policy.match_interval_ms
    event_ts = F.col("event_ts")
    n_pairs = F.col("checkouts") * F.col(f"payments_within_{interval_ms}")
    paid_at = F.when(
        F.col("payments") * F.col(f"checkouts_within_{interval_ms}") > 0, event_ts
    )
    pending_orders = materialize(
        count_partners({"checkouts": checkouts, "payments": payments}, [interval_ms])
        .groupBy("order_id")
        .agg(
            F.max(paid_at).alias("event_ts"),
            F.greatest(F.min(paid_at), F.min(F.when(n_pairs > 0, event_ts))).alias(
                "waiting_since"
            ),
            F.sum(n_pairs).alias("review_count"),
        )
        .filter(F.col("review_count") > 0)
        .join(
            ready_orders(checkouts, payments, policy).distinct(),
            "order_id",
            "left_anti",
        )
    )
    payment_columns = [
        "payment_id",
        "payment_status",
        "currency",
        "amount",
        "fraud_score",
    ]
    latest_payments = (
        payments.join(pending_orders, ["order_id", "event_ts"], "left_semi")
        .select("order_id", event_ts, *payment_columns)
        .distinct()
        .withColumn(
            "place", F.rank().over(Window.partitionBy("order_id").orderBy("payment_id"))
        )
        .filter(F.col("place") == 1)
    )
    display_columns = ["payment_id", "decision", "expected_amount"]
    unresolved = (
        correlate(checkouts, latest_payments, policy)
        .groupBy("order_id")
        .agg(F.min(F.struct(*display_columns)).alias("shown"))
        .select("order_id", "shown.*")
        .join(pending_orders, "order_id")
        .select(
            "order_id",
            "payment_id",
            "decision",
            next_action().alias("next_action"),
            "expected_amount",
            "waiting_since",
            "review_count",
        )
    )
    return with_row_number(
        unresolved, ["next_action"], ["waiting_since", "order_id"], "queue_position"
    )


def open_review_queue(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List orders not yet resolved by a successful payment, ranked oldest first per action."""
    history = History(spark, data_dir, policy)
    return build_review_queue(history.checkouts(), history.payments(), policy)


def order_fanout_report(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find orders where retries, duplicate events or placeholder ids cause join fan-out.

    Decisions are counted without running the full join, so the report stays cheap even for the
    skewed keys that make that join expensive.
    """
    history = History(spark, data_dir, policy)
    interval_ms = policy.match_interval_ms
    feeds = {"checkouts": history.checkouts(), "payments": history.payments()}
    ready_pairs = history.ready_decisions().select(
        "order_id", F.lit(True).alias("is_ready_pair")
    )
    decision_count = F.col("decision_count")
    ready_count = F.col("ready_count")
    return (
        union_by_name([count_partners(feeds, [interval_ms]), ready_pairs])
        .groupBy("order_id")
        .agg(
            F.sum("checkouts").alias("checkout_count"),
            F.sum("payments").alias("payment_count"),
            F.sum(F.col("checkouts") * F.col(f"payments_within_{interval_ms}")).alias(
                "decision_count"
            ),
            F.count("is_ready_pair").alias("ready_count"),
        )
        .filter(decision_count > 1)
        .withColumn(
            "in_both_branches", (ready_count > 0) & (ready_count < decision_count)
        )
    )


def sample_orders(decisions: DataFrame, per_decision: int, seed: int) -> DataFrame:
    """Return a sample of orders stratified by decision, with sampling weights.

    Sampling is deterministic: it selects the lowest hashes of the seed, decision and order id.
    """
    orders = materialize(decisions.select("decision", "order_id").distinct())
    stratum_size = F.col("stratum_orders")
    strata = orders.groupBy("decision").agg(F.count("*").alias("stratum_orders"))
    # Spark applies the top-N limit within each task before shuffling by decision.
    sample_hash = F.xxhash64(F.lit(seed), "decision", "order_id")
    sample_window = Window.partitionBy("decision").orderBy(sample_hash, "order_id")
    return (
        orders.withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= per_decision)
        .join(strata, "decision")
        .withColumn(
            "sample_weight", stratum_size / F.least(stratum_size, F.lit(per_decision))
        )
        .drop("place")
    )


def decision_audit_sample(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    per_decision: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of up to `per_decision` orders per decision for manual audit."""
    return sample_orders(
        History(spark, data_dir, policy).decisions(), per_decision, seed
    )
