"""Reports on producer errors that drop decisions or split dashboard rows, with suggested fixes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import DAY_MS
from tillstream.operators.decisions import correlate
from tillstream.operators.groups import salted_left_join, union_by_name
from tillstream.operators.validation import is_valid
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import BRIEF_DECISION_COLUMNS, EVENT_KINDS
from tillstream.sources.inputs import Inputs
from tillstream.sources.workspace import materialize

# SQL expressions that convert each incorrectly used timestamp unit to milliseconds.
_TO_MILLIS_EXPRESSIONS = {
    "SECONDS": "try_multiply(event_ts, 1000)",
    "MICROSECONDS": "event_ts div 1000",
    "NANOSECONDS": "event_ts div 1000000",
}


def _normalize_text(text: str) -> Column:
    return F.lower(F.trim(text))


def event_time_repairs(
    spark: SparkSession, data_dir: str, plausible_within_ms: int = 7 * DAY_MS
) -> DataFrame:
    """Find event timestamps sent in the wrong unit and convert them to milliseconds.

    The unit is inferred from the conversion that puts the timestamp close to the arrival time.
    Timestamps in seconds fail silently: they pass validation as dates in 1970 but never match.
    """
    inputs = Inputs(spark, data_dir)

    def is_plausible(millis: Column) -> Column:
        arrival_ms = F.unix_millis("received_at")
        return millis.between(
            arrival_ms - plausible_within_ms, arrival_ms + plausible_within_ms
        )

    def try_convert_from(unit: str) -> Column:
        millis = F.expr(_TO_MILLIS_EXPRESSIONS[unit])
        repair = F.struct(F.lit(unit).alias("sent_in"), millis.alias("repaired_ts"))
        return F.when(is_plausible(millis), repair)

    def find_repairs(kind: str) -> DataFrame:
        return (
            inputs.events(kind)
            .withColumn(
                "repair", F.coalesce(*map(try_convert_from, _TO_MILLIS_EXPRESSIONS))
            )
            .filter(~is_plausible(F.col("event_ts")) & F.col("repair").isNotNull())
            .select(
                F.lit(kind).alias("event_kind"),
                "event_id",
                "order_id",
                "event_ts",
                "repair.*",
                is_valid(kind).alias("passed_validation"),
            )
        )

    return union_by_name(map(find_repairs, EVENT_KINDS))


def near_miss_pairs(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return decisions for pairs whose order ids differ only in case or surrounding spaces.

    `order_id` is the normalized id; `checkout_sent_id` and `payment_sent_id` are the raw ids.
    Each such pair includes a variant, so two events with the most common spelling are never joined.
    """
    history = History(spark, data_dir, policy)
    id_columns = {"sent_id": F.col("order_id"), "order_id": _normalize_text("order_id")}
    checkouts, payments = (
        history.valid(kind).withColumns(id_columns) for kind in EVENT_KINDS
    )
    frequency_window = Window.partitionBy("order_id").orderBy(
        F.desc("count"), "sent_id"
    )
    spelling_counts = union_by_name([checkouts, payments]).groupBy(*id_columns).count()
    ranked = spelling_counts.withColumn("place", F.row_number().over(frequency_window))
    variants = materialize(ranked.filter(F.col("place") > 1).select("sent_id"))
    join_inputs = [
        (checkouts.join(variants, "sent_id", "semi"), payments),
        (
            checkouts.join(variants, "sent_id", "anti"),
            payments.join(variants, "sent_id", "semi"),
        ),
    ]
    return (
        union_by_name(correlate(*sides, policy) for sides in join_inputs)
        .filter(F.col("checkout_sent_id") != F.col("payment_sent_id"))
        .select(*BRIEF_DECISION_COLUMNS, "checkout_sent_id", "payment_sent_id")
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city name variants that split rows in the outcome table to their canonical spelling.

    Variants differ only in case or surrounding spaces. The canonical spelling is the one with the
    most valid checkouts, with ties broken in ascending lexicographic order.
    """
    spelling = F.col("shipping_city")
    checkout_count = F.col("checkout_count")
    spelling_counts = (
        History(spark, data_dir)
        .checkouts()
        .groupBy(spelling)
        .agg(F.count("*").alias("checkout_count"))
        .withColumn("city", _normalize_text("shipping_city"))
    )
    canonical_cities = spelling_counts.groupBy("city").agg(
        F.min_by(spelling, F.struct(-checkout_count, spelling)).alias("usual_spelling"),
        F.sum(checkout_count).alias("city_checkout_count"),
    )
    return (
        salted_left_join(
            spelling_counts, canonical_cities, "city", spread_by=["shipping_city"]
        )
        .filter(spelling != F.col("usual_spelling"))
        .select(spelling, "usual_spelling", checkout_count, "city_checkout_count")
    )
