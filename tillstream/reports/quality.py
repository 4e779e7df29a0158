"""Data quality reports: duplicates, missing or anomalous values, schema drift and hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField

from tillstream.functions import strict_json
from tillstream.operators.groups import union_by_name, sum_where
from tillstream.operators.pricing import audit_prices
from tillstream.operators.sketches import frequent_values
from tillstream.plans.history import History
from tillstream.schemas import CHECKOUT, EVENT_KINDS, EVENT_SCHEMAS, PAYMENT
from tillstream.sources.inputs import Inputs

_ID_FIELDS = {
    CHECKOUT: ["order_id", "customer_id", "product_id"],
    PAYMENT: ["order_id"],
}


def _with_event_kind(rows: DataFrame, kind: str) -> DataFrame:
    return rows.select(F.lit(kind).alias("event_kind"), "*")


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return duplicate event IDs with their delivery count, version count and arrival time span."""
    arrival_us = F.unix_micros("received_at")
    versions = (
        events.filter(F.col("event_id").isNotNull())
        .groupBy(*(name for name in events.columns if name != "received_at"))
        .agg(
            F.count("*").alias("copies"),
            F.min(arrival_us).alias("first_arrival"),
            F.max(arrival_us).alias("last_arrival"),
        )
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("copies").alias("delivery_count"),
            F.count("*").alias("version_count"),
            F.expr("(max(last_arrival) - min(first_arrival)) div 1000").alias(
                "spread_ms"
            ),
        )
        .filter(F.col("delivery_count") > 1)
    )


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once, including duplicates with conflicting values."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        _with_event_kind(find_duplicate_events(inputs.events(kind)), kind)
        for kind in EVENT_KINDS
    )


def profile_fields(rows: DataFrame) -> DataFrame:
    """Compute exact null, blank, non-finite and distinct counts for each column in one scan.

    Values are pre-aggregated before the shuffle, so low-cardinality columns are cheap to profile.
    """

    def cast_to_string(field: StructField) -> Column:
        value = F.col(field.name)
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0 if field.dataType == DoubleType() else value).cast("string")

    field_name = F.col("field_name")
    value = F.col("value")
    double_cols = [
        field.name for field in rows.schema if field.dataType == DoubleType()
    ]
    value_counts = (
        rows.select(*(cast_to_string(field).alias(field.name) for field in rows.schema))
        .unpivot([], rows.columns, "field_name", "value")
        .groupBy(field_name, value)
        .count()
    )
    all_fields = rows.sparkSession.range(1).select(
        F.explode(F.lit(rows.columns)).alias("field_name")
    )
    is_non_finite = field_name.isin(double_cols) & value.isin(
        "NaN", "Infinity", "-Infinity"
    )
    return (
        union_by_name([value_counts, all_fields])
        .groupBy(field_name)
        .agg(
            sum_where(F.lit(True), "count").alias("row_count"),
            sum_where(value.isNull(), "count").alias("null_count"),
            sum_where(F.trim(value) == "", "count").alias("blank_count"),
            sum_where(is_non_finite, "count").alias("non_finite_count"),
            F.count(value).alias("distinct_count"),
        )
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of both feeds, including those that validation never checks."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        _with_event_kind(profile_fields(inputs.events(kind).drop("received_at")), kind)
        for kind in EVENT_KINDS
    )


def payload_fields(messages: DataFrame) -> DataFrame:
    """Explode each well-formed message into one row per top-level field, with its JSON type."""
    payload = F.col("payload")
    map_schema = MapType(StringType(), StringType())
    parsed = strict_json.parse_object(strict_json.mark_strings(payload), map_schema)
    objects = (
        messages.select("message_id", payload, F.inline(F.array(parsed)))
        .filter(F.col("is_exact"))
        .withColumn(
            "names", strict_json.restore_field_names(payload, F.map_keys("value"))
        )
    )
    names = F.col("names")
    fields = F.arrays_zip(
        names.alias("field_name"), F.map_values("value").alias("literal")
    )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), field["field_name"]
        )

    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    deduplicated = F.when(
        has_duplicates, F.filter(fields, is_last_occurrence)
    ).otherwise(fields)
    return objects.select("message_id", F.inline(deduplicated)).select(
        "message_id",
        "field_name",
        strict_json.infer_marked_type(F.col("literal")).alias("json_type"),
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observed payload fields and JSON types, and whether each field is in the schema."""
    inputs = Inputs(spark, data_dir)

    def extract_fields(kind: str) -> DataFrame:
        is_declared = F.col("field_name").isin(EVENT_SCHEMAS[kind].names)
        fields = payload_fields(inputs.messages(kind)).withColumn(
            "is_declared", is_declared
        )
        return _with_event_kind(fields, kind)

    return (
        union_by_name(map(extract_fields, EVENT_KINDS))
        .groupBy("event_kind", "field_name", "json_type", "is_declared")
        .agg(
            F.count("*").alias("message_count"),
            F.min("message_id").alias("first_message_id"),
        )
    )


def heavy_hitter_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among each feed's order, customer and product IDs, such as placeholders.

    Every value with a relative frequency of at least `share` in its field is reported, and none
    below `share / 2`.
    """
    inputs = Inputs(spark, data_dir)
    resolution = int(20 / share)
    candidates = union_by_name(
        _with_event_kind(frequent_values(inputs.events(kind), fields, resolution), kind)
        for kind, fields in _ID_FIELDS.items()
    )
    is_heavy_hitter = F.col("count_estimate") >= 0.75 * share * F.col("field_total")
    return candidates.filter(F.col("key_value").isNotNull() & is_heavy_hitter)


def checkout_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid checkouts whose price or discount does not match the catalogue and tier rule."""
    history = History(spark, data_dir)
    return audit_prices(history.checkouts(), history.inputs.catalogue())
