"""Streaming jobs that deduplicate events and order releases so that each is counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.choices import sort_key
from tillstream.functions.times import local_date
from tillstream.operators.decisions import release_candidates
from tillstream.operators.groups import union_by_name
from tillstream.operators.pricing import with_catalogue
from tillstream.operators.validation import validate
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import EVENT_KINDS
from tillstream.sources.inputs import Inputs
from tillstream.sources.tables import AppendedTable, KeyedTable
from tillstream.streaming import stages
from tillstream.streaming.flow import Flow, drain

RELEASES = "order_releases"
DEMAND = "inventory_demand"


def store_first_per_key(flow: Flow, name: str, rows: DataFrame, key: str) -> None:
    """Deduplicate a stream by key, appending the smallest row from each key's first micro-batch.

    Rows are compared by their non-key columns in order, nulls last, and are never replaced once
    written. All rows with a null key are kept.

    `dropDuplicates` would keep an arbitrary row and shuffle all duplicates of a key to one task.
    Here the only state is a count per key, and a key is new if its count in the batch equals its
    running count. Both the count and the minimum are partially aggregated before the shuffle.
    """
    value_columns = [column for column in rows.columns if column != key]
    has_key = F.col(key).isNotNull()
    is_input_row = F.col("times_seen").isNull()
    key_counts = rows.filter(has_key).groupBy(key).agg(F.count("*").alias("times_seen"))
    table = AppendedTable(flow.folder / name)
    table.declare(rows.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Give each null-key row a unique ID so that it forms its own group. These rows come
        # directly from the source files, so a retried task assigns the same IDs.
        null_key_id = F.when(~has_key, F.monotonically_increasing_id())
        deduplicated = (
            batch_df.withColumn("loner", null_key_id)
            .groupBy(key, "loner")
            .agg(
                F.min(F.when(is_input_row, sort_key(value_columns))).alias("chosen"),
                (F.count_if(is_input_row) == F.max("times_seen")).alias("is_new"),
            )
            .filter(~has_key | F.col("is_new"))
            .select(key, "chosen.*")
        )
        if not table.commit(batch_id, deduplicated.select(*rows.columns)):
            drain(batch_df)

    writer = (
        union_by_name([rows, key_counts])
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    flow.start(name, writer, table)


def deduplicated_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate events before the join, so that producer retries do not duplicate decisions.

    The first valid event to arrive for each `event_id` is kept, even if later ones differ.
    """
    streams = Inputs(spark, data_dir).as_streams()
    stage_names = {kind: f"distinct_{kind}s" for kind in EVENT_KINDS}
    with Flow(spark, output_dir) as flow:
        for kind, name in stage_names.items():
            valid_events = validate(streams.events(kind), kind, policy)
            events_with_arrival_time = valid_events.select(
                "received_at", *schemas.VALID_COLUMNS[kind]
            )
            store_first_per_key(flow, name, events_with_arrival_time, "event_id")
        stages.store_decisions_of_stages(flow, stage_names, policy)
    return flow.read(schemas.DECISIONS).select(*schemas.BRIEF_DECISION_COLUMNS)


def store_releases(flow: Flow) -> None:
    candidates = release_candidates(flow.follow(schemas.DECISIONS))
    store_first_per_key(flow, RELEASES, candidates, "order_id")


def fulfill_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Release each ready order to the warehouse exactly once, using its earliest ready pair."""
    with Flow(spark, output_dir) as flow:
        stages.store_decisions(flow, Inputs(spark, data_dir), policy)
        store_releases(flow)
    return flow.read(RELEASES)


def _demand_changes(days: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sum stored and new demand, and return each product's rows from its first changed date on."""
    cumulative_window = Window.partitionBy("product_id").orderBy("release_date")
    changed_days = (
        days.groupBy("product_id", "release_date")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("unit_count").alias("unit_count"),
            F.bool_or("is_new").alias("is_new"),
        )
        .withColumn("units_to_date", F.sum("unit_count").over(cumulative_window))
        .withColumn("is_changed", F.bool_or("is_new").over(cumulative_window))
        .filter(F.col("is_changed"))
    )
    return with_catalogue(changed_days, catalogue, "product_name").select(
        "product_id",
        "release_date",
        "product_name",
        "order_count",
        "unit_count",
        "units_to_date",
    )


def store_demand(flow: Flow, catalogue: DataFrame, policy: Policy) -> None:
    """Upsert the units to allocate by product and day. The output table is the only state."""
    new_demand = flow.follow(RELEASES).select(
        "product_id",
        local_date(F.col("released_ts"), policy.time_zone).alias("release_date"),
        F.lit(1).alias("order_count"),
        F.col("quantity").alias("unit_count"),
        F.lit(True).alias("is_new"),
    )
    table = KeyedTable(flow.folder / DEMAND, ["product_id", "release_date"])
    table.declare(_demand_changes(new_demand, catalogue).schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_demand = table.read(keys_of=batch_df.select("product_id"))
        table.upsert(
            batch_id,
            _demand_changes(union_by_name([stored_demand, batch_df]), catalogue),
        )

    flow.start(DEMAND, new_demand.writeStream.foreachBatch(upsert_batch), table)


def inventory_demand_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain daily and cumulative counts of the units to allocate, counting each order once."""
    inputs = Inputs(spark, data_dir)
    with Flow(spark, output_dir) as flow:
        stages.store_decisions(flow, inputs, policy)
        store_releases(flow)
        store_demand(flow, inputs.catalogue(), policy)
    return flow.read(DEMAND)
