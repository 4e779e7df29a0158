"""Approximate heavy hitters of string columns, in one scan and without shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256


def frequent_values(df: DataFrame, fields: Sequence[str], k: int = 2_000) -> DataFrame:
    """Return heavy-hitter candidates as `field_name`, `key_value`, `count_estimate`, `field_total`.

    The estimation error is at most about `1 / k` of the row count, so every value with a greater
    share is included. A field with no candidates yields one row with a null value.

    Each task builds a frequent-items sketch. The sketches are merged in a fixed number of groups,
    and only each group's top-k list is sent to the final single-partition aggregation.
    """
    partial_aggs, final_aggs = [], []
    for field in fields:
        top_col = f"{field}_top"
        total_col = f"{field}_total"
        sketch = F.expr(f"approx_top_k({field}, {k}, {5 * k})")
        partial_aggs += [sketch.alias(top_col), F.count(field).alias(total_col)]
        final_aggs.append(
            F.struct(
                F.lit(field).alias("field_name"),
                F.flatten(F.collect_list(top_col)).alias("top"),
                F.coalesce(F.sum(total_col), F.lit(0)).alias("field_total"),
            )
        )
    return (
        df.groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(*partial_aggs)
        .agg(F.array(*final_aggs).alias("fields"))
        .select(F.inline("fields"))
        .select("*", F.inline_outer("top").alias("key_value", "count"))
        .groupBy("field_name", "key_value", "field_total")
        .agg(F.sum("count").alias("count_estimate"))
        .select("field_name", "key_value", "count_estimate", "field_total")
    )
