"""Partition documents into shards of near-equal byte size using a k-d tree over their metadata.

A node that covers several shards is split along its widest dimension, at the size-weighted median
of its rows, or at the corresponding quantile if its shard count is odd. Each leaf is a shard of
similar documents, so a reader that filters by language or length can skip most shards.

All nodes of a level are split together. Their exact medians are found by histogram refinement:
every pass is a scan with a map-side aggregation, and only one row per node is collected.
"""

import json
from collections.abc import Sequence
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillstream.llm.batches import text_or_empty
from tillstream.operators.groups import splittable_join
from tillstream.operators.running import with_row_number
from tillstream.sources.workspace import materialize

TARGET_BYTES = 2**30
RECORD_OVERHEAD = 16

# A key packs a coordinate into its high bits and a tie-breaking hash into its low bits.
_COORDINATE_BITS, _TIE_BITS = 20, 42
_BUCKETS = 1024

# Duplicates are co-located up to this fraction of a shard, or the size of the largest document.
_GROUP_SHARE = 0.02


def _to_coordinate(documents: DataFrame, col_name: str) -> Column:
    """Map a column to a coordinate: its hash if non-numeric, its value if finite, else null."""
    if not isinstance(documents.schema[col_name].dataType, NumericType):
        return F.xxhash64(col_name).cast("double")
    value = F.col(col_name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _add_partition_keys(
    df: DataFrame, extents: list[list[float]], max_group_bytes: float
) -> DataFrame:
    """Add a `keys` column with one key per dimension, scaled to that dimension's global range.

    Duplicate texts use the position of the row with the smallest id. Unless their total size
    exceeds `max_group_bytes`, they also share their keys, so no split can separate them.
    """
    groups = df.groupBy("text_hash").agg(
        F.sum("size").alias("group_bytes"),
        F.min(F.struct("doc_id", "position")).alias("first"),
    )
    salt = F.when(F.col("group_bytes") > max_group_bytes, F.col("doc_id"))
    tiebreaker = F.shiftrightunsigned(F.xxhash64("text_hash", salt), 64 - _TIE_BITS)

    def build_key(axis: int, low: float | None, high: float | None) -> Column:
        if low == high:
            return tiebreaker
        scaled = (F.col("first.position")[axis] / 2 - low / 2) / (high / 2 - low / 2)
        quantized = F.coalesce(
            (scaled * (2**_COORDINATE_BITS - 1)).cast("long"), F.lit(0)
        )
        return F.shiftleft(quantized, _TIE_BITS) + tiebreaker

    keys = F.array(*(build_key(axis, *extent) for axis, extent in enumerate(extents)))
    joined_df = splittable_join(df.drop("position"), groups, "text_hash")
    return joined_df.withColumn("keys", keys).drop("first", "group_bytes")


def _lookup_node_value(values: np.ndarray) -> Column:
    """Look up the value for the row's node. A node is identified by its first `shard`."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<long>")[
        F.col("shard")
    ]


def _weighted_quantiles(
    points: DataFrame, low: np.ndarray, high: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Find each node's split, where the weight of rows with `key <= split` is nearest its target.

    A node's keys lie between `low` and `high`. If these differ, neither side of the split is empty.
    """
    splits = high.copy()
    bounds = (low, np.maximum(low, high - 1))
    low = np.where(low < high, low, high + 1)
    high = high.copy()
    targets = targets.copy()
    key = F.col("key")
    weight = F.col("weight")
    weight_before = F.col("before")
    while (low <= high).any():
        bucket_width = _lookup_node_value(np.maximum(high - low, 0) // _BUCKETS + 1)
        cumulative_weight = F.sum(weight).over(
            Window.partitionBy("shard").orderBy("bucket")
        )
        quantile_buckets = (
            points.filter(
                key.between(_lookup_node_value(low), _lookup_node_value(high))
            )
            .groupBy(
                "shard",
                F.call_function(
                    "div", key - _lookup_node_value(low), bucket_width
                ).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("weight"),
                F.min(key).alias("low"),
                F.max(key).alias("high"),
            )
            .withColumns(
                {
                    "before": cumulative_weight - weight,
                    "wanted": _lookup_node_value(targets),
                }
            )
            .filter(
                (weight_before < F.col("wanted"))
                & (F.col("wanted") <= weight_before + weight)
            )
        )
        for bucket in quantile_buckets.collect():
            node = bucket.shard
            low[node], high[node] = bucket.low, bucket.high
            targets[node] -= bucket.before
            if bucket.low == bucket.high:
                splits[node] = bucket.low - (2 * targets[node] < bucket.weight)
                low[node] += 1
    return splits.clip(*bounds)


def _split_level(
    points: DataFrame, leaf_counts: np.ndarray, num_dims: int
) -> DataFrame:
    """Split every node of a level. The node at shard `n` covers `leaf_counts[n]` shards."""
    keys = [F.col("keys")[axis] for axis in range(num_dims)]
    node_stats = points.groupBy("shard").agg(
        F.sum("size"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    split_axes, targets = np.zeros((2, len(leaf_counts)), np.int64)
    low, high = np.full((2, len(leaf_counts)), 2 ** (_COORDINATE_BITS + _TIE_BITS))
    for node, weight, min_keys, max_keys in node_stats.collect():
        if (num_leaves := int(leaf_counts[node])) > 1:
            axis = np.argmax(
                (np.array(max_keys) >> _TIE_BITS) - (np.array(min_keys) >> _TIE_BITS)
            )
            split_axes[node], low[node], high[node] = (
                axis,
                min_keys[axis],
                max_keys[axis],
            )
            targets[node] = weight * (num_leaves // 2) // num_leaves
    points = points.withColumn(
        "key", F.col("keys")[_lookup_node_value(split_axes).cast("int")]
    )
    in_right_child = F.col("key") > _lookup_node_value(
        _weighted_quantiles(points, low, high, targets)
    )
    child_node = F.col("shard") + F.when(
        in_right_child, _lookup_node_value(leaf_counts // 2)
    ).otherwise(0)
    # explode stops Catalyst from inlining this expression into the filters of every later level.
    return points.withColumn("shard", F.explode(F.array(child_node.cast("int")))).drop(
        "key"
    )


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and zero-based `slot` in the shard.

    A row's size is the UTF-8 byte length of its text (0 if null) plus `RECORD_OVERHEAD`. Nodes are
    split until the leaves are down to `target_bytes`; passing `shards` sets the target to the total
    size divided by that count. Duplicate texts share a shard unless there are too many for a
    balanced split. A shard's size deviates from the mean by about the largest document or 2%,
    whichever is greater, and a shard is empty only if its subtree has too few documents. Slots are
    sorted by the dimensions in the order given.

    `dimensions` are metadata columns. Ties are broken by hash, null or non-finite numbers map to
    the minimum coordinate, and any other null is treated as a distinct value. Duplicate rows get
    adjacent slots. Other columns are ignored, and empty input produces empty output.
    """
    text, num_dims = text_or_empty(), len(dimensions)
    metadata_df = materialize(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.array(*(_to_coordinate(documents, name) for name in dimensions)).alias(
                "position"
            ),
        )
    )
    coords = [F.col("position")[axis] for axis in range(num_dims)]
    total_bytes, max_doc_bytes, *extents = metadata_df.agg(
        F.coalesce(F.sum("size"), F.lit(1)),
        F.coalesce(F.max("size"), F.lit(1)),
        *(F.array(F.min(coord), F.max(coord)) for coord in coords),
    ).first()
    shards = shards or ceil(total_bytes / target_bytes)

    points = materialize(
        _add_partition_keys(
            metadata_df,
            extents,
            max(max_doc_bytes, _GROUP_SHARE * total_bytes / shards),
        )
    )
    points = points.withColumn("shard", F.lit(0))
    leaf_counts = np.zeros(shards, np.int64)
    leaf_counts[0] = shards
    while (nodes := np.flatnonzero(leaf_counts > 1)).size:
        points = _split_level(points, leaf_counts, num_dims)
        left_counts = leaf_counts[nodes] // 2
        leaf_counts[nodes + left_counts], leaf_counts[nodes] = (
            leaf_counts[nodes] - left_counts,
            left_counts,
        )

    ranked_df = with_row_number(points, ["shard"], ["keys", "doc_id"], "place")
    slot = (F.col("place") - 1).alias("slot")
    return ranked_df.select("doc_id", "size", "text_crc32", "shard", slot)


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write a new directory with one Parquet file per `shard=N` partition, sorted by slot.

    Each row holds its `slot` and the whole `document` as a struct, to avoid column name collisions.
    """

    def with_join_keys(
        df: DataFrame, crc32: Column, *columns: Column | str
    ) -> DataFrame:
        key = F.struct(
            F.col("doc_id").cast("long").alias("id"), crc32.alias("crc32")
        ).alias("key")
        duplicate_rank = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        return df.select(key, *columns).withColumn("repeat", duplicate_rank)

    crc32 = F.crc32(text_or_empty().cast("binary"))
    (
        with_join_keys(documents, crc32, F.struct("*").alias("document"))
        .join(
            with_join_keys(assignment, F.col("text_crc32"), "shard", "slot"),
            ["key", "repeat"],
        )
        .select("shard", "slot", "document")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
