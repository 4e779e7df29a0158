"""Connected components and nearest-source search on undirected graphs of any size and depth.

An edge is a row with two distinct nodes, `a` and `b`. Each iteration reads a materialized table,
so query plans stay small and losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators import kernels
from tillstream.operators.groups import union_by_name
from tillstream.sources.workspace import materialize

BLOCK_EDGES = 2**17


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with the `root` of its connected component.

    Each iteration merges every node into the neighbour with the lowest random priority. This
    shrinks the graph by a constant factor, so even a long chain takes O(log n) iterations
    (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020). Before merging, each task
    compresses the paths among its own edges, like a map-side combiner.

    `lineage` is a node's merge path from the root. Sorting by it keeps neighbours together.
    """
    merge_history = []
    for seed in count():
        merges, edges = _contract(edges, seed)
        merge_history.append(merges)
        if edges.isEmpty():
            break

    parent, position = F.col("into"), F.col("place")
    root_lineage = F.array(F.xxhash64(parent), position)
    components = merge_history.pop().select(
        "node", parent.alias("root"), root_lineage.alias("lineage")
    )
    for merges in reversed(merge_history):
        components = merges.join(
            components.withColumnRenamed("node", "into"), "into", "left"
        ).select(
            "node",
            F.coalesce("root", parent).alias("root"),
            F.coalesce(F.array_append("lineage", position), root_lineage).alias(
                "lineage"
            ),
        )
    return components


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction iteration and return the merges and the remaining edges.

    Each merge holds a node's parent (`into`) and its sort position (`place`).
    """

    def hash_priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    def priority_key(node_col: str) -> Column:
        return F.struct(
            hash_priority(node_col).alias("draw"), F.col(node_col).alias("node")
        )

    hashed_edges = edges.hint("rebalance", "b").withColumns(
        {"a_draw": hash_priority("a"), "b_draw": hash_priority("b")}
    )
    compressed_edges = hashed_edges.mapInPandas(
        kernels.shorten_paths, edges.select("a", "b").schema
    )
    star_edges = materialize(
        compressed_edges.withColumn("row", F.monotonically_increasing_id())
    )
    position = 2 * F.col("row") + F.col("side")
    parent = F.min(
        F.least(priority_key("a"), priority_key("b")).withField("place", position)
    )
    merges = materialize(
        star_edges.select("*", F.posexplode(F.array("b", "a")).alias("side", "node"))
        .groupBy("node")
        .agg(parent["node"].alias("into"), parent["place"].alias("place"))
    )
    remaining_edges = (
        star_edges.join(merges.selectExpr("node AS a", "`into` AS a_into"), "a")
        .join(merges.selectExpr("node AS b", "`into` AS b_into"), "b")
        .where(F.col("a_into") != F.col("b_into"))
        .select(
            F.greatest("a_into", "b_into").alias("a"),
            F.least("a_into", "b_into").alias("b"),
        )
    )
    return merges, materialize(remaining_edges.distinct())


def nearest_sources(
    edges: DataFrame, sources: DataFrame, edges_per_block: int = BLOCK_EDGES
) -> DataFrame:
    """Find the nearest source (`origin`) and its `distance` in hops for each reachable `node`.

    Node ids are strings, and ties go to the smallest origin. `sources` has a `node` column. `edges`
    also has a `locality` sort key, which only needs to keep neighbours roughly together.

    Edges are partitioned into blocks of bounded size, and each iteration propagates labels within
    the affected blocks until they converge. The iteration count thus depends on how many blocks a
    path crosses, not on its length. Each iteration writes only the labels it improved.
    """
    sort_cols = ["locality", "a", "b"]
    block_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(edges_per_block)
    )
    sorted_edges = edges.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    blocks = materialize(sorted_edges.select(block_id.alias("block"), "a", "b"))
    block_nodes = blocks.select(
        "block", F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    boundary_nodes = block_nodes.groupBy("node").count().where(F.col("count") > 1)
    boundary_nodes = boundary_nodes.select("node", F.lit(True).alias("is_border"))

    label_struct = F.struct("distance", "origin").alias("label")
    frontier = sources.withColumns({"distance": F.lit(0), "origin": F.col("node")})
    frontier = frontier.select("node", label_struct)
    label_updates = [frontier]
    while not frontier.isEmpty():
        seed_labels = block_nodes.join(frontier, "node").select(
            "block", F.col("node").alias("a"), "label.*"
        )
        affected_blocks = blocks.join(
            seed_labels.select("block").distinct(), "block", "left_semi"
        )
        candidate_labels = (
            union_by_name([affected_blocks, seed_labels])
            .groupBy("block")
            .applyInPandas(
                kernels.spread_labels, "node string, distance int, origin string"
            )
        )
        previous_labels = union_by_name(label_updates).withColumnRenamed(
            "label", "before"
        )
        improved_labels = materialize(
            union_by_name(
                [
                    previous_labels,
                    boundary_nodes,
                    candidate_labels.select("node", label_struct),
                ]
            )
            .groupBy("node")
            .agg(
                F.min("label").alias("label"),
                F.min("before").alias("before"),
                F.bool_or("is_border").alias("is_border"),
            )
            .where(
                F.coalesce(F.col("label") < F.col("before"), F.col("label").isNotNull())
            )
        )
        label_updates.append(improved_labels.select("node", "label"))
        frontier = improved_labels.where(F.col("is_border"))
    best_labels = (
        union_by_name(label_updates).groupBy("node").agg(F.min("label").alias("label"))
    )
    return best_labels.select("node", "label.*")
