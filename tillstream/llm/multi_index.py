"""Approximate maximum inner product search with an inverted multi-index.

The two halves of a vector are quantised separately, and each pair of centroids defines a cell. A
query probes cells in order of summed distance, using a heap to avoid enumerating them all, and the
candidates are reranked exactly (Babenko and Lempitsky, CVPR 2012). With the centroids augmented to
a common norm, the squared distance for each half is a constant minus twice the inner product, so
the negated inner product serves as the distance.

The number of cells to probe depends on the data, so it is tuned: a sample of the queries is
answered by brute force, and the smallest depth that reaches the target recall on them is used.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import lengths_to_offsets
from tillstream.operators import kernels
from tillstream.sources.workspace import materialize

TRAINING_VECTORS = 32_768
TUNING_QUERIES = 256
TARGET_RECALL = 0.96
BLOCK_ROWS = 8192

# Capping each half at 1,024 centroids limits the cell table to about a million rows.
_MAX_CENTROIDS = 1024
_ROWS_PER_CELL = 16
_KMEANS_ITERATIONS = 12
_BATCH_ROWS = 2048

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, cell long"


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for valid rows, deduplicated by id.

    Drops null ids, and vectors that are null, empty, all zero or have a null or non-finite
    component. If an id has several vectors, the lexicographically smallest is kept.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        is_valid
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each row to `width`."""
    lists = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first distinct points of a shuffled sample."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:num_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


class Codebooks(NamedTuple):
    """Centroids for the two vector halves. Centroids i and j map to cell `i * len(second) + j`."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.hsplit(vectors, 2)
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells by ascending summed distance. The heap holds each active row's next cell."""
        left, right = np.hsplit(query, 2)
        row_dists = -self.first @ left
        col_dists = -self.second @ right
        rows = np.argsort(row_dists, kind="stable")
        columns = np.argsort(col_dists, kind="stable")
        row_dists = row_dists[rows].tolist()
        col_dists = col_dists[columns].tolist()
        rows = (rows * len(col_dists)).tolist()
        columns = columns.tolist()
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] + columns[j]
            if j + 1 < len(col_dists):
                heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(row_dists):
                heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index.

    `entries` holds every valid vector with its `cell`, and `cell_sizes` the entry count per cell.
    """

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame


def _materialize_index(codebooks: Codebooks, entries: DataFrame) -> MultiIndex:
    entries = materialize(entries)
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(codebooks, cell_sizes, entries)


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()


def build_index(
    vectors: DataFrame, training_vectors: int = TRAINING_VECTORS
) -> MultiIndex:
    """Index all valid vectors, training the centroids on at most `training_vectors` of them.

    See `select_valid_vectors` for the validity rules. Vectors are treated as zero-padded to the
    length of the longest. Other columns are ignored.
    """
    valid_df = materialize(select_valid_vectors(vectors))
    num_vectors, max_dim = valid_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    num_centroids = min(ceil(sqrt(num_vectors / _ROWS_PER_CELL)), _MAX_CENTROIDS)
    sample = _to_matrix(
        _sample_vectors(valid_df, training_vectors)["embedding"],
        2 * ceil((max_dim or 1) / 2),
    )
    codebooks = Codebooks(
        *(_kmeans(half, num_centroids) for half in np.hsplit(sample, 2))
    )

    @F.arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(embeddings, codebooks.width)))

    return _materialize_index(
        codebooks, valid_df.withColumn("cell", assign_cell("embedding"))
    )


def prune_duplicate_vectors(index: MultiIndex, k: int) -> MultiIndex:
    """Drop duplicate vectors that cannot appear in any query's top `k`.

    Ties are broken by smallest id, so only the first `k` duplicates are needed, plus one in case
    the query's own id is among them. This bounds the work per query for any number of duplicates.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("cell", "embedding").orderBy("vec_id")
    )
    ranked_df = index.entries.withColumn("place", duplicate_rank)
    return _materialize_index(
        index.codebooks, ranked_df.filter(F.col("place") <= k + 1).drop("place")
    )


def _rerank(k: int, width: int, entries: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's exact top `k` within its `cells`, or overall if that column is absent."""
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["embedding"], width)
    query_ids = queries["vec_id"].to_numpy()
    top_rows = [np.arange(0)]
    top_scores = [np.zeros(0)]
    for i, query in enumerate(_to_matrix(queries["embedding"], width)):
        rows = np.arange(len(ids))
        if "cells" in queries.column_names:
            probed = queries["cells"][i].values.to_numpy()
            starts = np.searchsorted(cells, probed)
            rows = kernels.concat_ranges(
                starts, np.searchsorted(cells, probed, side="right") - starts
            )
        rows = rows[ids[rows] != query_ids[i]]
        # Unlike matmul, einsum gives identical vectors identical scores regardless of row position.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort([ids[rows], -scores])[:k]
        top_rows.append(rows[top_k])
        top_scores.append(scores[top_k])
    rows = np.concatenate(top_rows)
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids, [len(top_k) for top_k in top_rows[1:]] or 0
            ),
            "vec_id": ids[rows],
            "score": np.concatenate(top_scores),
            "cell": cells[rows],
        }
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _occupied_cells(
    codebooks: Codebooks, sizes: list[int], query: np.ndarray
) -> Iterator[int]:
    return filter(sizes.__getitem__, codebooks.traverse(query))


def tune_probe_depth(
    index: MultiIndex, sample: pa.Table, k: int, target_recall: float = TARGET_RECALL
) -> int:
    """Return how many non-empty cells to probe to reach the target recall on the query `sample`."""
    codebooks = index.codebooks
    sizes = index.cell_sizes.tolist()

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(k, codebooks.width, pa.table(batch), sample).to_batches()

    ground_truth = _select_top_k(
        index.entries.mapInArrow(brute_force_search, _CANDIDATE_SCHEMA), k
    )
    true_cells = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    )
    depths = []
    queries = _to_matrix(sample["embedding"], codebooks.width)
    for query_id, query in zip(sample["vec_id"].to_pylist(), queries):
        probes = enumerate(_occupied_cells(codebooks, sizes, query), start=1)
        depth_by_cell = {}
        for cell in true_cells.get(query_id, []):
            while cell not in depth_by_cell:
                depth, probed_cell = next(probes)
                depth_by_cell[probed_cell] = depth
            depths.append(depth_by_cell[cell])
    return int(np.quantile(depths or [1], target_recall, method="higher"))


def _assign_blocks(
    cell_sizes: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first block and block count.

    Small cells share a block, and oversized cells are split across several.
    """
    is_oversized = cell_sizes > block_rows
    shared_ids = lengths_to_offsets(np.where(is_oversized, 0, cell_sizes)) // block_rows
    num_splits = np.where(is_oversized, -(-cell_sizes // block_rows), 0)
    first_block = np.where(
        is_oversized,
        shared_ids[-1] + 1 + lengths_to_offsets(num_splits)[:-1],
        shared_ids[:-1],
    )
    return first_block, np.maximum(num_splits, 1)


def _probe(
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    block_rows: int,
    depth: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and block, listing the `cells` to probe in that block."""
    sizes, (first_block, block_count) = cell_sizes.tolist(), _assign_blocks(
        cell_sizes, block_rows
    )
    for batch in batches:
        for i, query in enumerate(_to_matrix(batch["embedding"], codebooks.width)):
            probed, num_candidates = [], 0
            for cell in _occupied_cells(codebooks, sizes, query):
                probed.append(cell)
                num_candidates += sizes[cell]
                if len(probed) >= depth and num_candidates > k:
                    break
            cells = np.array(probed, np.int32)
            blocks = kernels.concat_ranges(first_block[cells], block_count[cells])
            cells = np.repeat(cells, block_count[cells])[np.argsort(blocks)]
            blocks, counts = np.unique(blocks, return_counts=True)
            cell_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(counts).astype(np.int32), cells
            )
            rows = batch.take(np.full(len(blocks), i))
            yield rows.append_column("block", pa.array(blocks)).append_column(
                "cells", cell_lists
            )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    tuning_queries: int = TUNING_QUERIES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

    Queries are filtered by `select_valid_vectors`; the result is empty if none remain or the index
    is empty. The score is the exact inner product in double precision, with ties broken by smallest
    id. A query never matches its own id, and gets fewer than `k` results only if the index has too
    few other entries.

    Each task holds about `block_rows` entries and as many queries, regardless of skew in cell size
    or probe frequency.
    """
    spark = queries.sparkSession
    codebooks = index.codebooks
    index = prune_duplicate_vectors(index, k)
    queries = materialize(select_valid_vectors(queries))
    depth = tune_probe_depth(
        index, _sample_vectors(queries, tuning_queries), k, target_recall
    )

    def hash_bucket(num_buckets: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_buckets)

    num_salts = F.lit(ceil(queries.count() / block_rows) or 1)
    salted_queries = queries.withColumn("lane", hash_bucket(num_salts))
    probe = partial(_probe, codebooks, index.cell_sizes, block_rows, depth, k)
    probes = materialize(
        salted_queries.repartition(
            spark.sparkContext.defaultParallelism, "vec_id"
        ).mapInArrow(
            probe, f"{salted_queries.schema.toDDL()}, block long, cells array<int>"
        )
    )

    first_block, block_count = _assign_blocks(index.cell_sizes, block_rows)
    layout = pa.table(
        {
            "cell": np.arange(len(first_block)),
            "first": first_block,
            "count": block_count,
        }
    )
    entries = (
        index.entries.join(F.broadcast(spark.createDataFrame(layout)), "cell")
        .withColumn("block", F.col("first") + hash_bucket(F.col("count")))
        .join(
            probes.select("block", F.col("lane").alias("asked_by")).distinct(), "block"
        )
        .select("block", "asked_by", "cell", "vec_id", "embedding")
    )

    def rerank_block(block_entries: pa.Table, block_queries: pa.Table) -> pa.Table:
        return _rerank(k, codebooks.width, block_entries, block_queries)

    cogrouped = entries.groupBy("block", "asked_by").cogroup(
        probes.groupBy("block", "lane")
    )
    top_k_df = _select_top_k(cogrouped.applyInArrow(rerank_block, _CANDIDATE_SCHEMA), k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")
