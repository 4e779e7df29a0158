"""NumPy and pandas kernels, each processing one bounded batch or block of rows at a time.

The module is pickled by value, so executors need only numpy and pandas, not this library.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

_EDGES_PER_CHUNK = 500_000


def compose_clamps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compose each row's [low, high] clamp with all preceding ones in its group (a prefix scan).

    Rows must be sorted within groups, with a 1-based `rank`. A group may span batches.
    """
    carry = (0, 0)
    for batch in batches:
        low = np.append(carry[0], batch["low"])
        high = np.append(carry[1], batch["high"])
        num_preceding = np.minimum(np.append(0, batch["rank"] - 1), np.arange(len(low)))
        stride = 1
        while (indices := np.flatnonzero(num_preceding >= stride)).size:
            bounds = low[indices], high[indices]
            low[indices] = low[indices - stride].clip(*bounds)
            high[indices] = high[indices - stride].clip(*bounds)
            stride *= 2
        carry = (low[-1], high[-1])
        yield batch.assign(low=low[1:], high=high[1:])


def _chunks(batches: Iterator[pd.DataFrame], min_rows: int) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def merge_steps(a: np.ndarray, b: np.ndarray, num_nodes: int) -> list[np.ndarray]:
    """Return the node labels after each round of min-neighbour hooking and pointer jumping.

    Nodes are numbered from 0. Labels converge to the lowest node of each component in a
    logarithmic number of rounds.
    """
    labels = [np.arange(num_nodes)]
    while (is_unmerged := a != b).any():
        a = a[is_unmerged]
        b = b[is_unmerged]
        parent = np.arange(num_nodes)
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        labels.append(parent[labels[-1]])
        a, b = parent[a], parent[b]
    return labels


def shorten_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compress each chunk of edges into star graphs with the same connectivity.

    An edge joins `a` and `b`, with priorities `a_draw` and `b_draw`. The centre `b` of a star is
    its lowest-priority node, and the leaves are emitted in merge order to preserve locality.
    """
    for edges in _chunks(batches, _EDGES_PER_CHUNK):
        endpoints = np.append(edges["a"], edges["b"])
        priority_order = np.argsort(np.append(edges["a_draw"], edges["b_draw"]))
        node_codes = np.empty(len(endpoints), np.int64)
        node_codes[priority_order], nodes = pd.factorize(endpoints[priority_order])
        labels = merge_steps(*node_codes.reshape(2, -1), len(nodes))
        merge_order = np.lexsort(labels)
        roots = labels[-1]
        leaves = merge_order[roots[merge_order] != merge_order]
        yield pd.DataFrame({"a": nodes[leaves], "b": nodes[roots[leaves]]})


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def spread_labels(block: pd.DataFrame) -> pd.DataFrame:
    """Propagate the minimum (distance, origin) label along a block's edges until convergence.

    A row with a non-null `b` is an edge between `a` and `b`. Any other row is a seed label for `a`.
    Each label is packed into one integer, and the whole frontier is expanded at each step.
    """
    is_edge = block["b"].notna().to_numpy()
    node_codes, nodes = pd.factorize(np.append(block["a"], block["b"]))
    endpoints = node_codes.reshape(2, -1)[:, is_edge]
    seeds = node_codes[: len(block)][~is_edge]
    neighbours = endpoints[::-1].ravel()[np.argsort(endpoints.ravel())]
    degrees = np.bincount(endpoints.ravel(), minlength=len(nodes))
    offsets = np.cumsum(degrees) - degrees

    seed_rows = block[~is_edge]
    unreached = np.iinfo(np.int64).max
    origin_codes, origins = pd.factorize(seed_rows["origin"], sort=True)
    labels = np.full(len(nodes), unreached)
    np.minimum.at(
        labels,
        seeds,
        seed_rows["distance"].to_numpy(np.int64) * len(origins) + origin_codes,
    )
    frontier = np.unique(seeds)
    while frontier.size:
        targets = neighbours[concat_ranges(offsets[frontier], degrees[frontier])]
        candidate_labels = np.repeat(labels[frontier] + len(origins), degrees[frontier])
        frontier = np.unique(targets[candidate_labels < labels[targets]])
        np.minimum.at(labels, targets, candidate_labels)
    is_reached = labels != unreached
    distance, origin_codes = np.divmod(labels[is_reached], len(origins))
    return pd.DataFrame(
        {
            "node": nodes[is_reached],
            "distance": distance,
            "origin": origins[origin_codes],
        }
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
