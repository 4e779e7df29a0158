"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one
segment differs by at most one bit. Such segments share a variant in which that bit is a wildcard,
so an equi-join on the variants finds every matching pair (Zhang et al., "HmSearch", SSDBM 2013).
The segments are much longer, and so more selective, than the `d + 1` needed for exact matching.

Fingerprints are deduplicated before the search. Those that share a segment value are grouped into
bounded posting lists, and each task emits only a spanning forest of the edges it verifies.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    SEGMENT_BYTES,
    split_at_whitespace,
    select_id_and_text,
    text_or_empty,
)
from tillstream.operators import kernels
from tillstream.operators.graph import connected_components
from tillstream.operators.groups import splittable_join
from tillstream.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
POSTING_SIZE = 1024

_MAX_PAIRS_IN_JOIN = 64
_EDGE_BATCH_SIZE = 2**18


def _count_bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return the count of ones minus zeros at each bit position across the shingle hashes."""
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    # Unpack each bit into a byte lane, eight per uint64. Sum at most 255 shingles to avoid a carry.
    lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    votes = np.add.reduceat(lanes, np.arange(0, len(lanes), 255)).view(np.uint8)
    return 2 * votes.sum(axis=0, dtype=np.int64) - len(hashes)


def fingerprint(
    text: bytes, shingle_words: int = SHINGLE_WORDS, chunk_bytes: int = SEGMENT_BYTES
) -> int:
    """Return the SimHash (bitwise majority of XXH64 shingle hashes) as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. Repeated shingles count every time,
    and a tied bit is 0. A text shorter than a shingle is one shingle; a text without words gives 0.
    The text is processed `chunk_bytes` at a time, which bounds memory without changing the result.
    """
    net_votes, words, is_short = 0, [], True
    for chunk in split_at_whitespace(text, chunk_bytes):
        overlap = words[max(0, len(words) + 1 - shingle_words) :]
        words = chunk.lower().split()
        words[:0] = overlap
        net_votes += _count_bit_votes(words, shingle_words)
        is_short &= len(words) < shingle_words
    if is_short:
        net_votes = _count_bit_votes(words, len(words))
    return int.from_bytes(np.packbits(net_votes > 0).tobytes(), "little", signed=True)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    return select_id_and_text(documents).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        fingerprint_udf(F.col("text").cast("binary")).alias("fingerprint"),
    )


def _segment_bit_masks(max_distance: int) -> list[list[int]]:
    """Return the single-bit masks of each segment as signed 64-bit integers."""
    count = max_distance // 2 + 1
    bits = (np.int64(1) << np.arange(64)).tolist()
    return [
        bits[low:high]
        for low, high in pairwise(64 * n // count for n in range(count + 1))
    ]


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(np.array(values, np.int64))


def _build_variant_index(
    fingerprints: DataFrame, max_distance: int, posting_size: int
) -> DataFrame:
    """Index each posting list by its exact segment value and by every deletion variant of it.

    A variant consists of the `wildcard` bit and the `rest` of the segment's `value`.
    """
    segments = _segment_bit_masks(max_distance)
    masks = _long_array_literal([sum(bits) for bits in segments])
    segmented = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("segment", "mask")
    ).withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
    salt_counts = segmented.groupBy("value").agg(
        F.ceil(F.count("*") / posting_size).alias("parts")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part")
    wildcards = F.array(*(_long_array_literal([0, *bits]) for bits in segments))
    return (
        splittable_join(segmented, salt_counts, "value")
        .groupBy("segment", "value", salt)
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn("wildcard", F.explode(wildcards[F.col("segment")]))
        .withColumn("rest", F.col("value").bitwiseAND(F.bitwise_not("wildcard")))
    )


def _spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
    nodes, node_indices = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[kernels.merge_steps(*node_indices.reshape(2, -1), len(nodes))[-1]]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges, buffer_size = [], 0
    for batch in batches:
        for postings in zip(*batch.columns):
            a, b = (members.values.to_numpy() for members in postings)
            distances = np.bitwise_count((a[:, None] ^ b).view(np.uint64))
            a_indices, b_indices = np.nonzero(distances <= max_distance)
            edges.append(np.stack([a[a_indices], b[b_indices]]))
            buffer_size += len(a_indices) + 1
            if buffer_size >= _EDGE_BATCH_SIZE:
                yield _spanning_forest(edges)
                edges, buffer_size = [], 0
    if edges:
        yield _spanning_forest(edges)


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    posting_size: int = POSTING_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same components as all pairs within `max_distance` bits.

    `fingerprints` must be unique on `fingerprint`. Posting lists with 0 at the wildcard bit join
    those with 1, and lists with equal segment values join without a wildcard, so no pair is joined
    twice per segment. False positives among small lists are filtered in the join, before Python.
    """
    variants = _build_variant_index(fingerprints, max_distance, posting_size)
    join_keys = ["rest", "wildcard", "segment"]
    wildcard_bit = F.col("value").bitwiseAND(F.col("wildcard"))

    def select_join_side(name: str, bit: Column) -> DataFrame:
        posting_cols = [
            F.col("part").alias(f"{name}_part"),
            F.col("members").alias(name),
        ]
        return variants.filter(wildcard_bit == bit).select(*join_keys, *posting_cols)

    def has_near_match(a: Column) -> Column:
        return F.exists(
            "ones", lambda b: F.bit_count(a.bitwiseXOR(b)).between(1, max_distance)
        )

    is_canonical_pair = (F.col("wildcard") != 0) | (
        F.col("zeros_part") <= F.col("ones_part")
    )
    is_large = F.size("zeros") * F.size("ones") > _MAX_PAIRS_IN_JOIN
    return (
        select_join_side("zeros", F.lit(0))
        .join(select_join_side("ones", F.col("wildcard")), join_keys)
        .filter(is_canonical_pair & (is_large | F.exists("zeros", has_near_match)))
        .select("zeros", "ones")
        .hint("rebalance", "zeros", "ones")
        .mapInArrow(partial(_verify_candidates, max_distance), "a long, b long")
    )


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id and fingerprint with its component's representative (`keeper`)."""
    rows = materialize(_compute_fingerprints(documents, shingle_words))
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("claim"))
    )
    roots = connected_components(build_similarity_edges(fingerprints, max_distance))
    with_roots = fingerprints.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "claim", F.coalesce("root", "fingerprint").alias("root"))
    representatives = with_roots.groupBy("root").agg(F.min("claim").alias("keeper"))
    by_fingerprint = splittable_join(with_roots, representatives, "root").select(
        "fingerprint", "keeper"
    )
    return splittable_join(rows, by_fingerprint, "fingerprint")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every input row.

    `component_id` is the smallest id in the row's connected component; it is null only if all of
    those ids are null. Null and blank texts have fingerprint 0, which is matched like any other.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    rows = _with_representatives(documents, shingle_words, max_distance)
    return rows.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicates` component: the one with the smallest id.

    Rows are selected using only ids and hashes. The texts are then joined to just the keys of the
    dropped or duplicated rows, in one join, so they are shuffled at most once.
    """

    def build_key(text_hash: Column) -> Column:
        doc_id = F.col("doc_id").cast("long").alias("doc_id")
        return F.struct(doc_id, text_hash.alias("text_hash")).alias("key")

    is_representative = F.col("key") == F.struct("keeper.doc_id", "keeper.text_hash")
    duplicate_keys = materialize(
        _with_representatives(documents, shingle_words, max_distance)
        .withColumn("key", build_key(F.col("text_hash")))
        .groupBy("key", is_representative.alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
        .drop("count")
    )
    rows = documents.select(
        F.struct("*").alias("document"), build_key(F.xxhash64(text_or_empty()))
    )
    deduplicated = rows.join(duplicate_keys, "key", "left_anti")
    if not (repeated_representatives := duplicate_keys.filter("stays")).isEmpty():
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        ranked = rows.join(repeated_representatives, "key", "left_semi").withColumn(
            "place", row_number
        )
        deduplicated = deduplicated.unionByName(
            ranked.filter(F.col("place") == 1).drop("place")
        )
    return deduplicated.select("document.*")
