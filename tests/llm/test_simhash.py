import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_rows
from tillstream.llm import jobs, simhash


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) + 1 - shingle_size, bool(words)))
    shingles = [" ".join(words[start : start + shingle_size]) for start in starts]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if votes > len(hashes) / 2
    )


def find_components(nodes, edges) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_components(fingerprints, max_distance: int = 4) -> dict[int, set[int]]:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_components(fingerprints, edges)


def brute_force_near_duplicates(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components([value for _, value in fingerprints])

    def get_canonical_id(value: int) -> int | None:
        ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in components[value] and doc_id is not None
        )
        return min(ids, default=None)

    return Counter(
        (doc_id, value, get_canonical_id(value)) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("length", [1, 4, 5])
@pytest.mark.parametrize("stretch_bytes", [0, 7, 300])
def test_fingerprints_are_independent_of_chunk_size(length, stretch_bytes):
    for text in [
        *(text or "" for _, text in EDGE_CASE_ROWS[:-1]),
        "a b c",
        "a  b   c d ",
        generate_text(2, 700),
    ]:
        actual = simhash.fingerprint(text.encode(), length, stretch_bytes)
        assert actual % 2**64 == reference_fingerprint(text, length)


@pytest.mark.parametrize(("distance", "posting_size"), [(4, 16), (1, 1024), (7, 1024)])
def test_connected_components_match_brute_force(spark, distance, posting_size):
    rng, fingerprints = random.Random(distance), {0, 2**63, 2**64 - 1}

    def flip_random_bits(
        value: int, num_bits: int, positions: range = range(64)
    ) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    for _ in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            flip_random_bits(base, distance),
            flip_random_bits(base, distance + 1),
        }
    cluster_center = rng.getrandbits(64)
    fingerprints |= {
        flip_random_bits(cluster_center, rng.randint(1, 7), range(20, 64))
        for _ in range(400)
    }
    signed = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = simhash.build_similarity_edges(
        fingerprints_df, distance, posting_size
    ).collect()
    assert find_components(signed, edges) == brute_force_components(signed, distance)
    assert len(edges) < len(signed)


def test_job_matches_brute_force(spark, corpus, corpus_texts):
    actual = jobs.near_copies(spark, corpus).collect()
    expected = brute_force_near_duplicates(corpus_texts.items())
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    )


def test_edge_case_rows_are_deduplicated_to_one_per_cluster(spark, spread_thin):
    rows = EDGE_CASE_ROWS + [
        (20 + n, f"{generate_text(5, 900)} edit{n}") for n in range(30)
    ]
    documents_df = make_documents_df(spark, rows)
    expected = brute_force_near_duplicates(rows)
    actual = simhash.find_near_duplicates(documents_df).collect()
    assert (
        Counter(
            (doc_id, value % 2**64, canonical_id)
            for doc_id, value, canonical_id in actual
        )
        == expected
    )

    deduplicated = collect_rows(simhash.drop_near_duplicates(documents_df))
    input_rows = collect_rows(documents_df)
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        {canonical_id for _, _, canonical_id in expected}
    )
    assert all(row in input_rows for row in deduplicated)


def test_duplicate_rows_and_ids_are_resolved_by_text(spark, spread_thin):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = (
        [(1, text_a)] * 3
        + [(2, text_a)] * 2
        + [(2, text_b), (None, text_b)]
        + [(None, "own")] * 2
    )
    deduplicated = (
        simhash.drop_near_duplicates(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(deduplicated) == Counter([(1, text_a), (2, text_b), (None, "own")])


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).isEmpty()
