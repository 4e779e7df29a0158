import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, collect_rows
from tillstream.llm import jobs, sharding


def group_by_shard(assignments: list[dict]) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in sorted(assignments, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def weights(assignments: list[dict]) -> list[int]:
    return [
        sum(row["size"] for row in rows)
        for rows in group_by_shard(assignments).values()
    ]


def test_job_balances_forty_shards(spark, corpus, corpus_texts):
    assignments = collect_rows(jobs.balanced_shards(spark, corpus))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in corpus_texts.items()
    )
    assert list(group_by_shard(assignments)) == list(range(40))
    mean_shard_size = sum(weights(assignments)) / 40
    max_doc_size = max(row["size"] for row in assignments)
    assert all(
        abs(size - mean_shard_size) <= max_doc_size for size in weights(assignments)
    )

    rows_by_text = defaultdict(list)
    for row in assignments:
        rows_by_text[corpus_texts[row["doc_id"]]].append(row)
    small_groups = [
        rows
        for rows in rows_by_text.values()
        if len(rows) * rows[0]["size"] <= max_doc_size
    ]
    assert all(len({row["shard"] for row in rows}) == 1 for rows in small_groups)


def test_shards_are_axis_aligned_boxes_of_target_size(spark):
    grid = [(n, f"{n:04}", n % 32, float(n // 32)) for n in range(1024)]
    documents_df = spark.createDataFrame(
        grid, "doc_id long, text string, x int, y double"
    )
    assignments = collect_rows(
        sharding.assign_shards(documents_df, ["x", "y"], target_bytes=256 * 20)
    )
    quadrant_counts = [
        Counter((row["doc_id"] % 32 // 16, row["doc_id"] // 32 // 16) for row in rows)
        for rows in group_by_shard(assignments).values()
    ]
    assert quadrant_counts == [{(x, y): 256} for x in (0, 1) for y in (0, 1)]


def test_skewed_text_and_source_are_split_across_shards(spark):
    rng = random.Random(9)
    rows = [
        (n, f"{n}" * rng.randint(1, 30) if n % 3 else "hot" * 20) for n in range(6000)
    ]
    documents_df = make_documents_df(
        spark, rows, source=[rng.choice(["a", "a", "b", None]) for _ in rows]
    )
    shard_sizes = weights(
        collect_rows(
            sharding.assign_shards(documents_df, jobs.SHARD_DIMENSIONS, shards=7)
        )
    )
    assert len(shard_sizes) == 7 and max(shard_sizes) < 1.01 * min(shard_sizes)


def test_edge_case_rows_are_assigned_and_written_once(spark, tmp_path):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assignments_df = sharding.assign_shards(
        documents_df, jobs.SHARD_DIMENSIONS, shards=4
    )
    sharding.write_shards(documents_df, assignments_df, str(tmp_path / "shards"))
    written_rows = []
    for shard, rows in group_by_shard(collect_rows(assignments_df)).items():
        (file,) = (tmp_path / f"shards/shard={shard}").glob("*.parquet")
        file_rows = pq.ParquetFile(file).read()["document"].to_pylist()
        assert [row["doc_id"] for row in file_rows] == [row["doc_id"] for row in rows]
        written_rows += file_rows
    assert_same_rows(written_rows, collect_rows(documents_df))


def test_handles_empty_input(spark):
    assert sharding.assign_shards(
        make_documents_df(spark, []), ["lang"], shards=3
    ).isEmpty()
