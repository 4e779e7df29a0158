import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, collect_rows, run_reference_sql
from tillstream.llm import exact_dedup, jobs

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, "hot" + " \t\n"[n % 3] * (1 + n % 4) + "text") for n in range(60)),
    *[(99, "hot text")] * 2,
    (None, "hot text"),
    *((200 + n, f"text {n % 25}") for n in range(40)),
    *enumerate(
        ["hot text ", " hot text", "Hot text", "hot text", " ", "\x0b"], start=300
    ),
]


def brute_force_dedup(rows) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": sorted_ids[0],
            "group_size": len(ids),
            "kept": rank == 0,
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for text, ids in groups.items()
        for sorted_ids in [sorted(ids, key=lambda x: (x is None, x))]
        for rank, doc_id in enumerate(sorted_ids)
    ]


@pytest.mark.parametrize("counters", [4, None])
def test_duplicate_groups_do_not_depend_on_hot_key_count(spark, counters):
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, ROWS), counters
    )
    assert_same_rows(collect_rows(result_df), brute_force_dedup(ROWS))


def test_retained_rows_are_unchanged(spark, spread_thin):
    input_df = make_documents_df(spark, ROWS)
    deduped_rows = collect_rows(exact_dedup.drop_exact_duplicates(input_df, counters=4))
    input_rows = collect_rows(input_df)
    expected_ids = [row["doc_id"] for row in brute_force_dedup(ROWS) if row["kept"]]
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(expected_ids)
    assert all(row in input_rows for row in deduped_rows)


def test_misra_gries_counts_are_within_error_bound(spark):
    rng, counters = random.Random(3), 9
    items = [int(rng.paretovariate(0.6)) for _ in range(20_000)]
    input_df = spark.createDataFrame([(item,) for item in items], "item long")
    summary = dict(exact_dedup.misra_gries(input_df, "item", counters).collect())
    assert 0 < len(summary) <= counters
    for item, count in Counter(items).items():
        assert 0 <= count - summary.get(item, 0) <= len(items) / (counters + 1)


def test_job_matches_reference_sql_without_python_udfs(spark, corpus, capsys):
    result_df = jobs.exact_copies(spark, corpus)
    assert_same_rows(
        collect_rows(result_df),
        run_reference_sql("exact_copies", corpus, ["documents"]),
    )
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
