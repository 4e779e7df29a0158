"""Tests for the corpus pipeline. The texts and the email address are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_rows, values
from tillstream.llm import jobs
from tillstream.llm.batches import TOKEN_ID_DTYPE
from tillstream.sources.workspace import materialize

ROWS = [
    *((n, generate_text(n, 1500)) for n in range(6)),
    (10, None),
    (11, "404 !!!"),
    (12, "漢字かな交じり文"),
    (20, generate_text(0, 1500).replace(" ", "\n ")),
    (30, generate_text(1, 1500) + " kalo"),
    (40, f"{generate_text(40, 50)} nobody@mail.example"),
]
LANGUAGES = [None if doc_id in (5, 12) else "xx" for doc_id, _ in ROWS]


def collect_stage_results(spark, docs) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, "unused")))
    return results


def test_each_stage_takes_effect_and_keeps_clean_documents(spark):
    input_df = make_documents_df(spark, ROWS, lang=LANGUAGES)
    *stage_dfs, pieces_df = collect_stage_results(spark, input_df)
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    remaining_ids = [[20, 30, 40], [30, 40], [40], [40]]
    assert [values(df, "doc_id") for df in stage_dfs] == [
        [*range(6), *ids] for ids in remaining_ids
    ]
    expected = [*ROWS[:6], (40, f"{generate_text(40, 50)} [EMAIL]")]
    redacted_rows = values(stage_dfs[-1], "doc_id", "text", "n_chars")
    assert redacted_rows == [(doc_id, text, len(text)) for doc_id, text in expected]
    assert set(values(pieces_df, "doc_id")) == {*range(6), 40}


def test_run_packs_redacted_texts(spark, tmp_path, vocabularies):
    make_documents_df(spark, ROWS, lang=LANGUAGES).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id = 40").sort("start")
    )
    tokenizer = Tokenizer.from_file(str(vocabularies / jobs.PACKING_TOKENIZER))
    expected = tokenizer.encode(
        f"{generate_text(40, 50)} [EMAIL]", add_special_tokens=False
    ).ids
    packed_ids = b"".join(piece["ids"] for piece in pieces)
    assert np.frombuffer(packed_ids, TOKEN_ID_DTYPE).tolist() == [*expected, 1]


def test_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    paths = [str(tmp_path), str(tmp_path / "out")]
    table = "documents.parquet"
    input_counts = []

    def flaky_halving_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            return docs.withColumn(
                "text", F.raise_error("made-up crash").cast("string")
            )
        return docs.filter(F.col("doc_id") < input_counts[-1] / 2)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", flaky_halving_stage), ("second", flaky_halving_stage)],
    )
    make_documents_df(spark, ROWS[:4]).write.parquet(str(tmp_path / table))
    with pytest.raises(Exception, match="made-up crash"):
        corpus_pipeline.main(paths)
    corpus_pipeline.main(paths)
    assert values(corpus_pipeline.run(spark, *paths), "doc_id") == [0]
    assert input_counts == [4, 2, 2]

    make_documents_df(spark, ROWS[4:5]).write.parquet(
        str(tmp_path / table), mode="append"
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, *paths)


@pytest.mark.parametrize(
    ("rows", "kept"), [([], set()), (EDGE_CASE_ROWS, {None, -9, 5, 6, 7, 8, 2**62})]
)
def test_handles_edge_case_rows_and_empty_input(spark, rows, kept):
    *_, docs, pieces_df = collect_stage_results(
        spark, make_documents_df(spark, rows, lang=[str(n) for n, _ in rows])
    )
    assert docs.count() == len(kept)
    assert set(values(pieces_df, "doc_id")) == kept
