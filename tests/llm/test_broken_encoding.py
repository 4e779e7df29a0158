"""Crawled text may contain invalid UTF-8 bytes, which must never cause a job to fail."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import make_documents_df, generate_text
from tillstream.llm import jobs, pii

# Synthetic data, including the email address and password. Each U+FFFD is deliberately corrupted.
TEXTS = ["caf� nobody@mail.example � password=made-up", "�", generate_text(1, 40)]
REPLACEMENT, NOT_UTF8 = "�".encode(), b"\xff"

JOBS = [
    jobs.document_languages,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.packed_sequences,
    jobs.personal_data_spans,
    jobs.secret_spans,
    jobs.token_round_trip,
    jobs.toxicity_scores,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    valid_df = make_documents_df(
        spark, enumerate(TEXTS), lang=["xx"] * len(TEXTS)
    ).coalesce(1)
    corrupted_hex = F.replace(
        F.hex("text"), F.hex(F.lit(REPLACEMENT)), F.hex(F.lit(NOT_UTF8))
    )
    invalid_df = valid_df.withColumn("text", F.unhex(corrupted_hex).cast("string"))
    assert invalid_df.filter(~F.is_valid_utf8("text")).count() == 2
    paths = {}
    for name, df in {"broken": invalid_df, "mended": valid_df}.items():
        paths[name] = str(tmp_path_factory.mktemp(name))
        df.write.parquet(f"{paths[name]}/documents.parquet")
        df.select("doc_id", F.lit(0).alias("toxic")).write.parquet(
            f"{paths[name]}/labels.parquet"
        )
    return paths


@pytest.mark.parametrize("job", JOBS)
def test_invalid_utf8_is_read_as_replacement_characters(spark, pool, folders, job):
    actual, expected = pool.map(
        lambda path: sorted(job(spark, path).collect()), folders.values()
    )
    assert actual == expected and len(actual) == len(TEXTS)


def test_redaction_handles_invalid_utf8_and_preserves_text_without_pii(spark, folders):
    input_df = jobs.read_table(spark, folders["broken"]).sort("doc_id")
    redacted_rows = input_df.select(
        pii.redact_text(F.col("text")).cast("binary")
    ).collect()
    expected_text = TEXTS[0].replace("nobody@mail.example", "[EMAIL]")
    assert [text for text, in redacted_rows] == [
        expected_text.encode(),
        NOT_UTF8,
        TEXTS[2].encode(),
    ]
