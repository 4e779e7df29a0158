"""Tests for PII handling. All addresses and numbers are synthetic or well-known examples."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_rows
from tillstream.llm import jobs, pii, spans


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match, digits: 9 <= len(digits) <= 15,
    ),
}


def assert_base_spans(summary: list[dict], texts: dict[int, str]) -> None:
    assert len(summary) == len(texts)
    for row in summary:
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, texts[row["doc_id"]])
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        )
        expected_spans = [span for _, _, span in matches]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(
                span.startswith(f"{kind}:") for span in expected_spans
            )


def collect_findings(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(
        pii.find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    )
    return [
        [
            (span.kind, texts[doc_id][span.start : span.end], span.score)
            for span in doc_spans
        ]
        for doc_id, doc_spans in rows
    ]


def test_job_matches_reference_patterns(spark, corpus, corpus_texts):
    assert_base_spans(
        collect_rows(jobs.personal_data_spans(spark, corpus)), corpus_texts
    )


def test_base_spans_match_reference_on_random_strings(spark):
    rng = random.Random(4)
    fragments = [
        *"0012259...@@+- ()aé😀٣_",
        "1.2",
        "a.b",
        "+1 ",
        "4242424242424242",
        " version ",
    ]
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randint(1, 60))) for n in range(8000)
    }
    spans_df = pii.find_personal_data(make_documents_df(spark, texts.items()))
    summary = collect_rows(spans.summarize(spans_df, pii.BASE_KINDS))
    assert all(any(row[f"n_{kind}"] for row in summary) for kind in pii.BASE_KINDS)
    assert_base_spans(summary, texts)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32 EUR": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
        ],
        "IBAN DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "GB83 WEST 1234 5698 7654 32": [],
        "4242-4242-4242-4242": [("card", "4242-4242-4242-4242", 0.7)],
        "my Visa 4242424242424242": [("card", "4242424242424242", 1.0)],
        "my Visa 4242424242424243": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.4)],
        "12345678Z but not 12345678A": [("es_dni", "12345678Z", 0.5)],
        "2 69 05 49 588 157 80": [("fr_nir", "2 69 05 49 588 157 80", 0.5)],
        "SSN 123-45-6789": [("us_ssn", "123-45-6789", 0.6)],
        "part 123-45-6789": [],
        "call (202) 555-0142": [("local_phone", "(202) 555-0142", 0.6)],
        "call +1 (202) 555-0142": [("phone", "+1 (202) 555-0142", 0.95)],
        "at 2001:db8::1 since 12:30:45": [("ipv6", "2001:db8::1", 0.55)],
    }
    assert dict(zip(cases, collect_findings(spark, list(cases)))) == cases


def test_scans_long_repetitive_texts_in_linear_time(spark):
    texts = [
        fragment * 200_000 + " @ 11" for fragment in ("a", "1", "1 ", "a@", "+1(", "1.")
    ]
    counts = [
        len(findings)
        for findings in collect_findings(spark, [*texts, "0" * 9000 + "1.2.3.4"])
    ]
    assert counts == [0, 0, 0, 0, 0, 50_000, 1]


def test_redaction_merges_overlapping_spans_and_preserves_text_without_pii(spark):
    texts = [
        "😀 a@b.example, +4242424242424242 or 1.2.3.4@c.example!",
        "clean 12",
        "",
        None,
    ]
    redacted_rows = (
        make_documents_df(spark, enumerate(texts))
        .select(pii.redact_text(F.col("text")))
        .collect()
    )
    assert [text for text, in redacted_rows] == [
        "😀 [EMAIL], +[CARD] or [EMAIL]!",
        *texts[1:],
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = pii.find_personal_data(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert actual == [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    assert pii.find_personal_data(make_documents_df(spark, [])).isEmpty()
