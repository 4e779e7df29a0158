"""All credentials here are synthetic: well-formed key and token formats with filler bytes."""

import base64
import json
import random
import re
from hashlib import sha256

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_rows
from tillstream.llm import jobs, key_formats, secret_scan, spans

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def random_bytes(size: int) -> bytes:
    return random.Random(size).randbytes(size)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def encode_pem(label: str, data: bytes, headers: str = "") -> str:
    body = base64.encodebytes(data).decode()
    return f"-----BEGIN {label}-----\n{headers}{body}-----END {label}-----"


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def in_base64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


ALGORITHM = encode_der(0x30, encode_der(6, random_bytes(9)), encode_der(5))
RSA_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, random_bytes(128 + n)) for n in range(8)),
)
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(270)))
PRIVATE_KEYS = {
    "rsa": RSA_KEY,
    "curve": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "wrapped": encode_der(
        0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA_KEY)
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, random_bytes(9)), ALGORITHM),
        encode_der(4, random_bytes(64)),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(random_bytes(51), random_bytes(136)),
    "openpgp": b"\xc5\x29\x04" + random_bytes(40) + b"\xb4\x06nobody",
}


def assert_base_spans(summary: list[dict], texts: dict[int, str]) -> None:
    assert len(summary) == len(texts)
    for row in summary:
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in filter(is_valid, re.finditer(pattern, texts[row["doc_id"]]))
        )
        expected_spans = [span for _, _, span in matches]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )


def collect_validated_secrets(spark, texts: list[str]) -> list[list[tuple]]:
    findings = sorted(
        secret_scan.find_secrets(make_documents_df(spark, enumerate(texts))).collect()
    )
    return [
        [
            (kind, texts[doc_id][start:end])
            for kind, start, end in doc_spans
            if kind not in REFERENCE_RULES
        ]
        for doc_id, doc_spans in findings
    ]


def test_job_matches_reference_regexes(spark, corpus, corpus_texts):
    assert_base_spans(collect_rows(jobs.secret_spans(spark, corpus)), corpus_texts)


def test_base_spans_match_reference_on_random_strings(spark):
    rng = random.Random(6)
    parts = [
        *"==: \"'é😀\n",
        "Token",
        "api_key",
        "ſecret",
        "toKen",
        "AKIA",
        "0123abcd",
        "A1B2C3D4",
    ]
    texts = {n: "".join(rng.choices(parts, k=rng.randint(1, 50))) for n in range(5000)}
    findings_df = secret_scan.find_secrets(make_documents_df(spark, texts.items()))
    summary = collect_rows(spans.summarize(findings_df, secret_scan.BASE_KINDS))
    assert all(any(row[f"n_{kind}"] for row in summary) for kind in REFERENCE_RULES)
    assert_base_spans(summary, texts)


@pytest.mark.parametrize("name", PRIVATE_KEYS)
def test_private_key_requires_valid_length_fields(name):
    key = PRIVATE_KEYS[name]
    assert key_formats.is_private_key(key)
    assert not any(
        map(key_formats.is_private_key, [key[:-1], key + b"\0", key[:9] + key[10:]])
    )


def test_random_bytes_are_not_private_keys():
    rng = random.Random(8)
    blobs = [
        prefix + rng.randbytes(n % 90)
        for prefix in (b"", b"\x30")
        for n in range(20_000)
    ]
    assert not any(map(key_formats.is_private_key, blobs))


def test_candidates_are_reported_only_if_they_parse(spark):
    pem = encode_pem("RSA PRIVATE KEY", RSA_KEY)
    encryption_headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    secrets = {
        pem: "private_key",
        pem.replace("\n", "\\n"): "private_key",
        encode_pem(
            "RSA PRIVATE KEY", random_bytes(640), encryption_headers
        ): "private_key",
        encode_pem("OPENSSH PRIVATE KEY", PRIVATE_KEYS["openssh"]): "private_key",
        base64.b64encode(RSA_KEY).decode(): "private_key",
        base64.encodebytes(RSA_KEY).decode().strip(): "private_key",
        PRIVATE_KEYS["curve"].hex().upper(): "private_key",
        PRIVATE_KEYS["curve"].hex(":"): "private_key",
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32): "signed_token",
        make_jwt({"alg": "RS256"}, 256): "signed_token",
        in_base64(in_base64(pem)): "encoded_secret",
        in_base64("user=nobody password=made-up-for-a-test"): "encoded_secret",
    }
    non_secrets = [
        encode_pem("RSA PRIVATE KEY", random_bytes(600)),
        encode_pem("RSA PRIVATE KEY", RSA_KEY[:-20]),
        encode_pem("PUBLIC KEY", PUBLIC_KEY),
        base64.b64encode(random_bytes(3000)).decode(),
        in_base64("a long sentence that holds nothing of interest"),
        make_jwt({"alg": "HS256"}, 40),
        make_jwt({"typ": "JWT"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
    ]
    findings = collect_validated_secrets(
        spark, [f"é😀 {text}\nand so on" for text in [*secrets, *non_secrets]]
    )
    assert findings == [[(kind, text)] for text, kind in secrets.items()] + [[]] * len(
        non_secrets
    )


def test_detects_minimum_length_secrets_when_encoded(spark):
    # Synthetic values, like all credentials in this module.
    shortest_secret = "token=madeup"
    access_key = "AKIA" + "MADEUP00" * 2
    secrets = [
        *map(
            in_base64,
            [
                shortest_secret,
                access_key,
                "password=madeup22",
                in_base64(shortest_secret),
            ],
        ),
        in_base64(access_key).rstrip("="),
        f"{in_base64(access_key)[:16]}\n{in_base64(access_key)[16:]}",
        shortest_secret.encode().hex().upper(),
        shortest_secret.encode().hex(":"),
    ]
    non_secrets = [
        in_base64("token=short"),
        in_base64("nothing to see"),
        "internationalization",
    ]
    expected = [[("encoded_secret", text)] for text in secrets] + [[]] * len(
        non_secrets
    )
    assert (
        collect_validated_secrets(
            spark, [f"é😀 {text} and so on" for text in secrets + non_secrets]
        )
        == expected
    )


def test_detects_encoded_secret_after_non_secret_line(spark):
    secrets = [in_base64("token=" + "madeup" * n) for n in (1, 6, 30)]
    texts = [f"{'x' * width}\n{text}" for width in (17, 41) for text in secrets]
    assert (
        collect_validated_secrets(spark, texts)
        == [[("encoded_secret", text)] for text in secrets] * 2
    )


def test_scans_repetitive_input_in_linear_time(spark):
    parts = [
        "a",
        "ey",
        "eyJ.",
        "30",
        "30:",
        "-----BEGIN KEY-----",
        "token ",
        "AKIA",
        "-",
    ]
    assert collect_validated_secrets(
        spark, [part * 100_000 + " token" for part in parts]
    ) == [[]] * len(parts)


def test_handles_edge_case_rows_and_empty_input(spark):
    findings = secret_scan.find_secrets(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).collect()
    assert findings == [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    assert secret_scan.find_secrets(make_documents_df(spark, [])).isEmpty()
