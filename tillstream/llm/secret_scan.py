"""Secret scanning with structural validation.

Three simple patterns produce the base findings. Beyond those, text that looks like base64 or hex is
only a candidate: it is decoded, and reported if the bytes parse as a private key, a signed token,
or text that itself contains a secret. This avoids false positives on images, digests and
certificates. Every pattern runs in linear time, and no shuffle is needed.
"""

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.llm.batches import select_id_and_text
from tillstream.llm.key_formats import is_private_key, is_signed_jwt
from tillstream.llm.spans import scan_texts

BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_LINE_BREAK = re.compile(r"[\r\n]|\\+[rn]")
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]++)\.[\w-]*+\.([\w-]{43,}+)", re.ASCII)

# The shortest finding, "token=" plus six characters, is 16 base64 characters or 12 hex pairs.
_ENCODED = re.compile(
    r"[\w+/-]{77,}+={0,2}"
    r"|([\w+/-]{40,}+(?:\r?\n[\w+/-]{40,}+)*+|[\w+/-]{16,}+(?:\r?\n[\w+/-]{16,39}+(?![\w+/-]))*+)"
    r"(\r?\n(?:[\w+/=-]{2})++(?![\w+/-]))?={0,2}"
    r"|[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){11,}+",
    re.ASCII,
)
_ENCODED_LINE = re.compile(r"[\w+/-]{16,}+={0,2}", re.ASCII)
_MAX_DECODE_DEPTH = 3

# Every text that contains a finding also matches this prefilter.
_PREFILTER_PATTERN = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA|-----BEGIN|[A-Za-z0-9+/_-]{16}"
    r"|(:[0-9A-Fa-f]{2}){8}"
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

Span = tuple[str, int, int]


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    encoded = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(
            encoded + "=" * (-len(encoded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def _decode_hex_or_base64(candidate: str) -> bytes:
    try:
        return bytes.fromhex(candidate.removeprefix("0x").replace(":", ""))
    except ValueError:
        return _decode_base64(candidate)


def _is_armoured_key(label: str, body: str) -> bool:
    """Check whether an ASCII-armoured block contains a private key.

    The label alone is not sufficient: the payload between the headers and any checksum must parse.
    """
    lines = [line.strip(" \t\"',") for line in _LINE_BREAK.split(body)]
    payload = (line for line in lines if ":" not in line and not line.startswith("="))
    data = _decode_base64("".join(payload))
    if (
        "DEK-Info:" in body
    ):  # Fully encrypted, so only length and block alignment can be checked.
        return label.endswith("PRIVATE KEY") and len(data) >= 48 and len(data) % 8 == 0
    return is_private_key(data)


def _classify_secret(data: bytes, depth: int) -> str | None:
    if is_private_key(data):
        return "private_key"
    if data.isascii() and depth < _MAX_DECODE_DEPTH:
        if any(kind != "hex" for kind, _, _ in _iter_spans(data.decode(), depth + 1)):
            return "encoded_secret"
    return None


def _iter_encoded_spans(text: str, start: int, end: int, depth: int) -> Iterator[Span]:
    while match := _ENCODED.search(text, start, end):
        # A short line after wrapped lines may be the end of the payload or plain text, so try both.
        for span_end in [match.end(), match.end(1)] if match[2] else [match.end()]:
            if kind := _classify_secret(
                _decode_hex_or_base64(text[match.start() : span_end]), depth
            ):
                yield kind, match.start(), span_end
                break
        # If the joined lines contain no secret, each line may have been encoded separately.
        if not kind and "\n" in (match[1] or ""):
            for line in _ENCODED_LINE.finditer(text, match.start(), span_end):
                if kind := _classify_secret(_decode_hex_or_base64(line[0]), depth):
                    yield kind, *line.span()
        start = span_end


def _iter_spans(text: str, depth: int = 0) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[1]) >= _MIN_VALUE_LENGTH:
            yield "assign", *match.span()
    yield from (("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))

    for match in _JWT.finditer(text):
        if is_signed_jwt(_decode_base64(match[1]), _decode_base64(match[2])):
            yield "signed_token", *match.span()
    cursor = 0
    for match in _PEM_BLOCK.finditer(text):
        if _is_armoured_key(*match.groups()):
            yield from _iter_encoded_spans(text, cursor, match.start(), depth)
            yield "private_key", *match.span()
            cursor = match.end()
    yield from _iter_encoded_spans(text, cursor, len(text), depth)


def _scan(text: str) -> list[Span]:
    return sorted(_iter_spans(text), key=lambda span: span[1])


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and secret `spans` (kind, start, end), in code point offsets.

    The base kinds are `assign` (six or more characters assigned to a name like "password"),
    `access` (an access key id) and `hex` (24 or more hex digits). Spans are sorted by start; on
    ties the base kinds come first, in that order. The validated kinds are `private_key`,
    `signed_token` and `encoded_secret` (another finding wrapped in up to three layers of encoding).

    Text of any length is scanned in full; null or empty text has no spans. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            scan_texts(texts, _PREFILTER_PATTERN, _scan, clean=[]), pa.list_(_SPAN_TYPE)
        )

    return select_id_and_text(documents).select(
        "doc_id", detect_spans("text").alias("spans")
    )
