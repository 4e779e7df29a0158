"""PII detection and redaction using regexes, validators and context-based confidence scores.

Each recognizer takes its leftmost non-overlapping matches, and a match that fails validation is
dropped without a retry. Spans of different kinds may overlap. Every pattern runs in linear time,
and no shuffle is needed.
"""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.llm.batches import select_id_and_text
from tillstream.llm.spans import scan_texts

BASE_KINDS = ("email", "ip", "card", "phone")

# Base kinds never fall below this score, even with negative context.
MIN_SCORE = 0.4

_CONTEXT_CHARACTERS = 48
_SUPPORT, _DOUBT = 0.3, 0.2

# Words that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_card(match: str) -> bool:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_extract_digits(match))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_iban(match: str) -> bool:
    """Check that the IBAN, with its first four characters moved to the end, is 1 modulo 97."""
    compact = match.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_nir(match: str) -> bool:
    """Validate the mod-97 check digits of a French social security number (NIR)."""
    digits = _extract_digits(match)
    return 97 - int(digits[:13]) % 97 == int(digits[13:])


def _is_dni(match: str) -> bool:
    return _DNI_LETTERS[int(_extract_digits(match)) % 23] == match[-1]


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        return not ipaddress.IPv6Address(match).is_unspecified
    except ValueError:
        return False


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII. A `score` below `MIN_SCORE` requires a `context` word."""

    kind: str
    pattern: "regex.Pattern"
    confirm: Callable[[str], bool]
    score: float
    context: str


RECOGNIZERS = (
    Recognizer(
        "email",
        # Anchor at the start of the local part or the end of the last match to avoid rescanning.
        regex.compile(
            r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
        0.85,
        "contact correo courriel email mail mailto",
    ),
    Recognizer(
        "ip",
        regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        "address client host ip ipv4 login server",
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.7,
        "amex card carte credit cvv debit kreditkarte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.65,
        "call fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    Recognizer(
        "iban",
        regex.compile(rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b"),
        _is_iban,
        0.85,
        "account bank bic compte cuenta iban konto swift transfer",
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        _is_ipv6,
        0.55,
        "address client host ip ipv6 login server",
    ),
    Recognizer(
        "fr_nir",
        regex.compile(r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b"),
        _is_nir,
        0.5,
        "insee nir sécu sécurité sociale",
    ),
    Recognizer(
        "es_dni",
        regex.compile(r"\b[0-9]{8}-?[A-Z]\b"),
        _is_dni,
        0.5,
        "dni identidad nif",
    ),
    Recognizer(
        "us_ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.3,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        regex.compile(
            r"(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        ),
        _is_phone,
        0.3,
        "call cell fax mobile phone tel telephone",
    ),
)

# Every recognizer match also contains a match for this prefilter.
_PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]|:[0-9A-Fa-f]*:"

_WORD = regex.compile(r"\p{L}+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    prefix = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    return set(
        _WORD.findall(f"{prefix} {text[end : end + _CONTEXT_CHARACTERS]}".lower())
    )


def _iter_findings(text: str) -> Iterator[Finding]:
    for kind, pattern, validate, score, context in RECOGNIZERS:
        for match in pattern.finditer(text):
            if validate(match[0]):
                nearby_words = _get_context_words(text, *match.span())
                boost = 0 if nearby_words.isdisjoint(context.split()) else _SUPPORT
                penalty = (
                    0 if nearby_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else _DOUBT
                )
                yield Finding(
                    kind, *match.span(), round(min(1.0, score + boost - penalty), 2)
                )


def _scan(text: str, min_score: float) -> list[Finding]:
    findings = (
        finding for finding in _iter_findings(text) if finding.score >= min_score
    )
    return sorted(findings, key=lambda finding: finding.start)


def _mask_findings(text: str, findings: list[Finding]) -> str | None:
    """Replace each group of overlapping findings with a placeholder. Return None if no findings."""
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if findings else None


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (kind, start, end, score), in code point offsets.

    Spans are sorted by start, with ties in `RECOGNIZERS` order. Text of any length is scanned in
    full; null or empty text has no spans. Duplicate rows and null ids are preserved, other columns
    are ignored, and empty input produces empty output.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans = scan_texts(
            texts, _PREFILTER_PATTERN, lambda text: _scan(text, min_score), clean=[]
        )
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    return select_id_and_text(documents).select(
        "doc_id", detect_spans("text").alias("spans")
    )


def redact_text(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share the first span's placeholder. Nulls and text without PII are unchanged.
    """

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        redacted = scan_texts(
            texts,
            _PREFILTER_PATTERN,
            lambda doc: _mask_findings(doc, _scan(doc, min_score)),
            None,
        )
        return pa.array(redacted, pa.string())

    return F.coalesce(redact_or_null(F.make_valid_utf8(text)), text)
