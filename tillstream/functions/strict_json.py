"""Strict, standards-compliant JSON parsing built on Spark's JSON functions.

`from_json` is lenient: it accepts single quotes and NaN, ignores trailing content, and parses both
`2` and `"2"` as the same string. These helpers enforce strict parsing without leaving the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_FIELD = "_flaw"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}

# The parser has a hard limit of 50,000 code units per field name, and a character may take two.
_MAX_NAME_LENGTH = 24_000


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def make_placeholder(text: Column) -> Column:
    """Build a short placeholder from the hash of `text` to avoid collisions with its content."""
    return F.concat(F.lit("#"), F.xxhash64(text), F.lit("#"))


def replace_long_names(text: Column) -> Column:
    """Replace field names that are too long for the parser with `make_placeholder(text)`.

    Does not change whether the text is valid JSON.
    """
    short_string = rf'"(?:[^"\\]|\\.){{0,{_MAX_NAME_LENGTH}}}+"'
    string_value = r'"(?:[^"\\]++|\\.)*+"(?!\s*+:)'
    valid_string = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    long_name_pattern = rf'\G((?:[^"]++|{short_string}|{string_value})*+){valid_string}'
    shortened = F.regexp_replace(
        text, long_name_pattern, F.format_string('$1"%s"', make_placeholder(text))
    )
    return F.when(F.octet_length(text) > _MAX_NAME_LENGTH, shortened).otherwise(text)


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse a JSON object into `struct<value: schema, is_exact: boolean>`.

    `is_exact` is true if the text is exactly one valid JSON object and every field matches the
    schema. Otherwise `value` holds the partial result, if any.

    The text is parsed inside an array, between two sentinel objects containing its hash. Both
    sentinels appear at their expected positions only if the text contains exactly one value.
    """
    text_hash = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), text_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    if isinstance(schema, StructType):
        schema = StructType(
            [*schema.fields, StructField(_SENTINEL_FIELD, StringType())]
        )
    wrapper_schema = StructType(
        [
            StructField("items", ArrayType(schema)),
            StructField(_CORRUPT_RECORD_FIELD, StringType()),
        ]
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        first, value, last = (F.get(items, index) for index in range(3))
        sentinels_match = (
            (F.size(items) == 3)
            & (first[_SENTINEL_FIELD] == text_hash)
            & (last[_SENTINEL_FIELD] == text_hash)
        )
        is_exact = (
            parsed[_CORRUPT_RECORD_FIELD].isNull() & value.isNotNull() & sentinels_match
        )
        return F.struct(
            value.alias("value"), is_exact.eqNullSafe(True).alias("is_exact")
        )

    return bind(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_raw_fields(text: Column, names: list[str]) -> Column:
    """Extract fields from a valid JSON object as a struct of strings, keeping numbers verbatim.

    Spark would round-trip floating-point literals through a double, so each is wrapped in
    placeholders and quoted before parsing, then unwrapped afterwards.
    """
    placeholder = make_placeholder(text)
    float_pattern = (
        r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
    )
    replacement = F.format_string('$1"%s$2%s"', placeholder, placeholder)
    escaped_pattern = F.format_string('"?%s(.+?)%s"?', placeholder, placeholder)
    schema = StructType([StructField(name, StringType()) for name in names])

    def unescape_floats(parsed: Column) -> Column:
        return F.struct(
            *(
                F.regexp_replace(parsed[n], escaped_pattern, "$1").alias(n)
                for n in names
            )
        )

    escaped_text = F.regexp_replace(text, float_pattern, replacement)
    return bind(
        F.from_json(escaped_text, schema, _STRICT_JSON_OPTIONS), unescape_floats
    )


def mark_strings(text: Column) -> Column:
    """Prefix the content of every JSON string, including field names, with a space.

    Does not change whether the text is valid JSON. The type of a value parsed as a string can then
    be inferred from its first character; see `infer_marked_type`.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def marked_name(name: str) -> str:
    """Return a field name as it appears after `mark_strings`."""
    return f" {name}"


def restore_field_names(text: Column, marked_names: Column) -> Column:
    """Return an object's original field names, reparsing only if a name contains a quote."""
    has_quote = F.array_join(marked_names, "").contains('"')
    reparsed = F.map_keys(
        F.from_json(text, MapType(StringType(), StringType()), _STRICT_JSON_OPTIONS)
    )
    unmarked = F.transform(marked_names, lambda name: F.substr(name, F.lit(2)))
    return F.when(has_quote, reparsed).otherwise(unmarked)


def infer_marked_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string after `mark_strings`."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def to_object(columns: list[str]) -> Column:
    """Serialize the given columns as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
