"""Text spans stored as arrays of (kind, start, end), with end-exclusive code point offsets."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scan_texts(
    texts: pa.Array, prefilter: str, scan: Callable[[str], object], clean: object
) -> list:
    """Apply `scan` to the texts that match `prefilter`, and return `clean` for all others.

    `prefilter` is an RE2 pattern that must match every text with a finding. It runs in linear time
    without creating Python strings, and rules out most texts.
    """
    results = [clean] * len(texts)
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter)
    ).to_pylist():
        results[index] = scan(texts[index].as_py())
    return results


def _format_spans(spans: Column) -> Column:
    items = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(items, ",")


def summarize(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Flatten `spans` for auditing: counts per base kind, a hash of those spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )
