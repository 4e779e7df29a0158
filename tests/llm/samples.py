"""Small document tables for tests. All texts are synthetic, and many are deliberate edge cases."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block claim count digest document fingerprint found group_size ids key keys language place"
    " pool position row score shard size slot spans start stays text_hash toxic winner word"
).split()

Row = tuple[int | None, str | None]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne pu ra si to"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "12345 !!!"),
    (5, "one"),
    (6, "It's  a   TEST with\x1c odd\x85spaces \n\n'll 'S  "),
    (7, "Straße İİ ΟΔΟΣ é ́ 漢字かな 😀😀 \x00 ﻿ ~ a~b ~~ <|endoftext|>"),
    (8, "twice the same row"),
    (8, "twice the same row"),
    (None, "a row without an id"),
    (-9, "x" * 30_000),
    (2**62, generate_text(1, 30_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], **columns: list
) -> DataFrame:
    """Build a documents DataFrame with `CONFLICTING_COLUMNS`; `lang` and `source` default to null."""
    rows = list(rows)
    nulls = [None] * len(rows)
    base_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(columns.get("lang", nulls), pa.string()),
        "source": pa.array(columns.get("source", nulls), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns))
