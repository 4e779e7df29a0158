"""Helpers for processing documents in Python workers as size-bounded Arrow batches."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2**21
SEGMENT_BYTES = 2**18

# Token IDs are stored as binary for training code to read: `np.frombuffer(ids, TOKEN_ID_DTYPE)`.
TOKEN_ID_DTYPE = np.dtype("<u4")

_WHITESPACE = re.compile(rb"\s")


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD.

    Spark accepts invalid UTF-8, but Python cannot decode it.
    """
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Group whole texts into slices that exceed `target_bytes` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(starts // target_bytes, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)])]


def split_at_whitespace(
    text: bytes, target_bytes: int = SEGMENT_BYTES
) -> Iterator[bytes]:
    """Yield one or more segments, splitting at the first ASCII whitespace after `target_bytes`.

    Words are never split, so additive word statistics can be computed one segment at a time.
    """
    start = 0
    while match := _WHITESPACE.search(text, start + target_bytes):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def release_memory() -> None:
    """Release unused memory to the OS so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each `text` column is limited to roughly `target_bytes`."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], target_bytes):
            yield batch[row_slice]
    release_memory()


def gather_ids(
    token_ids_by_word: pa.ListArray, word_indices: np.ndarray, doc_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand word indices to token IDs and convert `doc_offsets` from word to token offsets."""
    tokens = token_ids_by_word.take(word_indices)
    return tokens.flatten().to_numpy(), tokens.offsets.to_numpy()[doc_offsets].astype(
        np.int64
    )


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, dtype: np.dtype = TOKEN_ID_DTYPE
) -> pa.Array:
    """Pack `values` into an Arrow binary array with one element per segment."""
    byte_offsets = (offsets * dtype.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.astype(dtype, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
