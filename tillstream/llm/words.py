"""Dictionary-encode the words in a batch of texts, so features are computed once per word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstream.llm.batches import lengths_to_offsets

# An odd multiplier for rolling hashes: 2**64 divided by the golden ratio.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. A word is a lowercased run of letters and their combining marks.

    Attributes:
        letters: Concatenated code points of the distinct words.
        limits: Offsets that delimit each distinct word in `letters`.
        codes: Dictionary index of each word occurrence.
        starts: Code point offset of each occurrence within its text.
        bounds: Offsets that delimit each text in `codes` and `starts`.
    """

    letters: np.ndarray
    limits: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to rolling hashes, so each input bit affects every output bit."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * ROLLING_HASH_BASE
    hashes = (hashes ^ (hashes >> np.uint64(29))) * ROLLING_HASH_BASE
    return hashes ^ (hashes >> np.uint64(32))


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the code points that belong to a word, and replace all others with 0."""
    distinct = np.flatnonzero(np.bincount(code_points)).tolist()
    to_lower = np.zeros(distinct[-1] + 1, np.uint32)
    is_mark = np.zeros(distinct[-1] + 1, bool)
    for code_point in distinct:
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            to_lower[code_point], is_mark[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "M",
            )
    normalized = to_lower.take(code_points)
    if is_mark.any():
        marks = np.flatnonzero(is_mark.take(code_points))
        run_starts = np.maximum.accumulate(
            np.where(np.diff(marks, prepend=-2) > 1, marks, 0)
        )
        normalized[marks[normalized[run_starts - 1] == 0]] = 0
    return normalized


def split_words(texts: pa.Array) -> Words:
    """Split texts into dictionary-encoded words. `texts` must not contain nulls."""
    strings = texts.to_pylist()
    normalized = _normalize_code_points(
        np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), "<u4")
    )
    in_word = normalized != 0
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(normalized[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    _, offsets, data = encoded.dictionary.buffers()
    word_offsets = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1) // 4

    text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        letters=np.frombuffer(data, np.uint32, word_offsets[-1]),
        limits=word_offsets,
        codes=encoded.indices.to_numpy().astype(np.intp),
        starts=starts - np.repeat(text_starts[:-1], np.diff(bounds)),
        bounds=bounds,
    )
