"""Encode batches of texts as token ids using a `tokenizers` definition."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstream.llm.batches import lengths_to_offsets, gather_ids

_REMEMBERED_WORDS = 2**20
_WORDS_PER_CALL = 128

# A token that is rare in prose, inserted between words to mark where each word's ids end.
_DELIMITER = "~"

# Common trailing punctuation, and a probe text to check whether a tokenizer splits it off.
_TRAILING_PUNCTUATION = '.,;:!?)]"*#$%&'
_PROBE_TEXT = f" One  TWO,\n3\t{_DELIMITER} \r\v\fend " + " ".join(
    f"Ab{char}" for char in _TRAILING_PUNCTUATION
)


def _to_list_array(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.uint32))


def _split_trailing_punctuation(words: pa.StringArray) -> pa.StringArray:
    """Split each word in two: its stem, and any trailing punctuation after an ASCII letter.

    Stems that contain only ASCII letters are lowercased.
    """
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(words) + 1)
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION).view(pa.binary())
    ends_in_letter = pc.ascii_is_alpha(pc.binary_slice(stems, -1).view(pa.string()))
    part_offsets = np.repeat(bounds, 2)[:-1]
    part_offsets[1::2] += np.where(
        ends_in_letter, pc.binary_length(stems), np.diff(bounds)
    )
    parts = pa.Array.from_buffers(
        pa.string(), 2 * len(words), [None, pa.py_buffer(part_offsets), data]
    )
    return pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts)


class TextEncoder:
    """Caching encoder that matches the tokenizer's ids for whole texts, adding no special tokens.

    If the tokenizer ignores case and whitespace and splits off punctuation, a text's ids are the
    concatenated ids of its words. Each word is then tokenized only on a cache miss, which is
    several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        expected_ids, self._fence = self._ids([_PROBE_TEXT, _DELIMITER])
        probe = pa.array([_PROBE_TEXT])
        self._by_word = (
            len(self._fence) == 1 and expected_ids == self._of_words(probe)[0].tolist()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if self._by_word:
            return self._of_words(texts.cast(pa.string()))
        ids, lengths = self._one_by_one(texts.to_pylist())
        return ids, lengths_to_offsets(lengths)

    def _of_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        pair_offsets = np.arange(0, len(parts) + 1, 2)
        word_ids = _to_list_array(
            *gather_ids(self._look_up(parts.dictionary), parts.indices, pair_offsets)
        )
        return gather_ids(word_ids, words.indices, word_lists.offsets.to_numpy())

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(misses := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            batches = (
                misses.slice(i, _WORDS_PER_CALL)
                for i in range(0, len(misses), _WORDS_PER_CALL)
            )
            ids, lengths = map(np.concatenate, zip(*map(self._fenced, batches)))
            self._words = pa.concat_arrays([self._words, misses])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, _to_list_array(ids, lengths_to_offsets(lengths))]
            )
        return self._word_ids.take(cache_indices)

    def _fenced(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words as one delimited string, or separately if any contains the delimiter."""
        words = batch.to_pylist()
        ids = np.array(self._ids([f" {_DELIMITER} ".join([*words, ""])])[0])
        is_delimiter = ids == self._fence[0]
        if len(ends := np.flatnonzero(is_delimiter)) != len(words):
            return self._one_by_one(words)
        return ids[~is_delimiter], np.diff(ends, prepend=-1) - 1

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids(texts)
        return np.fromiter(chain(*ids), np.int64), np.fromiter(map(len, ids), np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
