"""Byte-level BPE using a global shuffle of distinct words.

1. Split texts into pre-tokens, here called words. Before any shuffle, each block of texts is
   dictionary-encoded into its distinct words and a slot (dictionary index) for each position.
2. Repartition by word, and apply BPE merges once per distinct word in the corpus.
3. Join the token ids back to their blocks, and reassemble the documents by position.

Each word is shuffled once per block regardless of frequency, so frequent words are not hot keys.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.batches import (
    CHUNK_BYTES,
    TOKEN_ID_DTYPE,
    to_binary_array,
    lengths_to_offsets,
    chunk_slices,
    gather_ids,
    select_id_and_text,
    text_chunks,
)

# Standard byte-level pre-tokenization: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 2**25

# A block stores a word dictionary. Its documents are stored in pages, with one slot per position.
_PAGE_TYPE = pa.struct(
    {"doc_ids": pa.list_(pa.int64()), "sizes": pa.binary(), "slots": pa.binary()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "words": pa.binary(),
        "lengths": pa.binary(),
        "pages": pa.list_(_PAGE_TYPE),
    }
)
_WORD_IDS_SCHEMA = "block long, slots binary, lengths binary, ids binary"
_ENCODED_SCHEMA = "doc_id long, ids binary"

Ranks = dict[bytes, int]


def load_ranks(path: str) -> Ranks:
    """Load a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word in O(n log n) by repeatedly merging the lowest-ranked pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pair_heap = [
        (rank, pos, pos + 1, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(pair_heap)
    while pair_heap:
        _, start, middle, end = heapq.heappop(pair_heap)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(pair_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : token_ends[end]])) is not None:
            heapq.heappush(pair_heap, (rank, start, end, token_ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(token_ends) if end]


def _compress_uint32(values: np.ndarray | list[int]) -> bytes:
    """Compress uint32 values by byte plane, since the high-order bytes are mostly zero."""
    planes = np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_uint32(compressed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(
        zstandard.decompress(compressed.as_buffer()), np.uint8
    ).reshape(4, -1)
    return np.stack(planes, axis=1).view("<u4").ravel()


def _binary_to_numpy(
    values: pa.BinaryArray, dtype: np.dtype = TOKEN_ID_DTYPE
) -> np.ndarray:
    """Return a flat, zero-copy NumPy view of the concatenated binary values."""
    if not len(values):
        return np.zeros(0, dtype)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return np.frombuffer(data[offsets[0] : offsets[-1]], dtype)


def _to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray, **kwargs
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values, **kwargs
    )


def _dictionary_encode_words(
    chunks: Iterator[pa.RecordBatch], pattern: str, block_bytes: int
) -> tuple[pa.BinaryArray, list[dict]]:
    """Consume about `block_bytes` of `chunks`; return the distinct words and one page per chunk."""
    pretokenize = partial(regex.compile(pattern).findall, concurrent=False)
    word_to_slot = defaultdict(count().__next__)
    pages = []
    bytes_read = 0
    while bytes_read < block_bytes and (chunk := next(chunks, None)) is not None:
        slots = [
            np.fromiter(map(word_to_slot.__getitem__, words), np.uint32, len(words))
            for words in map(pretokenize, chunk["text"].to_pylist())
        ]
        doc_ids = chunk["doc_id"].to_pylist()
        sizes = _compress_uint32(list(map(len, slots)))
        pages.append(
            {"doc_ids": doc_ids, "sizes": sizes, "slots": np.concatenate(slots)}
        )
        bytes_read += chunk.nbytes
    return pa.array(list(word_to_slot), pa.binary()), pages


def _serialize_block(words: pa.BinaryArray, pages: list[dict]) -> pa.RecordBatch:
    """Compress a block into a single row keyed by its content hash."""
    # Assign low slots to frequent words and break ties lexicographically; both improve compression.
    word_counts = sum(
        np.bincount(page["slots"], minlength=len(words)) for page in pages
    )
    vocabulary = pa.table({"uses": word_counts, "word": words})
    order = pc.sort_indices(vocabulary, [("uses", "descending"), ("word", "ascending")])
    words, slot_mapping = words.take(order), np.argsort(order).astype(np.uint32)
    block = {
        "words": zstandard.compress(_binary_to_numpy(words, np.dtype(np.uint8))),
        "lengths": _compress_uint32(pc.binary_length(words)),
        "pages": [
            page | {"slots": _compress_uint32(slot_mapping[page["slots"]])}
            for page in pages
        ],
    }
    hasher = xxhash.xxh3_64(block["words"] + block["lengths"])
    for page in block["pages"]:
        hasher.update(repr(page["doc_ids"]).encode() + page["sizes"] + page["slots"])
    return pa.RecordBatch.from_pylist(
        [block | {"block": hasher.intdigest() - 2**63}], _BLOCK_SCHEMA
    )


def _split_texts(
    pattern: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = text_chunks(batches, min(block_bytes, CHUNK_BYTES))
    for first_chunk in chunks:
        yield _serialize_block(
            *_dictionary_encode_words(
                chain([first_chunk], chunks), pattern, block_bytes
            )
        )


def _explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, words, lengths in zip(
            batch["block"], batch["words"], batch["lengths"]
        ):
            offsets = lengths_to_offsets(_decompress_uint32(lengths)).astype(np.int32)
            buffers = [offsets, zstandard.decompress(words.as_buffer())]
            slots = np.arange(len(offsets) - 1, dtype=np.int32)
            word_array = pa.Array.from_buffers(
                pa.binary(), len(slots), [None, *map(pa.py_buffer, buffers)]
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(slots)),
                    "slot": slots,
                    "word": word_array,
                }
            )


def _min_token_dtype(ranks: Ranks) -> np.dtype:
    return np.min_scalar_type(max(ranks.values())).newbyteorder("<")


def _encode_words(
    ranks: Ranks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode rows sorted by word, emitting one row of token ids per block in each batch.

    Each word is encoded only once, even if its rows span multiple batches.
    """
    last_word = None
    last_ids = None
    token_dtype = _min_token_dtype(ranks)
    for batch in batches:
        runs = pc.run_end_encode(batch["word"])
        ids_per_run = []
        for word in runs.values.to_pylist():
            if word != last_word:
                last_word = word
                last_ids = merge_word(word, ranks)
            ids_per_run.append(last_ids)
        run_indices = np.repeat(
            np.arange(len(ids_per_run)), np.diff(runs.run_ends, prepend=0)
        )
        block_order = np.lexsort([batch["slot"], batch["block"]])
        encoded = pa.array(ids_per_run, pa.list_(pa.uint32())).take(
            run_indices[block_order]
        )
        block_ids, sizes = np.unique(batch["block"], return_counts=True)
        block_offsets = lengths_to_offsets(sizes)
        token_offsets = encoded.offsets.to_numpy()
        yield pa.record_batch(
            {
                "block": block_ids,
                "slots": to_binary_array(
                    batch["slot"].to_numpy()[block_order], block_offsets
                ),
                "lengths": to_binary_array(np.diff(token_offsets), block_offsets),
                "ids": to_binary_array(
                    encoded.values.to_numpy(), token_offsets[block_offsets], token_dtype
                ),
            }
        )


def _reassemble_documents(
    narrow: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebuild document token ids page by page. Identical blocks share a key and encoded words."""
    for batch in batches:
        for word_lengths, pages, encoded_words in zip(
            batch["lengths"], batch["pages"], batch["parcels"]
        ):
            slots, lengths, ids = encoded_words.values.flatten()
            _, slot_order = np.unique(_binary_to_numpy(slots), return_index=True)
            if len(slot_order) != len(_decompress_uint32(word_lengths)):
                raise ValueError("the documents changed while they were being encoded")
            ids_per_word = _to_list_array(
                _binary_to_numpy(ids, narrow), _binary_to_numpy(lengths)
            ).take(slot_order)
            for page in pages:
                offsets = lengths_to_offsets(_decompress_uint32(page["sizes"]))
                token_ids = to_binary_array(
                    *gather_ids(
                        ids_per_word, _decompress_uint32(page["slots"]), offsets
                    )
                )
                yield pa.record_batch(
                    {"doc_id": page["doc_ids"].values, "ids": token_ids}
                )


def _encode_blocks(
    documents: DataFrame, ranks: Ranks, pattern: str, block_bytes: int
) -> DataFrame:
    """Return each block of texts with the token ids of its words in the `parcels` column."""
    # Sorting keeps block boundaries deterministic across task retries. Both consumers of the
    # blocks reuse one shuffle, so texts are split only once.
    blocks = (
        select_id_and_text(documents)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_split_texts, pattern, block_bytes),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        .repartition("block")
    )
    encoded_words = (
        blocks.mapInArrow(_explode_words, "block long, slot int, word binary")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(partial(_encode_words, ranks), _WORD_IDS_SCHEMA)
        .groupBy("block")
        .agg(F.collect_list(F.struct("slots", "lengths", "ids")).alias("parcels"))
    )
    joined = blocks.join(encoded_words.hint("merge"), "block", "left")
    return joined.withColumn("parcels", F.coalesce("parcels", F.array()))


def _build_token_table(ranks: Ranks) -> pa.BinaryArray:
    """Build a lookup table of token bytes indexed by id, with a trailing null for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _decode_tokens(token_table: pa.BinaryArray, packed_ids: pa.Array) -> pa.Array:
    ids = packed_ids.fill_null(b"")
    tokens = token_table.take(np.minimum(_binary_to_numpy(ids), len(token_table) - 1))
    lengths = pc.binary_length(ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
    return pc.binary_join(
        _to_list_array(tokens, lengths, mask=packed_ids.is_null()), b""
    )


def encode(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row, returning `doc_id` and `ids` packed as little-endian uint32 values.

    Each match of `pattern`, which must have no capturing groups, is encoded independently, without
    special tokens. Null or empty text produces no ids. A task holds one block of `block_bytes` at
    a time, or a single longer text. Duplicate rows and null document ids are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    blocks = _encode_blocks(documents, ranks, pattern, block_bytes)
    return blocks.mapInArrow(
        partial(_reassemble_documents, _min_token_dtype(ranks)), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `ids` into a new binary `decoded` column; null if `ids` is null or any id is unknown.

    The token lookup table is only as large as the vocabulary, so ids are looked up map-side by
    index. This preserves each document's token order and avoids a shuffle.
    """
    token_table = _build_token_table(ranks)

    @F.arrow_udf("binary")
    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode_tokens(token_table, packed_ids[chunk])
                for chunk in chunk_slices(packed_ids)
            ]
        )

    return encoded.withColumn("decoded", decode_ids("ids"))


def round_trip(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the result of `encode` then `decode`, using one Python worker per task, not two."""
    token_dtype = _min_token_dtype(ranks)
    token_table = _build_token_table(ranks)

    def reassemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in _reassemble_documents(token_dtype, batches):
            yield page.append_column(
                "decoded", _decode_tokens(token_table, page["ids"])
            )

    blocks = _encode_blocks(documents, ranks, pattern, block_bytes)
    return blocks.mapInArrow(
        reassemble_and_decode, f"{_ENCODED_SCHEMA}, decoded binary"
    )
