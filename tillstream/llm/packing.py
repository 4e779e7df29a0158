"""Hierarchical multi-length packing of documents into training sequences.

Documents are routed to the shortest context tier that fits them. Tiers are packed best-fit from
longest to shortest, and the gaps in each tier's windows are filled from the shorter tiers.
Sequences with the same tier and similar attention cost then form a training step, which balances
load across devices (Yao et al., "Hierarchical Balance Packing", 2025).

Pieces are hash-partitioned into pools of bounded size that are packed independently. This takes one
shuffle, mixes the sources, and makes the result independent of the input partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import ceil
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    select_id_and_text,
    release_memory,
    text_chunks,
)
from tillstream.llm.tokenizing import TextEncoder
from tillstream.operators import kernels

TIERS = (128, 512, 2048)
STEP_SEQUENCES = 8
POOL_BYTES = 2**23

# Per-row overhead added to the text size, which bounds the row count for very short documents.
_ROW_OVERHEAD_BYTES = 128

_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PLACEMENT_COLUMNS = ("length", "sequence_id", "offset", "window", "step_id")


class Piece(NamedTuple):
    """A slice of `length` tokens from pool row `row`, starting at token offset `skip`."""

    length: int
    row: int
    skip: int = 0

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = Piece(self.length - length, self.row, self.skip + length)
        return self._replace(length=length), remainder


@dataclass
class Window:
    """A sequence being packed, with `gap` tokens of remaining capacity."""

    gap: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length

    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def _best_fit_decreasing(pieces: list[Piece], capacity: int) -> list[Window]:
    """Place each piece, longest first, in the window with the smallest gap that fits it."""
    windows, get_gap = [], attrgetter("gap")
    for piece in reversed(pieces):
        index = bisect_left(windows, piece.length, key=get_gap)
        window = windows.pop(index) if index < len(windows) else Window(capacity)
        window.add(piece)
        insort(windows, window, key=get_gap)
    return windows


def _fill_gaps(candidates: list[Piece], windows: list[Window]) -> None:
    """Move the longest whole pieces that fit from the sorted list `candidates` into the gaps."""
    for window in windows:
        while num_fitting := bisect_right(
            candidates, window.gap, key=attrgetter("length")
        ):
            window.add(candidates.pop(num_fitting - 1))


def _consolidate_windows(windows: list[Window]) -> tuple[list[Window], list[Piece]]:
    """Split the emptiest windows to fill the others. Return full windows and leftover pieces."""
    pending = deque(sorted(windows, key=attrgetter("gap")))
    full_windows = []
    leftovers = []
    while pending:
        window = pending[0]
        if not window.gap:
            full_windows.append(pending.popleft())
        elif leftovers and leftovers[-1].length > window.gap:
            head, leftovers[-1] = leftovers[-1].cut(window.gap)
            window.add(head)
        elif leftovers:
            window.add(leftovers.pop())
        else:
            leftovers = pending.pop().pieces
    return full_windows, leftovers


def pack_tiers(lengths: Sequence[int], tiers: Sequence[int]) -> dict[int, list[Window]]:
    """Return the packed windows by tier. All are full except at most one in the shortest tier."""
    pending = sorted(Piece(length, row) for row, length in enumerate(lengths))
    packed = {}
    sizes = sorted(set(tiers), reverse=True)
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        split_index = bisect_right(pending, next_size, key=attrgetter("length"))
        windows = _best_fit_decreasing(pending[split_index:], size)
        pending = pending[:split_index]
        _fill_gaps(pending, windows)
        packed[size], leftovers = _consolidate_windows(windows)
        if next_size:
            for piece in leftovers:
                while piece.length:
                    head, piece = piece.cut(min(next_size, piece.length))
                    insort(pending, head)
        else:
            packed[size] += _best_fit_decreasing(leftovers, size)
    return packed


def _tokenize_and_split(
    definition: str, separator_id: int, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in text_chunks(batches):
        encoder = encoder or TextEncoder(definition)
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], separator_id)
        offsets = offsets + np.arange(len(offsets))
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // longest)
        doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = longest * kernels.concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary_array(
                    ids, np.append(offsets[doc_indices] + starts, len(ids))
                ),
            }
        )
    del encoder
    release_memory()


def _pack_pool(
    pool: pa.Table, tiers: Sequence[int], sequences_per_step: int
) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    ids = pool["ids"].to_pylist()
    itemsize = TOKEN_ID_DTYPE.itemsize
    sequence_id = step_id = pool["pool"][0].as_py() << 32
    placements, token_slices = [], []
    for size, windows in pack_tiers(
        [len(row) // itemsize for row in ids], tiers
    ).items():
        windows.sort(key=Window.attention_cost, reverse=True)
        for i, window in enumerate(windows):
            offset = 0
            step = step_id + i // sequences_per_step
            for length, row, skip in window.pieces:
                placements.append(
                    (row, skip, length, sequence_id + i, offset, size, step)
                )
                token_slices.append(
                    ids[row][skip * itemsize : (skip + length) * itemsize]
                )
                offset += length
        sequence_id += len(windows)
        step_id += ceil(len(windows) / sequences_per_step)
    rows, skips, *placement_arrays = np.array(placements).T.copy()
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(rows),
            "start": pool["start"].to_numpy()[rows] + skips,
            "doc_tokens": pool["doc_tokens"].take(rows),
            "ids": pa.array(token_slices, pa.binary()),
            **dict(zip(_PLACEMENT_COLUMNS, placement_arrays)),
        }
    )


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    separator_id: int,
    tiers: Sequence[int] = TIERS,
    sequences_per_step: int = STEP_SEQUENCES,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, appending `separator_id` to each. Return one row per piece.

    A piece's `ids` holds `length` of its document's `doc_tokens` tokens, beginning at `start`. It
    is placed at `offset` in sequence `sequence_id`, whose tier is `window`. Up to
    `sequences_per_step` sequences share a `step_id`. Both ids are unique but not consecutive.

    Every token belongs to exactly one piece, and each pool of about `pool_bytes` of text has at
    most one padded sequence. Null or empty text produces only the separator. Long text is split
    into full windows, which are distributed across pools. Duplicate rows and null ids are packed
    like any others, other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents)
    total_bytes = texts.agg(
        F.sum(F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    pool_id = F.pmod(
        F.xxhash64("doc_id", "start"), F.lit(ceil((total_bytes or 1) / pool_bytes))
    )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_pool(pieces: pa.Table) -> pa.Table:
        packed = _pack_pool(pieces, tiers, sequences_per_step)
        release_memory()
        return packed

    return (
        texts.mapInArrow(
            partial(_tokenize_and_split, definition, separator_id, max(tiers)),
            _PIECE_SCHEMA,
        )
        .withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            ", ".join(
                [_PIECE_SCHEMA, *(f"`{name}` long" for name in _PLACEMENT_COLUMNS)]
            ),
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: `ids` padded to the window, and `piece_lengths` for masking."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    window_bytes = (F.col("window") * TOKEN_ID_DTYPE.itemsize).cast("int")
    padded = F.rpad(
        concatenated, window_bytes, F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    )
    group_keys = ["step_id", "sequence_id", "window"]
    sequences = pieces.groupBy(*group_keys).agg(parts)
    return sequences.select(
        *group_keys, padded.alias("ids"), F.col("parts.length").alias("piece_lengths")
    )
