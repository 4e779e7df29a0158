import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, collect_rows
from tillstream.llm import jobs, packing, tokenizing
from tillstream.llm.batches import TOKEN_ID_DTYPE


@pytest.fixture(scope="module")
def tokenizer_file(vocabularies) -> str:
    return str(vocabularies / jobs.PACKING_TOKENIZER)


def encode_full_texts(tokenizer_file: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def group_pieces(pieces: list[dict], group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def check_contiguous_length(pieces: list[dict], offset_key: str) -> int:
    ends = np.cumsum([piece["length"] for piece in pieces]).tolist()
    assert [piece[offset_key] for piece in pieces] == [0, *ends[:-1]]
    return ends[-1]


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(vocabularies, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    encoder = tokenizing.TextEncoder((vocabularies / name).read_text())
    rng = random.Random(1)
    fragments = [*"aJsÉé1.,!'*~  \n\u030c", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    for batch in (texts[:2], texts[:6], texts[:6], texts, texts[5:8]):
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == encode_full_texts(str(vocabularies / name), batch)


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    packed = packing.pack_tiers([10, 5, 13, 3, 1, 4, 2, 2], tiers=(4, 16))
    lengths = {
        size: sorted([piece.length for piece in window.pieces] for window in windows)
        for size, windows in packed.items()
    }
    assert lengths == {16: [[10, 5, 1], [13, 3]], 4: [[2, 2], [4]]}


@pytest.mark.parametrize("choices", [[1], [1025], [2047], [129, 513], range(1, 2049)])
def test_packing_leaves_at_most_one_partial_window_in_smallest_tier(choices):
    lengths = random.Random(1).choices(choices, k=300)
    covered = Counter()
    packed = packing.pack_tiers(lengths, packing.TIERS)
    for size, windows in packed.items():
        assert sum(window.gap > 0 for window in windows) <= (size == min(packing.TIERS))
        for window in windows:
            assert (
                0
                < sum(piece.length for piece in window.pieces)
                == size - window.gap
                <= size
            )
            for length, row, start in window.pieces:
                covered.update((row, pos) for pos in range(start, start + length))
    assert covered == Counter(
        (row, pos) for row, n in enumerate(lengths) for pos in range(n)
    )


def test_job_packs_every_token_exactly_once(
    spark, corpus, corpus_texts, tokenizer_file
):
    pieces = collect_rows(jobs.packed_sequences(spark, corpus))
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == corpus_texts.keys()
    for doc_id, ids in zip(
        corpus_texts, encode_full_texts(tokenizer_file, corpus_texts.values())
    ):
        assert check_contiguous_length(pieces_by_doc[doc_id], "start") == len(ids) + 1
        for piece in pieces_by_doc[doc_id]:
            expected_ids = np.array([*ids, 1], TOKEN_ID_DTYPE)[piece["start"] :][
                : piece["length"]
            ]
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (
                zlib.crc32(expected_ids),
                len(ids) + 1,
            )

    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    assert {sequence[0]["window"] for sequence in sequences} == set(packing.TIERS)
    assert (
        sum(
            check_contiguous_length(sequence, "offset") != sequence[0]["window"]
            for sequence in sequences
        )
        <= 1
    )

    costs_by_step = defaultdict(list)
    for sequence in sequences:
        cost = sum(piece["length"] ** 2 for piece in sequence)
        costs_by_step[sequence[0]["step_id"], sequence[0]["window"]].append(cost)
    assert len(costs_by_step) == len({step for step, _ in costs_by_step})
    assert (
        sum(len(costs) != packing.STEP_SEQUENCES for costs in costs_by_step.values())
        <= 3
    )
    cost_with_idle_time = sum(
        max(costs) * len(costs) for costs in costs_by_step.values()
    )
    assert sum(map(sum, costs_by_step.values())) > 0.98 * cost_with_idle_time


def test_packing_edge_case_rows_does_not_depend_on_partitioning(spark, tokenizer_file):
    def repartition_and_pack(num_partitions: int):
        input_df = make_documents_df(spark, EDGE_CASE_ROWS).repartition(num_partitions)
        return packing.pack(input_df, tokenizer_file, separator_id=1, pool_bytes=50_000)

    pieces = collect_rows(repartition_and_pack(1))
    assert_same_rows(collect_rows(repartition_and_pack(3)), pieces)
    expected = zip(
        EDGE_CASE_ROWS,
        encode_full_texts(tokenizer_file, [text for _, text in EDGE_CASE_ROWS]),
    )
    assert Counter(
        (piece["doc_id"], *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece["ids"], TOKEN_ID_DTYPE).tolist(), piece["start"]
        )
    ) == Counter(
        (row[0], *token) for row, ids in expected for token in enumerate([*ids, 1])
    )

    pieces_by_sequence = group_pieces(pieces, "sequence_id", "offset")
    for sequence in collect_rows(
        packing.assemble_sequences(repartition_and_pack(1), pad_id=7)
    ):
        unpadded_ids = b"".join(
            piece["ids"] for piece in pieces_by_sequence.pop(sequence["sequence_id"])
        )
        assert sequence["ids"] == unpadded_ids + b"\7\0\0\0" * (
            sequence["window"] - len(unpadded_ids) // 4
        )
    assert not pieces_by_sequence


def test_handles_empty_input(spark, tokenizer_file):
    assert packing.pack(
        make_documents_df(spark, []), tokenizer_file, separator_id=1
    ).isEmpty()
