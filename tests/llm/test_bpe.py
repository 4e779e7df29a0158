import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df
from tillstream.llm import bpe, jobs
from tillstream.llm.batches import TOKEN_ID_DTYPE


@pytest.fixture(scope="module")
def ranks(vocabularies) -> bpe.Ranks:
    return bpe.load_ranks(str(vocabularies / jobs.BPE_RANKS))


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), TOKEN_ID_DTYPE
    ).tobytes()


def test_job_matches_tiktoken_ids_and_round_trips_text(
    spark, corpus, corpus_texts, library_ids, capsys
):
    result_df = jobs.token_round_trip(spark, corpus)
    assert sorted(result_df.collect()) == sorted(
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in corpus_texts.items()
        for ids in [library_ids(text)]
    )
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize("block_bytes", [1, 2000])
def test_round_trips_edge_case_rows(spark, ranks, library_ids, settings, block_bytes):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(2)
    alphabet = "aAbst'  \n\t09½é漢😀́  \x1f.!"
    random_rows = [(100 + n, "".join(rng.choices(alphabet, k=n))) for n in range(120)]
    rows = EDGE_CASE_ROWS + random_rows
    input_df = make_documents_df(spark, rows).coalesce(2)
    expected = Counter(
        (doc_id, library_ids(text), (text or "").encode()) for doc_id, text in rows
    )
    encoded_df = bpe.encode(input_df, ranks, block_bytes=block_bytes)
    assert Counter(bpe.decode(encoded_df, ranks).collect()) == expected
    assert (
        Counter(bpe.round_trip(input_df, ranks, block_bytes=block_bytes).collect())
        == expected
    )


def test_null_and_unknown_ids_decode_to_null(spark, ranks):
    known, unknown = (
        np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in ([ranks[b"a"]], [1, 10**6])
    )
    input_df = spark.createDataFrame(
        [(known,), (b"",), (None,), (unknown,)], "ids binary"
    )
    decoded = [row.decoded for row in bpe.decode(input_df.coalesce(1), ranks).collect()]
    assert decoded == [b"a", b"", None, None]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, ranks, rows):
    decoded_df = bpe.decode(bpe.encode(make_documents_df(spark, rows), ranks), ranks)
    assert sorted(decoded_df.collect()) == [(doc_id, b"", b"") for doc_id, _ in rows]
