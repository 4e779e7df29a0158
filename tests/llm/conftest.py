import os
from pathlib import Path

import pytest

from tests.support import read_rows


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the path to a 1,000-document corpus with duplicates, noise, labels and embeddings."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(corpus, "documents")}


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
