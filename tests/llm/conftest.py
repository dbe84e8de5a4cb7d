from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokeniser files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_docs(sample_dir: str) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
