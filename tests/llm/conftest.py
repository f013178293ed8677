import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tendertrace.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="session")
def sample_rows(sample_tables):
    """Return a function that reads a sample table by name as a list of dictionaries."""
    return lambda name: pq.read_table(sample_tables / f"{name}.parquet").to_pylist()
