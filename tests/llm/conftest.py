import os
from pathlib import Path

import pytest

from riskframe.llm import bpe


@pytest.fixture(scope="session")
def rank_file():
    return (Path(os.environ["TOKENIZER_DIR"]) / bpe.DEFAULT_RANKS).read_bytes()


@pytest.fixture(scope="session")
def ranks(spark):
    return bpe.load_ranks(spark)
