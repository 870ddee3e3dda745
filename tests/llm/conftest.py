import pytest

from loglake.llm.queries import BYTE_TOKENIZER
from loglake.llm.tokenization import read_tokenizer


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return read_tokenizer(BYTE_TOKENIZER)
