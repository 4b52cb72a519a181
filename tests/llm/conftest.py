import pytest

from ludomart.llm.queries import TOKENIZER_FILE
from ludomart.llm.vocabulary import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer(TOKENIZER_FILE)
