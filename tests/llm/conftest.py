import pytest
from tokenizers import Tokenizer

from herdpool.llm.tokenizer import WordTokenizer, default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer() -> WordTokenizer:
    return WordTokenizer()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the same vocabulary with the tokenizers library, which serves as the reference implementation."""
    return Tokenizer.from_file(default_tokenizer_file())
