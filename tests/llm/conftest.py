import pytest
from tokenizers import Tokenizer

from driftlens.llm.bpe import BytePairCodec
from driftlens.llm.vocabularies import read_tokenizer


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec(read_tokenizer())
