import pytest

from logweir.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from logweir.llm.tokenizing import tokenizer_file
from tests.llm.documents import EDGE_CASE_ROWS, corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus(spark, EDGE_CASE_ROWS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus(spark, [])


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return tokenizer_file(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return tokenizer_file(WORD_VOCABULARY)
