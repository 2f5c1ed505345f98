import pytest
import tiktoken

from tillwatch.llm.jobs import MERGES_FILE, RANKS_FILE
from tillwatch.llm.vocabularies import MergeVocabulary, read_ranks, tokenizer_file


@pytest.fixture(scope="session")
def vocabulary() -> MergeVocabulary:
    return MergeVocabulary.read(tokenizer_file(MERGES_FILE))


@pytest.fixture(scope="session")
def encoding() -> tiktoken.Encoding:
    return read_ranks(tokenizer_file(RANKS_FILE))
