import pytest

from spokehouse.llm.vocabularies import MULTILINGUAL_50K, SENTENCEPIECE_32K, Vocabulary


@pytest.fixture(scope="session")
def piece_vocabulary() -> Vocabulary:
    return Vocabulary.load(SENTENCEPIECE_32K)


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return Vocabulary.load(MULTILINGUAL_50K)
