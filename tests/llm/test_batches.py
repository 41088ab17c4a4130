from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm.batches import (
    CHUNK_BYTES,
    Ragged,
    split_words,
    split_words_in_chunks,
)
from spokehouse.llm.compression import Dictionaries, Spelled
from tests.llm.texts import prose

# No lists, only empty lists, and multi-chunk input with empty lists at the chunk boundaries.
LIST_LENGTH_CASES = [[], [0, 0], [3, 0, CHUNK_BYTES // 4, 0, 0, 7, CHUNK_BYTES // 8, 0]]


def ragged_to_lists(ragged: Ragged) -> list[list[int]]:
    return [
        ragged.values[start:end].tolist() for start, end in pairwise(ragged.offsets)
    ]


@pytest.fixture(scope="module")
def long_texts() -> pa.Array:
    blank_text = " " * CHUNK_BYTES
    long_text = prose(1, 2000) * 120
    return pa.array(
        [
            blank_text,
            "",
            long_text,
            "naïve café",
            long_text + " unseen",
            blank_text,
            "café last",
        ]
    )


@pytest.mark.parametrize("lengths", LIST_LENGTH_CASES)
def test_chunked_ragged_operations_match_python_lists(lengths):
    rng = np.random.default_rng(0)
    lists = [rng.integers(0, 50, length).tolist() for length in lengths]
    ragged = Ragged.from_arrow(pa.array(lists, pa.list_(pa.int32())))
    counts = Counter(chain(*lists))
    assert [
        values for chunk in ragged.chunks() for values in ragged_to_lists(chunk)
    ] == lists
    assert ragged_to_lists(ragged.distinct()) == [
        sorted(set(values)) for values in lists
    ]
    assert ragged_to_lists(ragged.only(np.arange(len(lists)) % 2 == 0)) == lists[::2]
    assert ragged.counts(60).tolist() == [counts[value] for value in range(60)]


def test_word_ids_match_with_and_without_chunking(long_texts):
    distinct_words, word_ids = split_words(long_texts)
    chunked_distinct_words, chunked_word_ids = split_words_in_chunks(long_texts)
    assert chunked_distinct_words == distinct_words
    assert ragged_to_lists(chunked_word_ids) == ragged_to_lists(word_ids)


def test_compression_savings_are_independent_of_batching(long_texts):
    ((non_toxic, toxic),) = Spelled.of(
        pa.array([prose(2, 20), prose(1, 200)])
    ).contents()
    dictionaries = Dictionaries(non_toxic, toxic)
    batched_savings = dictionaries.savings(Spelled.of(long_texts))
    per_text_savings = [
        dictionaries.savings(Spelled.of(pa.array([text]))) for text in long_texts
    ]
    assert batched_savings.values.any()
    assert ragged_to_lists(batched_savings) == [
        savings.values.tolist() for savings in per_text_savings
    ]
