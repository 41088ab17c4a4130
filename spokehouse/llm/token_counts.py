"""Count greedy subword tokens in a single pass over each word, without materializing them.

WordPiece repeatedly takes the longest matching token. A naive implementation rereads the lookahead
bytes after every match. This automaton never backtracks (Song et al., "Fast WordPiece
Tokenization", 2021): when the vocabulary trie has no edge for the next byte, a failure link leads
to the node for the unconsumed suffix, and a precomputed count gives the number of tokens that
greedy matching emits on that transition.
"""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.llm.batches import as_list, split_words, with_text_metrics

_ROOT, _NO_LINK = 0, -1
# This byte never occurs in UTF-8, so appending it to a word flushes all pending tokens.
_WORD_END = 0xFF


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` to every row, without a shuffle.

    Word-initial entries in `pieces` have a leading space; see `Vocabulary.pieces` and
    `parse_wordpiece_vocab`. Words are split on ASCII whitespace and have no length limit. A word
    that greedy matching cannot tokenize counts as one unknown token. Null and blank texts return
    zeros, duplicate rows get the same counts, and existing columns with these names are overwritten.
    """
    count_batch = partial(
        _count_batch_tokens, tuple(piece for piece in pieces if piece)
    )
    return with_text_metrics(
        docs, count_batch, "n_words long, n_tokens long, n_unknown long"
    )


def parse_wordpiece_vocab(entries: Iterable[str]) -> list[bytes]:
    """Parse the lines of a WordPiece `vocab.txt` into pieces. `##` marks a continuation."""
    return [
        (entry[2:] if entry.startswith("##") else f" {entry}").encode()
        for entry in entries
    ]


class LongestMatchAutomaton:
    """A byte trie of the vocabulary, with a failure link and a failure pop count per node."""

    def __init__(self, pieces: Iterable[bytes]):
        self._edges: list[dict[int, int]] = [{}]
        terminal_nodes = {
            self._insert(piece) for piece in pieces if _WORD_END not in piece
        }
        self._links = [_NO_LINK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, child in self._edges[parent].items():
                failure = (
                    (_ROOT, 1)
                    if child in terminal_nodes
                    else self._failure(parent, byte)
                )
                self._links[child], self._pops[child] = failure
                queue.append(child)
        self._edges[_ROOT][_WORD_END] = _ROOT

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, num_tokens = _ROOT, 0
        for byte in b" %b%c" % (word, _WORD_END):
            while byte not in edges[node]:
                num_tokens += pops[node]
                node = links[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][byte]
        return num_tokens

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _failure(self, parent: int, byte: int) -> tuple[int, int]:
        """Follow the parent's failure links, summing pops, until a node has an edge for `byte`."""
        node = self._links[parent]
        pops = self._pops[parent]
        while node != _NO_LINK and byte not in self._edges[node]:
            node, pops = self._links[node], pops + self._pops[node]
        return (_NO_LINK, 0) if node == _NO_LINK else (self._edges[node][byte], pops)


_get_automaton = lru_cache(maxsize=1)(LongestMatchAutomaton)


def _count_batch_tokens(pieces: tuple[bytes, ...], texts: pa.Array) -> list[np.ndarray]:
    unique_words, words = split_words(texts)
    tokens_per_word = map(
        _get_automaton(pieces).count, as_list(unique_words.cast(pa.binary()))
    )
    counts = np.fromiter(tokens_per_word, np.int64, len(unique_words))[words.values]
    return [words.lengths, words.sums(np.maximum(counts, 1)), words.sums(counts == 0)]
