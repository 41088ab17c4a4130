"""Train toxic and non-toxic zstandard dictionaries and compare compressed sizes per text window."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from spokehouse.llm.batches import (
    Ragged,
    as_list,
    lengths_to_offsets,
    concat_ranges,
    split_words_in_chunks,
)

WINDOW_WORDS = 12
_NON_TOXIC_DICT_BYTES = 16 << 10
_TOXIC_DICT_BYTES = 8 << 10
_SEGMENT_BYTES = 48
# The ratio of training data size to dictionary size that zstandard recommends.
_TRAINING_BYTES_PER_DICT_BYTE = 100
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”…"
_BYTE_CODES = np.random.default_rng(0).integers(0, 1 << 16, 256, np.uint16)

# A word indicates toxic text if it, or a stem of one of these lengths, meets the thresholds for
# toxic document frequency, log-likelihood ratio, and odds ratio relative to an average word.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_MIN_DOC_FREQUENCY = 3
_MIN_EVIDENCE = 10.0
_MIN_ODDS_RATIO = 30.0


@dataclass(frozen=True)
class Spelled:
    """Texts encoded for compression, with their distinct `words` and each word's byte encoding.

    Words are lowercased and stripped of surrounding punctuation. Each letter is encoded as two
    bytes that depend on the preceding letters in the word. A dictionary can therefore match word
    prefixes, and so inflections, but not an insult that occurs inside a harmless word.
    """

    words: pa.Array
    codes: pa.Array
    texts: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Spelled":
        vocab, word_ids = split_words_in_chunks(texts)
        normalized = pc.utf8_trim(pc.utf8_lower(vocab), _PUNCTUATION)
        words = pc.binary_join_element_wise(normalized, "", " ")
        word_bytes = Ragged.from_binary(words, np.uint8)
        prefix_sums = np.append(
            np.uint16(0), np.cumsum(_BYTE_CODES[word_bytes.values], dtype=np.uint16)
        )
        codes = prefix_sums[1:] - np.repeat(
            prefix_sums[word_bytes.offsets[:-1]], word_bytes.lengths
        )
        return cls(words, Ragged(codes, word_bytes.offsets).to_binary(), word_ids)

    @property
    def size(self) -> int:
        """The total size of `contents` in bytes."""
        return int(
            self.texts.counts(len(self.codes)) @ pc.binary_length(self.codes).to_numpy()
        )

    def only(self, mask: np.ndarray) -> "Spelled":
        return replace(self, texts=self.texts.only(mask))

    def windows(self) -> tuple["Spelled", np.ndarray]:
        """Return the texts split into windows of `WINDOW_WORDS`, and each text's window offsets."""
        counts = -(-self.texts.lengths // WINDOW_WORDS)
        starts = (
            np.repeat(self.texts.offsets[:-1], counts)
            + concat_ranges(0, counts) * WINDOW_WORDS
        )
        windowed_texts = Ragged(
            self.texts.values, np.append(starts, len(self.texts.values))
        )
        return replace(self, texts=windowed_texts), lengths_to_offsets(counts)

    def contents(self) -> Iterator[list[bytes]]:
        """Yield the encoded bytes of each text, one chunk of texts at a time."""
        for chunk in self.texts.chunks():
            codes = pa.ListArray.from_arrays(
                chunk.offsets, self.codes.take(chunk.values)
            )
            yield as_list(pc.binary_join(codes, b""))


@dataclass(frozen=True)
class Dictionaries:
    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(cls, sample: Spelled, is_toxic: np.ndarray) -> "Dictionaries":
        """Train one dictionary on non-toxic texts, and one on the words that indicate toxic text.

        Toxic text consists mostly of neutral words, so two dictionaries that each covered a random
        subset of them would differ mostly by chance. The toxic dictionary is therefore trained on
        class-specific words, and includes the non-toxic dictionary as a shared baseline.
        """
        non_toxic_dict = _train_dictionary(
            sample.only(~is_toxic).windows()[0], _NON_TOXIC_DICT_BYTES
        )
        toxic_texts = sample.only(is_toxic).texts.distinct()
        word_mask = _is_toxic_word(sample, is_toxic)[toxic_texts.values]
        toxic_words = Ragged(
            toxic_texts.values[word_mask],
            lengths_to_offsets(toxic_texts.sums(word_mask)),
        )
        toxic_dict = _train_dictionary(
            replace(sample, texts=toxic_words).windows()[0], _TOXIC_DICT_BYTES
        )
        return cls(non_toxic_dict, toxic_dict + non_toxic_dict)

    def savings(self, texts: Spelled) -> Ragged:
        """Return bytes saved by the toxic over the non-toxic dictionary, per text and window."""
        windows, offsets = texts.windows()
        non_toxic_length = _make_compressed_length_fn(self.ordinary)
        toxic_length = _make_compressed_length_fn(self.toxic)
        bytes_saved = [
            non_toxic_length(chunk) - toxic_length(chunk)
            for chunk in windows.contents()
        ]
        return Ragged(np.concatenate([np.zeros(0, np.int64), *bytes_saved]), offsets)


def _train_dictionary(windows: Spelled, dict_size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there is too little data."""
    total_bytes = windows.size
    step = max(total_bytes // (dict_size * _TRAINING_BYTES_PER_DICT_BYTE), 1)
    sampled_windows = windows.only(np.arange(len(windows.texts)) % step == 0)
    samples = list(chain.from_iterable(sampled_windows.contents()))
    if total_bytes <= 2 * dict_size or len(samples) < 10:
        return b"".join(samples)[-2 * dict_size :]
    params = {"k": _SEGMENT_BYTES, "d": 8, "steps": 1, "split_point": 1.0}
    return zstandard.train_dictionary(dict_size, samples, **params).as_bytes()


def _make_compressed_length_fn(
    dict_content: bytes,
) -> Callable[[list[bytes]], np.ndarray]:
    """Return a function that computes the compressed length of each window.

    The dictionary is loaded as raw content, because its entropy tables would only add noise.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=5,
        window_log=17,
        hash_log=17,
        chain_log=17,
    )
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return lambda windows: np.fromiter(
        map(len, map(compress, windows)), np.int64, len(windows)
    )


def _is_toxic_word(sample: Spelled, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of vocabulary words that indicate toxic text, counting each once per text."""
    vocab_size = len(sample.words)
    toxic_texts = sample.texts.only(is_toxic).distinct()
    doc_frequencies = toxic_texts.counts(vocab_size), sample.texts.only(
        ~is_toxic
    ).distinct().counts(vocab_size)
    toxic_total, non_toxic_total = (counts.sum() for counts in doc_frequencies)
    word_mask = np.zeros(vocab_size, bool)
    if not toxic_total or not non_toxic_total:
        return word_mask
    base_rate = toxic_total / (toxic_total + non_toxic_total)
    stemmed = (
        pc.utf8_slice_codeunits(sample.words, 0, length) for length in _STEM_LENGTHS
    )
    for forms in chain(stemmed, [sample.words]):
        stem_ids = forms.dictionary_encode().indices.to_numpy()
        toxic_counts, non_toxic_counts = (
            np.bincount(stem_ids, counts) for counts in doc_frequencies
        )
        stems_per_text = Ragged(
            stem_ids[toxic_texts.values], toxic_texts.offsets
        ).distinct()
        rate = np.clip(
            toxic_counts / np.maximum(toxic_counts + non_toxic_counts, 1),
            1e-9,
            1 - 1e-9,
        )
        log_likelihood_ratio = toxic_counts * np.log(
            rate / base_rate
        ) + non_toxic_counts * np.log((1 - rate) / (1 - base_rate))
        word_mask |= (
            (
                np.bincount(stems_per_text.values, minlength=len(toxic_counts))
                >= _MIN_DOC_FREQUENCY
            )
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
            & (
                toxic_counts * (1 - base_rate)
                >= _MIN_ODDS_RATIO * non_toxic_counts * base_rate
            )
        )[stem_ids]
    return word_mask
