"""Apply vectorized Python functions to a DataFrame's text column in chunks of about 1 MB."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.runtime import ship_library

CHUNK_BYTES = 1 << 20
# For work done once per distinct word in a chunk, where the savings justify four times the memory.
LARGE_CHUNK_BYTES = 4 << 20
_CHUNK_VALUES = CHUNK_BYTES // 8
# The odd number nearest to 2^64 divided by the golden ratio, a common hash multiplier.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

MetricFn = Callable[[pa.Array], Sequence]


def with_text_metrics(
    df: DataFrame, metric_fn: MetricFn, schema: str, column: str = "text"
) -> DataFrame:
    """Add the columns in `schema`, computed by `metric_fn(texts)` as one array per column.

    `metric_fn` receives complete, non-null texts totalling about `CHUNK_BYTES`. Its memory usage
    therefore depends on the chunk size and the longest text, but not on the partition size.
    """
    return with_metrics(df, sanitize_text(column), metric_fn, schema)


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_metrics(
    df: DataFrame,
    content: Column,
    metric_fn: MetricFn,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `with_text_metrics`, but for any non-null string or binary expression."""
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def to_struct_array(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(output_schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)
        results = pa.concat_arrays(
            [to_struct_array(metric_fn(texts[chunk])) for chunk in chunks]
        )
        release_memory()
        return results

    # Use a generator instead of a projection so a downstream filter does not re-evaluate the UDF.
    return df.drop(*output_schema.names).select(
        "*", F.inline(F.array(compute_metrics(content)))
    )


def release_memory() -> None:
    """Release unused Arrow memory, which otherwise stays at its peak until the process exits."""
    pa.default_memory_pool().release_unused()


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive chunks that exceed `target_size` by at most their last item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """Lists of numbers, stored contiguously. List `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, packed: pa.Array, dtype: np.dtype) -> "Ragged":
        """Deserialize the output of `to_binary`. Also accepts strings, read as UTF-8 bytes."""
        single_list = pa.ListArray.from_arrays(
            [0, len(packed)], packed.cast(pa.binary())
        )
        joined = pc.binary_join(single_list, b"")
        values = np.frombuffer(joined[0].as_buffer(), dtype)
        return cls(
            values,
            lengths_to_offsets(pc.binary_length(packed).to_numpy() // values.itemsize),
        )

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"], dtype: np.dtype) -> "Ragged":
        """Concatenate zero or more ragged arrays with values of type `dtype`, in order."""
        values = np.concatenate([np.zeros(0, dtype), *(part.values for part in parts)])
        lengths = np.concatenate(
            [np.zeros(0, np.int64), *(part.lengths for part in parts)]
        )
        return cls(values, lengths_to_offsets(lengths))

    def to_binary(self) -> pa.Array:
        """Serialize each list to a binary value, which Spark transfers far faster than an array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def only(self, mask: np.ndarray) -> "Ragged":
        """Filter lists by a boolean mask. Unlike `take`, this builds no 64-bit value index."""
        values = self.values[np.repeat(mask, self.lengths)]
        return Ragged(values, lengths_to_offsets(self.lengths[mask]))

    def chunks(self) -> Iterator["Ragged"]:
        """Yield chunks of complete lists, sized to about 1 MB at 64 bits per value."""
        for chunk in chunk_slices(self.lengths, _CHUNK_VALUES):
            offsets = self.offsets[chunk.start : chunk.stop + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def distinct(self) -> "Ragged":
        """Sort and deduplicate each list. Values must be between 0 and 2^32 - 1."""
        dtype, parts = self.values.dtype, []
        for chunk in self.chunks():
            keys = np.sort(chunk.owners << 32 | chunk.values)
            keys = keys[np.diff(keys, prepend=-1) > 0]
            lengths = np.bincount(keys >> 32, minlength=len(chunk))
            parts.append(
                Ragged((keys & 0xFFFFFFFF).astype(dtype), lengths_to_offsets(lengths))
            )
        return Ragged.concatenate(parts, dtype)

    def counts(self, size: int) -> np.ndarray:
        """Count the occurrences of each value from 0 to `size - 1` across all lists."""
        chunk_counts = (
            np.bincount(chunk.values, minlength=size) for chunk in self.chunks()
        )
        return sum(chunk_counts, np.zeros(size, np.int64))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` per list, given one weight for each value."""
        dtype = np.float64 if weights.dtype.kind == "f" else np.int64
        totals = np.zeros(len(self), dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            weights, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the vocabulary of `texts`, and each text as a list of indices into it.

    Words are split on ASCII whitespace. Dictionary encoding lets per-word computations run once
    per distinct word instead of once per occurrence.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def split_words_in_chunks(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Like `split_words`, but materialize the words of only one chunk at a time."""
    chunks = list(chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES))
    if len(chunks) <= 1:
        return split_words(texts)
    vocab, parts = texts[:0], []
    for chunk in chunks:
        chunk_vocab, word_ids = split_words(texts[chunk])
        merged = pa.concat_arrays([vocab, chunk_vocab]).dictionary_encode()
        parts.append(
            Ragged(
                merged.indices.to_numpy()[len(vocab) :][word_ids.values],
                word_ids.offsets,
            )
        )
        vocab = merged.dictionary
    return vocab, Ragged.concatenate(parts, np.int32)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window over 64-bit `hashes`, by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return combined


def as_list(values: pa.Array) -> list:
    """Like `to_pylist`, but several times faster for strings and bytes."""
    return values.to_numpy(zero_copy_only=False).tolist()
