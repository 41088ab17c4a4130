"""Filter out documents whose tokenization metrics are outliers for their language.

Public vocabularies are trained on natural text. They split encoded blobs, symbol-heavy text and
all-caps text into unusually short tokens, fall back to raw bytes on broken encodings, and produce
repetitive tokens for lists and spam. Typical values vary by language and script, so the tolerance
bands are fitted to the corpus itself.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    split_words,
    with_text_metrics,
)
from spokehouse.llm.vocabularies import Vocabulary
from spokehouse.operators.joins import LookupTable, unique_column_name
from spokehouse.runtime import materialize_to_parquet

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_NGRAM_SIZE = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NO_SCRIPT = "NONE"
_ENTROPY_BLOCK_TOKENS = 64
_HISTOGRAM_DIGITS = 3
# Distance from the median to a quartile of a normal distribution, in standard deviations.
_NORMAL_QUARTILE = 0.6745

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, chars_per_token double, fallback_share double, token_entropy double"""


@dataclass(frozen=True)
class ToleranceBand:
    """Minimum tolerances for a metric below and above its group's median.

    `None` leaves a side unbounded. The band grows to `deviations` robust standard deviations in
    groups with higher variance, and widens further for short texts, whose metrics are noisy.
    """

    measure: str
    below: float | None
    above: float | None
    deviations: float = 5.0


TOLERANCE_BANDS = (
    ToleranceBand("chars_per_token", below=0.6, above=1.5),
    ToleranceBand("fallback_share", below=None, above=0.15),
    ToleranceBand("token_entropy", below=0.055, above=None),
)
# A (script, language) group with fewer documents falls back to the script-level bands.
MIN_GROUP_DOCUMENTS = 20
# Word count at which a text's sampling noise equals the base width of its band.
_SHORT_DOC_WORDS = 20


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    bands: Sequence[ToleranceBand] = TOLERANCE_BANDS,
) -> DataFrame:
    """Add the `with_fertility` columns, the first rejection `reason`, and a `kept` flag.

    The reason is `base`, or the metric that is outside its band for the row's `lang` and script.
    Bands are fitted to all rows that pass the base rules. The result is materialized once, without
    `text`, so select only the columns you need beforehand.

    Null and blank texts fail the base rules. A null language forms its own group, band limits are
    inclusive, and duplicate rows get the same result. Existing columns with the same names are
    overwritten.
    """
    metrics_df = materialize_to_parquet(with_fertility(docs, vocabularies).drop("text"))
    quartiles_col = unique_column_name("usual", metrics_df)
    quartile_lookup = LookupTable(
        _compute_group_quartiles(metrics_df, bands).toDF("group", quartiles_col)
    )
    joined = quartile_lookup.join(
        metrics_df, {"group": _group_key()}, "left", spread_by=["word_chars"]
    )
    outlier_reasons = [
        F.when(_is_outlier(band, F.col(quartiles_col)), band.measure) for band in bands
    ]
    reason = F.coalesce(F.when(F.col("base_failed"), "base"), *outlier_reasons)
    return joined.withColumns({"reason": reason, "kept": reason.isNull()}).drop(
        quartiles_col
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    bands: Sequence[ToleranceBand] = TOLERANCE_BANDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving the input columns."""
    packed = docs.select(F.struct("*").alias("row"), "lang", "text")
    return evaluate_quality(packed, vocabularies, bands).filter("kept").select("row.*")


def with_fertility(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add word statistics, the main `script`, and three metrics averaged over the vocabularies.

    - `chars_per_token`: code points in words, divided by the token count.
    - `fallback_share`: the fraction of tokens that are raw bytes instead of whole characters.
    - `token_entropy`: the Shannon entropy within 64-token blocks, normalized by its maximum.
      Using blocks makes it comparable between short and long texts of the same kind.

    All three are 0 for a text with no words. `base_failed` is true if a text has fewer than 10
    words, or if more than 20% of its words are in repeated 5-grams.
    """
    metrics_df = with_text_metrics(
        docs, partial(_compute_metrics, tuple(vocabularies)), _METRICS_SCHEMA
    )
    word_count = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    return metrics_df.withColumn(
        "base_failed", (word_count < MIN_WORDS) | is_repetitive
    )


def _group_key() -> Column:
    return F.struct("script", F.col("lang").cast("string").alias("lang"))


def _compute_group_quartiles(
    metrics_df: DataFrame, bands: Sequence[ToleranceBand]
) -> DataFrame:
    """Return a metric-to-quartiles map per group, from histograms of rows passing the base rules."""
    metric_names = [band.measure for band in bands]
    group_cols = ["script", "measure", "lang"]
    quartiles = (
        metrics_df.filter(~F.col("base_failed"))
        .select(F.inline(F.array(_group_key())), *metric_names)
        .unpivot(["script", "lang"], metric_names, "measure", "value")
        .groupBy(*group_cols, F.round("value", _HISTOGRAM_DIGITS).alias("value"))
        .count()
        .groupingSets([group_cols, ["script", "measure"]], *group_cols)
        .agg(
            (F.grouping("lang") == 1).alias("is_whole_script"),
            F.sum("count").alias("documents"),
            F.percentile("value", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles"),
        )
    )
    materialized = materialize_to_parquet(quartiles)
    script_quartiles = materialized.filter("is_whole_script").select(
        "script", "measure", "quartiles"
    )
    lang_quartiles = F.when(
        F.col("documents") >= MIN_GROUP_DOCUMENTS, F.col("quartiles")
    )
    entry = F.struct("measure", F.coalesce(lang_quartiles, "script_quartiles"))
    return (
        materialized.filter(~F.col("is_whole_script"))
        .join(
            script_quartiles.withColumnRenamed("quartiles", "script_quartiles"),
            ["script", "measure"],
        )
        .groupBy(_group_key())
        .agg(F.map_from_entries(F.collect_list(entry)))
    )


def _is_outlier(band: ToleranceBand, quartiles: Column) -> Column:
    """Flag out-of-band values. Spread uses the smaller quartile gap, as outliers inflate the other."""
    q1, median, q3 = (F.get(quartiles[band.measure], index) for index in range(3))
    spread = band.deviations * F.least(median - q1, q3 - median) / _NORMAL_QUARTILE
    noise_factor = F.sqrt(1 + F.try_divide(F.lit(_SHORT_DOC_WORDS), "n_words"))
    distance = (F.col(band.measure) - median) / noise_factor
    is_outlier = F.lit(False)
    for sign, min_tolerance in ((-1, band.below), (1, band.above)):
        if min_tolerance is not None:
            is_outlier |= sign * distance > F.greatest(spread, F.lit(min_tolerance))
    return is_outlier


def _compute_metrics(vocabularies: Sequence[Vocabulary], texts: pa.Array) -> list:
    unique_words, words = split_words(texts)
    char_counts = words.sums(pc.utf8_length(unique_words).to_numpy()[words.values])
    symbol_counts = words.sums(
        pc.count_substring_regex(unique_words, _SYMBOL_PATTERN).to_numpy()[words.values]
    )
    fertility = []
    for vocabulary in vocabularies:
        tokens = vocabulary.encode(unique_words, words)
        token_counts = np.maximum(tokens.lengths, 1)
        fallback_counts = tokens.sums(vocabulary.is_fallback[tokens.values])
        fertility.append(
            [
                char_counts / token_counts,
                fallback_counts / token_counts,
                _relative_entropy(tokens),
            ]
        )
    counts = [
        words.lengths,
        char_counts,
        symbol_counts,
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]
    return [
        *counts,
        _detect_main_script(unique_words, words),
        *np.mean(fertility, axis=0),
    ]


def _relative_entropy(tokens: Ragged) -> np.ndarray:
    """Compute normalized entropy over evenly sized blocks, sorting each to count its tokens."""
    block_counts = -(-tokens.lengths // _ENTROPY_BLOCK_TOKENS)
    blocks = Ragged(concat_ranges(0, block_counts), lengths_to_offsets(block_counts))
    num_tokens = tokens.lengths[blocks.owners]
    num_blocks = block_counts[blocks.owners]
    sizes = num_tokens // num_blocks + (blocks.values < num_tokens % num_blocks)

    keys = np.sort(np.repeat(np.arange(len(sizes)) << 32, sizes) | tokens.values)
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.arange(_ENTROPY_BLOCK_TOKENS + 1)
    bits = counts * np.log2(np.maximum(counts, 1))
    redundant_bits = np.bincount(
        keys[run_starts] >> 32, bits[np.diff(run_starts, append=len(keys))], len(sizes)
    )
    max_bits = blocks.sums(bits[sizes])
    return (max_bits - blocks.sums(redundant_bits)) / np.maximum(max_bits, 1)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_ids = (
        lines.flatten().filter(is_nonblank).dictionary_encode().indices.to_numpy()
    )
    nonblank_lines = Ragged(
        line_ids,
        lengths_to_offsets(is_nonblank.to_numpy(zero_copy_only=False))[lines.offsets],
    )
    return nonblank_lines.lengths - nonblank_lines.distinct().lengths


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by a 5-gram repeated within that text."""
    text_ids = words.owners
    random_hashes = np.random.default_rng(0).integers(
        0, 1 << 64, len(text_ids) + len(words), np.uint64
    )
    ngram_hashes = rolling_hashes(random_hashes[words.values], _REPEAT_NGRAM_SIZE)
    starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[_REPEAT_NGRAM_SIZE - 1 :]
    )
    keys = ngram_hashes[starts] + random_hashes[len(text_ids) + text_ids[starts]]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_covered[repeat_starts + offset] = True
    return words.sums(is_covered)


def _detect_main_script(unique_words: pa.Array, words: Ragged) -> np.ndarray:
    """Return each text's most common word-initial script by Unicode name, breaking ties by name."""
    initials = pc.utf8_slice_codeunits(unique_words, 0, 1).dictionary_encode()
    chars = initials.dictionary.to_pylist()
    names = [
        unicodedata.name(c, _NO_SCRIPT).split()[0] if c.isalpha() else "" for c in chars
    ]
    scripts, script_ids = np.unique(["", *names], return_inverse=True)
    keys = (
        words.owners * len(scripts)
        + script_ids[1:][initials.indices.to_numpy()][words.values]
    )
    script_counts = np.bincount(keys, minlength=len(words) * len(scripts)).reshape(
        len(words), -1
    )
    script_counts[:, 0] = 0
    return np.where(scripts == "", _NO_SCRIPT, scripts)[script_counts.argmax(axis=1)]
