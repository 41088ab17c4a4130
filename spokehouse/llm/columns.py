"""Column expressions shared by the text operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count matches of `pattern` (words by default). Returns 0 for null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster `lower` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join key. Null text is treated as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def document_key() -> Column:
    """Return a key derived from both `doc_id` and `text`, since ids may be null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return text_digest(F.concat_ws("\n", doc_id, F.coalesce("text", F.lit(""))))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the stable CRC-32 of `doc_id` as text. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
