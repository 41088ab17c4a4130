"""Synthetic text and text helpers for the tests."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from spokehouse.runtime import create_literal_df

WORDS = (
    "the of and to in a is that for it was on with as by at from river window garden morning "
    "station question several through between another quietly remember different village letter "
    "harbour winter summer children teacher market bridge mountain evening kitchen forest island "
    "walked opened carried noticed answered followed painted promised bright narrow heavy gentle "
    "early distant careful simple yellow broken crowded silent table engine story music doctor "
    "road field horse paper stone cloud bread light water house friend city night voice money"
).split()

# Null, blank, unusual whitespace, several scripts, control characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  padded\t\twords \n",
    "no\u00a0break space",
    "ÉCOLE İstanbul Straße \u212a",
    "日本語 のテキスト 😀😀",
    "nul\x00byte <|endoftext|> <s>",
    "x" * 5000,
]


def prose(seed: int, words: int) -> str:
    return " ".join(Random(seed).choices(WORDS, k=words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")
