import base64
from collections import Counter
from math import log2
from random import Random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from spokehouse.llm.quality import drop_low_quality, evaluate_quality, with_fertility
from spokehouse.runtime import create_literal_df
from tests.comparison import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, prose, split_words

SCHEMA = "name string, lang string, text string"
_LATIN_TO_CYRILLIC = str.maketrans(
    "abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопщрстувшжыз"
)


def compute_expected_quality_metrics(
    text: str | None, tokenizer: sentencepiece.SentencePieceProcessor
) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    char_count, symbol_count = len("".join(words)), sum(
        c in "#*$%&|<>" for c in text or ""
    )

    tokens = [token for word in words for token in tokenizer.encode(word)]
    blocks = np.array_split(tokens, -(-len(tokens) // 64)) if tokens else []
    entropy_bits = sum(
        -n * log2(n / len(block)) for block in blocks for n in Counter(block).values()
    )
    return (
        *(
            len(words),
            char_count,
            symbol_count,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        ),
        char_count / max(len(tokens), 1),
        sum(map(tokenizer.is_byte, tokens)) / max(len(tokens), 1),
        entropy_bits / max(sum(len(block) * log2(len(block)) for block in blocks), 1.0),
        len(words) < 10 or 5 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_reference_implementation(spark, piece_vocabulary):
    unique_words = " ".join(f"w{number}" for number in range(39))
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 20_000),
        "a a a a a a",
        "a a a a a",
        "a a a a a",
        "x\n\n \n \nx\nx \nx\r\n#1 <b> 5% | $2 & *",
        f"a b c d e {unique_words} z a b c d e",
        f"a b c d e {unique_words} a b c d e",
    ]
    single_partition_df = create_documents_df(spark, list(enumerate(texts))).coalesce(1)
    metrics_df = with_fertility(single_partition_df, [piece_vocabulary])
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=piece_vocabulary.content
    )
    expected = [
        (index, *compute_expected_quality_metrics(text, tokenizer))
        for index, text in enumerate(texts)
    ]
    assert_rows(metrics_df.drop("text", "script"), expected)


def test_quality_thresholds_are_per_language_and_script(
    spark, piece_vocabulary, byte_vocabulary
):
    # All texts are synthetic, and the low-quality ones are deliberately corrupted.
    rng = Random(0)
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(9)).decode() for _ in range(80)
    )
    garbled_text = " ".join(
        f"{word}\x81" if len(word) > 5 else word for word in prose(2, 80).split()
    )
    rows = [
        *(("clean", "en", prose(seed, 30 + 9 * seed)) for seed in range(40)),
        *(("clean", "xx", prose(seed, 100)[::-1]) for seed in range(20)),
        *(
            ("clean", "en", prose(seed, 100).translate(_LATIN_TO_CYRILLIC))
            for seed in range(5)
        ),
        *[("clean", None, prose(50, 100))] * 2,
        ("chars_per_token", "en", base64_text),
        ("chars_per_token", "rare", base64_text),
        ("chars_per_token", "en", prose(1, 100)[::-1]),
        ("fallback_share", "xx", garbled_text),
        ("token_entropy", "xx", " | ".join(prose(3, 100).split())),
        ("base", "en", "too short"),
        ("base", None, None),
    ]
    docs_df = create_literal_df(spark, rows, SCHEMA).withColumns(
        {"kept": F.lit("old"), "usual": F.lit(1)}
    )
    evaluated_df = evaluate_quality(docs_df, [piece_vocabulary, byte_vocabulary])
    result_df = evaluated_df.select(
        "name", F.coalesce("reason", F.lit("clean")), "kept", "usual"
    )
    assert_rows(result_df, [(name, name, name == "clean", 1) for name, _, _ in rows])


def test_drop_low_quality_preserves_input_columns(
    spark, piece_vocabulary, without_broadcasts
):
    rows = [("a", "en", prose(1, 50)), ("a", "en", prose(1, 50)), ("b", "en", "")]
    docs_df = create_literal_df(spark, rows, SCHEMA).withColumn("n_words", F.lit("own"))
    assert_rows(
        drop_low_quality(docs_df, [piece_vocabulary]),
        [(*row, "own") for row in rows[:2]],
    )
    assert (
        drop_low_quality(
            create_literal_df(spark, [], SCHEMA), [piece_vocabulary]
        ).collect()
        == []
    )
