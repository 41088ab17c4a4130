import re

from pyspark.sql import functions as F

from spokehouse.llm.decontamination import (
    drop_contaminated,
    find_matches,
    with_contamination,
)
from spokehouse.runtime import create_literal_df
from tests.comparison import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, ascii_lower, create_documents_df, prose

# The benchmark items and contaminated documents are synthetic.
LONG_ITEM = prose(1, 30)
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (9, LONG_ITEM),
    (9, LONG_ITEM),
    (2, "Zebra, QUARTZ: jinx!"),
    (3, "École"),
    (4, "ha " * 15),
    (5, None),
    (6, " ... "),
    (7, "words that the corpus lacks"),
    (None, "nameless item"),
]
DOCUMENT_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, f"{prose(2, 50)} {LONG_ITEM.upper()} {prose(3, 50)}"),
    (21, " - ".join(LONG_ITEM.split()[4:17])),
    (22, " ".join(LONG_ITEM.split()[4:16])),
    (23, f"{prose(4, 57)} zebra quartz jinx"),
    (24, f"{prose(4, 58)} zebra quartz jinx"),
    (25, "école"),
    (26, "ha " * 300),
    (27, f"{prose(5, 20_000)} {LONG_ITEM}"),
    (None, "a nameless item"),
    (None, "something else"),
    (30, "zebra quartz jinx"),
    (30, "zebra quartz jinx"),
    (30, "zebra jinx quartz"),
]


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text: str | None) -> tuple[int, int, list[str], bool]:
    words = extract_terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = extract_terms(item_text)
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    sorted_ids = sorted(str(matched_id) for matched_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_literal_df(spark, items, "item_id long, text string")


def test_contamination_matches_brute_force(spark):
    docs_df = create_documents_df(spark, DOCUMENT_ROWS).withColumns(
        {"n_hit": F.lit("old"), "document": F.lit(1)}
    )
    annotated_df = with_contamination(docs_df, create_benchmark_df(spark))
    assert not re.search(
        "Python|Arrow|Pandas", annotated_df._jdf.queryExecution().toString()
    )
    result_df = annotated_df.select(
        "doc_id", "document", "n_words", "n_hit", "items", "contaminated"
    )
    assert_rows(
        result_df,
        [
            (doc_id, 1, *brute_force_contamination(text))
            for doc_id, text in DOCUMENT_ROWS
        ],
    )


def test_keeps_uncontaminated_rows_without_broadcast_joins(spark, without_broadcasts):
    clean_df = drop_contaminated(
        create_documents_df(spark, DOCUMENT_ROWS), create_benchmark_df(spark)
    )
    assert_rows(
        clean_df,
        [row for row in DOCUMENT_ROWS if not brute_force_contamination(row[1])[3]],
    )


def test_proximity_matches_tolerate_inserted_and_swapped_words(spark):
    rows = [
        (1, "so rare red green blue"),
        (2, "rare red dark green blue"),
        (3, "rare blue green red"),
        (4, "rare red green far too far blue"),
        (5, "red green blue red green blue"),
    ]
    matches_df = find_matches(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(8, "rare red green blue")]),
    )
    assert_rows(matches_df, [(1, 8, 1, 4, 0), (2, 8, 0, 4, 1), (3, 8, 0, 4, 2)])


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        with_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    assert_rows(
        drop_contaminated(
            create_documents_df(spark, DOCUMENT_ROWS[:4]),
            create_benchmark_df(spark, []),
        ),
        DOCUMENT_ROWS[:4],
    )
