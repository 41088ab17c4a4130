"""Detect benchmark contamination in a corpus with a positional inverted index, all in Spark SQL.

The index has one posting (term, document, position) per word. A benchmark window matches where the
posting lists of all its terms intersect, after shifting each by the term's offset in the window.
Lists are intersected rarest term first: the two rarest yield a few candidate positions, and the
remaining lists are only probed at those. The long posting list of a word like "the" is therefore
never multiplied by the number of windows that contain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.columns import ascii_lower, count_matches, text_digest, document_key
from spokehouse.operators.joins import LookupTable
from spokehouse.runtime import materialize_to_parquet

# A term is a sequence of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Positions are joined in buckets of this size to avoid a quadratic self-join when one word is
# repeated throughout a document.
_POSITION_BUCKET_SIZE = 32


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    slop: int = 2,
) -> DataFrame:
    """Annotate each row (`doc_id`, `text`) with its overlap with `benchmark` (`item_id`, `text`).

    `n_hit` counts how many of its `n_words` are covered by exact window matches, and `items` lists
    the matching item ids as sorted strings. A row is `contaminated` if `n_hit` is nonzero and at
    least `threshold_percent` of `n_words`. `near_items` lists items that match only within `slop`.

    Null text has no words, in either input. Rows with a null or duplicate id are evaluated on their
    own text, and duplicate rows get the same result. An item with a null id counts toward `n_hit`
    but is not listed. Input columns with the same names as the added columns are replaced.
    """
    hits = LookupTable(
        _aggregate_matches(_matches(docs, benchmark, window_words, slop))
    )
    empty_items = F.array().cast("array<string>")
    with_word_counts = docs.withColumn(
        "n_words", count_matches(F.col("text"), TERM_PATTERN)
    )
    with_hits = hits.join(
        with_word_counts, {"document": document_key()}, "left"
    ).withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "items": F.coalesce("items", empty_items),
            "near_items": F.coalesce("near_items", empty_items),
        }
    )
    return with_hits.withColumn("contaminated", _is_contaminated(threshold_percent))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag, preserving the input schema."""
    hits = LookupTable(
        _aggregate_matches(_matches(docs, benchmark, window_words, 0)).select(
            "document", "n_hit"
        )
    )
    candidates = hits.narrow(
        docs.select(document_key().alias("document"), "text"), ["document"]
    )
    word_counts = candidates.select(
        "document", count_matches(F.col("text"), TERM_PATTERN).alias("n_words")
    )
    contaminated_keys = (
        hits.join(word_counts, ["document"])
        .filter(_is_contaminated(threshold_percent))
        .select("document")
    )
    return LookupTable(contaminated_keys.distinct()).join(
        docs, {"document": document_key()}, "anti"
    )


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Return the results of `search`, with `doc_id` in place of the document key."""
    doc_ids = docs.select("doc_id", document_key().alias("document")).distinct()
    return doc_ids.join(_matches(docs, benchmark, window_words, slop), "document").drop(
        "document"
    )


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Return one posting (`term`, `document` key, `position`) per word. Persist it for reuse."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    words = keyed_docs.select(
        "document", F.posexplode(_tokenize(F.col("text"))).alias("position", "word")
    )
    return words.select(
        ascii_lower(F.col("word")).alias("term"), "document", "position"
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each `item_id`'s n-grams of `window_words` terms, as a `phrase` and its `window` key.

    A non-empty item with fewer words produces a single window.
    """
    items = benchmark.select(
        "item_id", _tokenize(ascii_lower(F.col("text"))).alias("terms")
    )
    last_start = F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    return (
        items.filter(F.size("terms") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("terms", "start", window_words).alias("phrase"))
        .withColumn("window", text_digest(F.array_join("phrase", " ")))
        .distinct()
    )


def search(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Match stored `build_benchmark_windows` output against stored `build_inverted_index` output.

    The rarest term anchors the window. Every other term must occur within `slop` positions of its
    expected position in the phrase, which tolerates inserted and swapped words. Returns `document`,
    `item_id`, the `start` and `length` of the window in words, and the maximum `displacement` of
    any term, which is 0 for an exact match.
    """
    window_seeds = LookupTable(_select_seed_terms(index, windows))
    seeds = window_seeds.table.select("seed", "anchor", "partner", "gap").distinct()
    seed_matches = window_seeds.join(
        _find_seed_positions(index, seeds, slop), ["seed"], spread_by=["document"]
    )
    start = (F.col("position") - F.col("anchor_offset")).alias("start")
    candidates = materialize_to_parquet(
        seed_matches.select("document", "window", "phrase", start)
    )
    verified = _verify_candidates(index, candidates, slop)
    items = LookupTable(windows.select("window", "item_id"))
    matches = items.join(verified, ["window"], spread_by=["document"])
    return matches.select("document", "item_id", "start", "length", "displacement")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), 0)


def _matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    """Build and search an index for this benchmark, which only needs postings for its own terms."""
    windows = materialize_to_parquet(build_benchmark_windows(benchmark, window_words))
    terms = LookupTable(windows.select(F.explode("phrase").alias("term")).distinct())
    return search(
        materialize_to_parquet(terms.narrow(build_inverted_index(docs), ["term"])),
        windows,
        slop,
    )


def _select_seed_terms(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each window's rarest term (`anchor`), second rarest (`partner`) and their `gap`.

    Together these form a `seed`, which adjacent windows usually share. Windows with a term that is
    missing from the corpus cannot match and are dropped.
    """
    frequencies = index.groupBy("term").agg(F.count("*").alias("frequency"))
    terms = windows.select(
        "window", "phrase", F.posexplode("phrase").alias("offset", "term")
    )
    ranked = (
        terms.join(frequencies, "term")
        .groupBy("window", "phrase")
        .agg(
            F.sort_array(F.collect_set(F.struct("frequency", "offset", "term"))).alias(
                "ranked"
            )
        )
        .filter(F.size("ranked") == F.size("phrase"))
    )
    anchor = F.get("ranked", 0)
    partner = F.coalesce(F.get("ranked", 1), anchor)
    return ranked.select(
        "window",
        "phrase",
        anchor["term"].alias("anchor"),
        anchor["offset"].alias("anchor_offset"),
        partner["term"].alias("partner"),
        (partner["offset"] - anchor["offset"]).alias("gap"),
    ).withColumn("seed", F.xxhash64("anchor", "partner", "gap"))


def _find_seed_positions(index: DataFrame, seeds: DataFrame, slop: int) -> DataFrame:
    """Return each `seed`'s anchor `position` wherever its partner is `gap` away, within `slop`."""

    def make_seed_term(term_column: str, gap: Column) -> Column:
        is_anchor = F.lit(term_column == "anchor").alias("is_anchor")
        return F.struct(F.col(term_column).alias("term"), is_anchor, gap.alias("gap"))

    seed_terms = F.array(
        make_seed_term("anchor", F.lit(0)), make_seed_term("partner", F.col("gap"))
    )
    seed_postings = LookupTable(seeds.select("seed", F.inline(seed_terms))).join(
        index, ["term"], spread_by=["document"]
    )
    shifted_position = (F.col("position") - F.col("gap")).alias("position")
    shifted_postings = materialize_to_parquet(
        seed_postings.select("seed", "document", "is_anchor", shifted_position)
    )

    position = F.col("position")
    buckets = F.sequence(
        F.floor((position - slop) / _POSITION_BUCKET_SIZE),
        F.floor((position + slop) / _POSITION_BUCKET_SIZE),
    )
    anchors = shifted_postings.filter("is_anchor").select(
        "seed", "document", "position", F.explode(buckets).alias("band")
    )
    partners = shifted_postings.filter(~F.col("is_anchor")).select(
        "seed",
        "document",
        position.alias("met"),
        F.floor(position / _POSITION_BUCKET_SIZE).alias("band"),
    )
    partner_positions = partners.groupBy("seed", "document", "band").agg(
        F.collect_set("met").alias("met")
    )
    return (
        anchors.join(partner_positions, ["seed", "document", "band"])
        .filter(
            F.exists(
                "met",
                lambda partner_position: F.abs(partner_position - position) <= slop,
            )
        )
        .select("seed", "document", "position")
        .distinct()
    )


def _verify_candidates(index: DataFrame, candidates: DataFrame, slop: int) -> DataFrame:
    """Keep the candidates where every term has a posting within `slop` of its expected position."""
    candidate_keys = ["document", "window", "start", "length"]
    probes = (
        candidates.withColumn("length", F.size("phrase"))
        .select(*candidate_keys, F.posexplode("phrase").alias("offset", "term"))
        .withColumn("shift", F.explode(F.lit(list(range(-slop, slop + 1)))))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    candidate_postings = LookupTable(candidates.select("document").distinct()).narrow(
        index, ["document"]
    )
    return (
        probes.join(candidate_postings, ["document", "position", "term"], "semi")
        .groupBy(*candidate_keys, "offset")
        .agg(F.min(F.abs("shift")).alias("displacement"))
        .groupBy(*candidate_keys)
        .agg(F.count("*").alias("terms"), F.max("displacement").alias("displacement"))
        .filter(F.col("terms") == F.col("length"))
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Count the words in exact matches and collect exact and near-match items, per `document`."""
    is_exact = F.col("displacement") == 0
    item_id = F.col("item_id").cast("string")
    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    exact_items = F.collect_set(F.when(is_exact, item_id))
    return (
        matches.withColumn(
            "position", F.explode_outer(F.when(is_exact, covered_positions))
        )
        .groupBy("document")
        .agg(
            F.size(F.collect_set("position")).cast("long").alias("n_hit"),
            F.sort_array(exact_items).alias("items"),
            F.sort_array(F.array_except(F.collect_set(item_id), exact_items)).alias(
                "near_items"
            ),
        )
    )


def _is_contaminated(threshold_percent: float) -> Column:
    return (F.col("n_hit") > 0) & (
        F.col("n_hit") * 100 >= F.col("n_words") * threshold_percent
    )
