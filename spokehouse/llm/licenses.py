"""Detect the license that applies to each file in a directory tree.

A file's own notice takes precedence. Notices are matched to templates by cosine similarity of sparse
TF-IDF vectors over word unigrams and bigrams, computed as a join on shared terms. A file without a
notice inherits from the license file in the nearest enclosing directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.columns import text_digest
from spokehouse.llm.license_templates import TEMPLATES
from spokehouse.operators.joins import LookupTable
from spokehouse.runtime import create_literal_df, materialize_to_parquet

MIN_COSINE = 0.6
# The SPDX value for a license file that matches no template. It is inherited like any other license.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)\A((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser|lib))?\z"
)
_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|public domain|\bcc0"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_WORD_PATTERN = r"\p{N}+\.\p{N}+|[\p{L}\p{N}]+"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Replace the `text` of each file (`repo`, `path`, `text`) with its effective license.

    Adds `license`, its `cosine`, the `license_path` of the file that declares it, and `origin`:
    `header`, `license_file`, `inherited` or `none` (the other three columns are then null).
    `templates` has `license` and `text` columns, and defaults to templates for common licenses.

    Notices are detected anywhere in a text of any length; a null text has none. Given several
    notices in a file, or license files in a directory, the match with the most evidence is chosen,
    with ties going to the license name that sorts last. Null repos are treated as one repo, and a
    file with a null path inherits nothing. All rows are preserved, including duplicates. Input
    columns with the same names as the added columns are overwritten.
    """
    if templates is None:
        templates = create_literal_df(
            files.sparkSession, TEMPLATES, "license string, text string"
        )
    notice_lookup = LookupTable(match_notices(files, templates, min_cosine))

    path_parts = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    depth = F.greatest(F.size(path_parts) - 1, F.lit(0))
    metadata_df = files.select(
        F.struct("*").dropFields("text").alias("file"),
        text_digest(F.col("text")).alias("content"),
        F.struct("repo", F.slice(path_parts, 1, depth).alias("steps")).alias(
            "directory"
        ),
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(_LICENSE_FILE_PATTERN)
        .alias("is_license_file"),
    )
    matched_df = notice_lookup.join(
        metadata_df, ["content"], "left", spread_by=["directory"]
    )
    license_id = F.coalesce(
        "license", F.when(F.col("is_license_file"), UNRECOGNIZED)
    ).alias("license")
    own_license = F.when(
        license_id.isNotNull(), F.struct("evidence", license_id, "cosine", "file.path")
    ).alias("own")
    declared_df = materialize_to_parquet(
        matched_df.select("file", "directory", "is_license_file", own_license)
    )

    resolved_df = LookupTable(_resolve_inherited_licenses(declared_df)).join(
        declared_df, ["directory"], "left", ["file.path"]
    )
    effective_license = F.coalesce("own", "inherited")
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("own").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    license_cols = {
        "license": effective_license["license"],
        "cosine": effective_license["cosine"],
        "license_path": effective_license["path"],
        "origin": origin,
    }
    passthrough_cols = F.inline(F.array(F.col("file").dropFields(*license_cols)))
    return resolved_df.select(
        passthrough_cols, *(column.alias(name) for name, column in license_cols.items())
    )


def match_notices(
    files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the `license` of each text that declares one, keyed by the text digest `content`.

    `evidence` is `cosine` times the norm of the template vector, so a full license grant outranks
    a line that only mentions another license. Passages are deduplicated before comparison.
    """
    passages = materialize_to_parquet(_extract_candidate_notices(files))
    distinct_passages = passages.select(
        F.col("passage").alias("id"), "text"
    ).dropDuplicates(["id"])
    best_by_cosine = F.max(F.struct("cosine", "license", "evidence")).alias("match")
    passage_matches = (
        compute_template_similarity(distinct_passages, templates)
        .filter(F.col("cosine") >= min_cosine)
        .groupBy(F.col("id").alias("passage"))
        .agg(best_by_cosine)
    )
    content_matches = LookupTable(passage_matches).join(
        passages.drop("text"), ["passage"], spread_by=["content"]
    )
    best_by_evidence = F.max(
        F.struct("match.evidence", "match.license", "match.cosine")
    ).alias("match")
    return (
        content_matches.groupBy("content")
        .agg(best_by_evidence)
        .select("content", "match.*")
    )


def compute_template_similarity(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute `cosine` and `evidence` for each text (`id`, `text`) and template that share a term.

    The TF-IDF weight is (1 + ln count) * (1 + ln((1 + licenses) / (1 + licenses using the term))).
    """
    valid_templates = (
        templates.filter(F.col("license").isNotNull())
        .select("license", "text")
        .distinct()
    )
    template_id = F.struct("license", F.xxhash64("text").alias("wording")).alias("id")
    template_terms = materialize_to_parquet(
        _term_frequencies(valid_templates.select(template_id, "text"))
    )
    n_licenses = template_terms.agg(F.count_distinct("id.license")).first()[0]
    doc_freq = F.count_distinct("id.license").alias("users")
    doc_freq_lookup = LookupTable(template_terms.groupBy("term").agg(doc_freq))
    idf = 1 + F.log((1 + n_licenses) / (1 + F.coalesce("users", F.lit(0))))

    def compute_tfidf(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the weights of terms that occur in templates, and each full vector's L2 norm."""
        frequencies_df = doc_freq_lookup.join(terms, ["term"], "left", spread_by=["id"])
        weighted_df = frequencies_df.withColumn("weight", F.col("tf") * idf)
        norms = weighted_df.groupBy("id").agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
        )
        return (
            weighted_df.filter(F.col("users") > 0).select("id", "term", "weight"),
            norms,
        )

    weights, norms = compute_tfidf(materialize_to_parquet(_term_frequencies(texts)))
    template_weights, template_norms = compute_tfidf(template_terms)
    inverted_index = template_weights.join(template_norms, "id").toDF(
        "template", "term", "template_weight", "template_norm"
    )
    dot_products = (
        LookupTable(inverted_index)
        .join(weights, ["term"], spread_by=["id"])
        .groupBy("id", "template", "template_norm")
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("product"))
    )
    # Round so that Spark's floating-point summation order cannot affect tie-breaking.
    evidence = F.col("product") / F.col("norm")
    return dot_products.join(norms, "id").select(
        "id",
        "template.license",
        F.round(evidence / F.col("template_norm"), 9).alias("cosine"),
        F.round(evidence, 9).alias("evidence"),
    )


def _extract_candidate_notices(files: DataFrame) -> DataFrame:
    """Extract each line and paragraph with a license keyword, plus those paragraphs concatenated."""

    def filter_by_keyword(parts: Column) -> Column:
        return F.filter(parts, lambda part: part.rlike(_LICENSE_KEYWORD_PATTERN))

    paragraphs_df = files.filter(F.col("text").rlike(_LICENSE_KEYWORD_PATTERN)).select(
        text_digest(F.col("text")).alias("content"),
        filter_by_keyword(F.split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
            "paragraphs"
        ),
    )
    combined_text = F.array_join("paragraphs", "\n")
    lines = filter_by_keyword(F.split(combined_text, "\n"))
    passages = F.array_distinct(F.concat(F.array(combined_text), "paragraphs", lines))
    exploded_df = paragraphs_df.select("content", F.explode(passages).alias("text"))
    return exploded_df.withColumn("passage", text_digest(F.col("text")))


def _term_frequencies(texts: DataFrame) -> DataFrame:
    words = F.col("words")
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return (
        texts.select(
            "id",
            F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .select("id", F.explode(F.concat(words, bigrams)).alias("term"))
        .filter(F.col("term").isNotNull())
        .groupBy("id", "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _resolve_inherited_licenses(declared_df: DataFrame) -> DataFrame:
    """Return, for each `directory`, the match from the nearest license file in it or an ancestor.

    Directories are deduplicated before being expanded into their ancestors, so the fan-out does
    not depend on how many files they contain.
    """
    license_files_by_dir = declared_df.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    directories = (
        declared_df.filter(F.col("file.path").isNotNull())
        .select("directory")
        .distinct()
    )
    depth = F.explode(F.sequence(F.lit(0), F.size("directory.steps")))
    ancestor = F.struct(
        "directory.repo", F.slice("directory.steps", 1, "depth").alias("steps")
    )
    ancestor_licenses = LookupTable(
        license_files_by_dir.agg(F.max("own").alias("inherited"))
    ).join(
        directories.withColumn("depth", depth),
        {"ancestor": ancestor},
        spread_by=["directory"],
    )
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("inherited", "depth").alias("inherited")
    )
