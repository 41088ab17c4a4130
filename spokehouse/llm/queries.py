"""Queries that run the text operators with production settings, given `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import tables
from spokehouse.llm.chat import render_perspectives
from spokehouse.llm.columns import is_in_fold
from spokehouse.llm.decontamination import with_contamination
from spokehouse.llm.language_model import score_corpus
from spokehouse.llm.mixing import plan_mix
from spokehouse.llm.near_duplicates import with_duplicate_clusters
from spokehouse.llm.quality import evaluate_quality
from spokehouse.llm.token_counts import count_tokens
from spokehouse.llm.toxicity import ToxicityModel
from spokehouse.llm.vocabularies import MULTILINGUAL_50K, SENTENCEPIECE_32K, Vocabulary

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
# Each model's held-out test fold, as (fold index, number of folds).
LANGUAGE_MODEL_TEST_FOLD = (2, 7)
TOXICITY_TEST_FOLD = (1, 3)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy subword tokens and out-of-vocabulary words in each document."""
    pieces = Vocabulary.load(SENTENCEPIECE_32K).pieces
    counts_df = count_tokens(tables.read_documents(spark, data_dir), pieces)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under self-attention and word-count models."""
    docs = tables.read_documents(spark, data_dir)
    held_out = is_in_fold(*LANGUAGE_MODEL_TEST_FOLD)
    return score_corpus(docs, held_out, Vocabulary.load(MULTILINGUAL_50K))


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    clustered = with_duplicate_clusters(tables.read_documents(spark, data_dir))
    return clustered.select("doc_id", "class_id", "n_links")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and mask each conversation once per speaker."""
    return render_perspectives(tables.read_conversations(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = tables.read_documents(spark, data_dir)
    held_out = is_in_fold(*TOXICITY_TEST_FOLD).alias("held_out")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select("doc_id", held_out, "score", "predicted")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` using the dataset's labels, excluding the test fold."""
    labels = tables.read_labels(docs.sparkSession, data_dir)
    return ToxicityModel.fit(docs, labels.filter(~is_in_fold(*TOXICITY_TEST_FOLD)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, tokenizer fertility and quality filter result."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "lang", "text")
    return evaluate_quality(docs, load_fertility_vocabularies()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "script",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    )


def load_fertility_vocabularies() -> list[Vocabulary]:
    return [Vocabulary.load(SENTENCEPIECE_32K), Vocabulary.load(MULTILINGUAL_50K)]


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a checksum of the matched items."""
    docs = tables.read_documents(spark, data_dir)
    benchmark = tables.read_benchmark(spark, data_dir)
    return with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, including repeats."""
    mix_plan = plan_mix(tables.read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )
