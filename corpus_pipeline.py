"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory. All
but the last only filter rows, without modifying them. The last adds `copy`, which indexes the
copies of a document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import queries, tables
from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.mixing import explode_copies, plan_mix
from spokehouse.llm.near_duplicates import drop_near_duplicates
from spokehouse.llm.quality import drop_low_quality
from spokehouse.runtime import materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.7. Keeps null or empty texts and duplicates."""
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and poorly tokenized documents, including null and empty texts."""
    return drop_low_quality(docs, queries.load_fertility_vocabularies())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Keeps all blank texts."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Keeps blank texts."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight. Overwrites `copy`."""
    packed = docs.select(
        F.struct("*").dropFields("copy").alias("row"), "doc_id", "text", "source"
    )
    return explode_copies(plan_mix(packed, queries.SOURCE_WEIGHTS)).select(
        "row.*", "copy"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor recomputes at most part of one stage.
    """
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
