"""Pipeline that turns raw documents into packed training sequences using the ``instep.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the input data directory. Every result is
checkpointed to Parquet, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.llm.jaccard import deduplicate_by_jaccard
from instep.llm.language import filter_by_language, train_language_model
from instep.llm.pii import redact_personal_data
from instep.llm.quality import filter_by_quality, train_quality_model
from instep.llm.queries import documents, packing_manifest
from instep.sources.storage import IterationCheckpointer


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and zero-word texts, using a classifier trained on heuristic labels for this corpus."""
    return filter_by_quality(docs, train_quality_model(docs))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or for which no corpus language has a probability above 50%."""
    return filter_by_language(docs, train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% Jaccard similarity of five-word shingles and keep the lowest id per cluster."""
    return deduplicate_by_jaccard(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with type placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk."""
    return packing_manifest(docs)


STAGES = [
    ("quality", drop_poor_quality),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.save(stage(spark, docs, sf_dir))
    return docs
