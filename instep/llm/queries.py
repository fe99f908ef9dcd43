"""Queries that run each operator with its production settings on a full table from a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.errors import ConfigurationError
from instep.llm.bpe import ID_BYTES, BytePairCodec, encode_and_decode
from instep.llm.fingerprints import edit_components
from instep.llm.jaccard import JaccardJoin, SimilarityConfig
from instep.llm.language import identify_languages, train_language_model
from instep.llm.licenses import scan_licenses
from instep.llm.neighbours import PermutationIndex
from instep.llm.packing import DocumentCutter, split_documents, pack_pieces
from instep.llm.pii import find_personal_data
from instep.llm.quality import score_quality, train_quality_model
from instep.llm.token_counts import UnigramCounter, count_tokens


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, which has at least the columns ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file, by default under ``TOKENIZER_DIR``. Executors do not need the file."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a weakly supervised classifier trained on the same corpus."""
    docs = documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for verifying the token ids and the decoded text."""
    codec = BytePairCodec.from_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers)
    )
    return encode_and_decode(documents(spark, data_dir), codec).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences, with a checksum of its token ids."""
    return packing_manifest(documents(spark, data_dir), tokenizers)


def packing_manifest(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Compute ``packed_pieces`` for the given documents. Checksums replace the token ids to avoid shuffling them."""
    chunks = split_documents(
        docs,
        DocumentCutter.from_file(get_tokenizer_path("byte_bpe_50k.json", tokenizers)),
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count every document's tokens using unigram segmentation with a vocabulary of 32,000 scored pieces."""
    counter = UnigramCounter.from_file(
        get_tokenizer_path("piece_bpe_32k.model", tokenizers)
    )
    return count_tokens(documents(spark, data_dir), counter).select(
        "doc_id", "n_tokens"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of the corpus and holding out the rest."""
    docs = documents(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product, using every twentieth one as a query."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 85% on four-word shingles."""
    return JaccardJoin(
        documents(spark, data_dir), SimilarityConfig(width=4, percent=85)
    ).components()


def edit_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates that share a band of fingerprints or chunks and have an edit distance of at most 5%."""
    return edit_components(documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's licence notices, and flag documents with a restrictive licence."""
    return scan_licenses(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size(licenses) AS n_notices",
        "array_join(array_sort(array_distinct(licenses.license)), ',') AS license_ids",
        "array_max(licenses.coverage) AS best_coverage",
        "array_contains(licenses.terms, 'restricted') AS is_restricted",
        "array_join(transform(licenses, one -> concat_ws(':', one.license, one.start, one.end)), ',') AS spans",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's PII spans, with counts and a digest for the four fixed-format kinds."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    fixed_format_kinds = ("email", "ip", "card", "phone")
    return find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_format_kinds
        ],
        F.sha2(format_spans(filter_spans(*fixed_format_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )
