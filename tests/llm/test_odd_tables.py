"""Tests for how document operators handle empty tables, nulls, duplicate rows and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from instep.llm.bpe import BytePairCodec, encode_and_decode
from instep.llm.fingerprints import edit_components, fingerprint
from instep.llm.jaccard import JaccardJoin, deduplicate_by_jaccard
from instep.llm.language import identify_languages, train_language_model
from instep.llm.licenses import scan_licenses
from instep.llm.pii import find_personal_data, redact_personal_data
from instep.llm.quality import score_quality, train_quality_model
from instep.llm.queries import packing_manifest, get_tokenizer_path
from instep.llm.token_counts import UnigramCounter, count_tokens

ROWS = [(1, "Some words here.", "en")] * 2 + [
    (None, "Other words there.", None),
    (2, None, "en"),
    (None, None, None),
]

# Intermediate and output column names used by the operators.
INTERNAL_COLUMNS = [
    "id",
    "ID_",
    "fields",
    "learned",
    "digest",
    "node",
    "token",
    "count",
    "key",
    "label",
    "lot",
    "a.b",
]
RESULT_COLUMNS = [
    "ids",
    "decoded",
    "n_tokens",
    "score",
    "lang_pred",
    "keep",
    "quality_score",
    "spans",
    "licenses",
    "length",
]

COLUMN_ADDING_OPERATORS = {
    "bpe": lambda docs: encode_and_decode(
        docs, BytePairCodec({bytes([byte]): byte for byte in range(256)})
    ),
    "counts": lambda docs: count_tokens(
        docs, UnigramCounter.from_file(get_tokenizer_path("piece_bpe_32k.model"))
    ),
    "fingerprint": lambda docs: docs.withColumn(
        "print", fingerprint(docs.sparkSession, "text")
    ),
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
    "licenses": scan_licenses,
    "pii": find_personal_data,
    "quality": lambda docs: score_quality(docs, train_quality_model(docs)),
    "redaction": redact_personal_data,
}
KEYED_OPERATORS = {
    "edits": edit_components,
    "jaccard": lambda docs: JaccardJoin(docs).components(),
    "packing": packing_manifest,
}


@pytest.fixture
def docs(space):
    df = space.frame("doc_id bigint, text string, lang string", *ROWS)
    return df.withColumns(
        {name: F.lit("own") for name in INTERNAL_COLUMNS + RESULT_COLUMNS}
    )


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS | KEYED_OPERATORS)
def test_empty_input_returns_empty_output(docs, name):
    assert (COLUMN_ADDING_OPERATORS | KEYED_OPERATORS)[name](
        docs.filter("doc_id < 0")
    ).collect() == []


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_preserves_rows_and_passthrough_columns(docs, name):
    result = COLUMN_ADDING_OPERATORS[name](docs).toArrow()
    assert result.column_names[: len(docs.columns)] == docs.columns
    assert len(set(result.column_names)) == result.num_columns
    row_counts = Counter(
        tuple(row.values())[: 3 + len(INTERNAL_COLUMNS)] for row in result.to_pylist()
    )
    assert row_counts == Counter(
        (*row, *["own"] * len(INTERNAL_COLUMNS)) for row in ROWS
    )


@pytest.mark.parametrize("name", KEYED_OPERATORS)
def test_every_row_has_a_result(docs, name):
    assert Counter(
        row.doc_id for row in KEYED_OPERATORS[name](docs).collect()
    ) == Counter(row[0] for row in ROWS)


def test_deduplication_preserves_columns(docs):
    deduplicated_df = deduplicate_by_jaccard(docs)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (
        docs.columns,
        len(ROWS) - 1,
    )


def test_jaccard_join_handles_input_without_size_statistics(spark):
    docs = spark.createDataFrame(
        [(1, "the same words"), (2, "The same words")], "doc_id int, text string"
    )
    assert sorted(JaccardJoin(docs.coalesce(1)).components().collect()) == [
        (1, 1, 1),
        (2, 1, 1),
    ]
