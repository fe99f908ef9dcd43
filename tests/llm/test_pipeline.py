"""Tests for the corpus pipeline and queries on the sample corpus."""

import hashlib
import re
import zlib
from pathlib import Path
from statistics import mean

import pytest

import corpus_pipeline
from instep.llm import queries
from instep.sources.storage import materialize
from tests.bookkeeping.compare import to_multiset, query_expected_rows
from tests.llm.test_jaccard import shingles

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def samples(sample_root):
    return f"{sample_root}/sf0.001"


def test_empty_corpus_produces_no_sequences(space):
    space.land(folder="documents.parquet", columns=DOCS_SCHEMA)
    assert corpus_pipeline.run(space.spark, space.root).collect() == []


def test_jaccard_components_match_reference_sql(spark, samples):
    actual = queries.jaccard_components(spark, samples).toArrow().to_pylist()
    assert to_multiset(actual) == to_multiset(
        query_expected_rows(samples, queries.jaccard_components)
    )


def test_predicts_language_of_held_out_documents(spark, samples):
    rows = (
        queries.language_predictions(spark, samples)
        .join(queries.documents(spark, samples), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert mean(row.lang_pred == row.lang for row in rows if row.held_out) >= 0.95


def test_readme_examples_run(space, samples):
    for table in ("documents.parquet", "embeddings.parquet"):
        Path(space.root, table).symlink_to(f"{samples}/{table}")
    code_blocks = re.findall(
        r"```python\n(.*?)```",
        Path(queries.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    script = (
        "\n".join(code_blocks)
        .replace("/lake", space.root)
        .replace("/vocabularies/", queries.get_tokenizer_path(""))
    )
    exec(script, namespace := {"spark": space.spark})
    assert space.spark.read.parquet(f"{space.root}/sequences").count() > 20
    assert (
        namespace["nearest"].count()
        == 10 * namespace["vectors"].filter("vec_id % 100 = 0").count()
    )
