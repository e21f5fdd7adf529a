"""Test document filtering with lookup tables below and above the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from longstop.llm import corpus
from longstop.llm.quality_rules import select_trusted_documents
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_document,
    make_documents_df,
    make_invalid_documents,
)


@pytest.fixture(params=[corpus.BROADCAST_ROWS, 0], autouse=True)
def short_and_long_lists(request, monkeypatch, as_if_huge):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", request.param)


def test_dedup_keeps_one_row_per_key_when_dropped_document_shares_id(spark):
    rows = make_invalid_documents()
    docs = make_documents_df(spark, rows, clashing=True)
    excluded_text = rows[2]["text"]
    key = corpus.document_key()
    keep_condition = ~F.col("text").eqNullSafe(excluded_text)
    decisions_df = docs.groupBy(key.alias("key"), keep_condition.alias("kept")).agg(
        F.count("*").alias("found")
    )
    result = corpus.deduplicate_by_key(corpus.nest_with_key(docs, key), decisions_df)
    expected = {
        (row["doc_id"], row["text"]) for row in rows if row["text"] != excluded_text
    }
    assert_same_rows(result.select("doc_id", "text"), list(expected))
    assert_extra_columns_preserved(result)


def test_only_documents_with_positive_label_are_trusted(spark):
    docs = make_documents_df(
        spark,
        [*make_invalid_documents(), make_document(1 + 2**28, "far away")],
        clashing=True,
    )
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (3, 1), (None, 1), (9, 1)], "doc_id long, quality int"
    )
    assert_same_rows(
        select_trusted_documents(docs, labels_df).select("doc_id"), [(1,), (1,), (3,)]
    )
