"""Test exact deduplication against reference SQL and check the error bound of heavy-hitter detection."""

import random
from collections import Counter

import pytest

from longstop.llm import corpus, exact_dedup, queries, sql
from longstop.llm.corpus import load_documents
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    run_sql,
    make_invalid_documents,
)


def test_duplicate_groups_match_sql(spark, corpus_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, corpus_dir),
        run_sql(sql.EXACT_DUPLICATES, corpus_dir),
    )


def test_skew_handling_isolates_only_heavy_hitter_and_preserves_results(
    spark, odd_corpus, as_if_huge
):
    marked_df = exact_dedup.mark_exact_duplicates(
        load_documents(spark, odd_corpus).repartition(4), counters=5
    )
    expected = run_sql(sql.EXACT_DUPLICATES, odd_corpus)
    assert_same_rows(marked_df, expected)
    digests_df = spark.createDataFrame(expected.select(["doc_id", "text_sha256"]))
    assert [
        row.group_size for row in exact_dedup.heavy_hitters(digests_df, 5).collect()
    ] == [31]


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(0)
    items = [int(rng.paretovariate(0.4)) for _ in range(5000)]
    summary = exact_dedup.misra_gries(
        (items[start : start + 70] for start in range(0, 5000, 70)), 19
    )
    assert len(summary) <= 19
    assert all(
        count - 5000 / 20 <= summary[item] <= count
        for item, count in Counter(items).items()
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplicated_rows_match_sql(
    spark, odd_corpus, as_if_huge, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    deduped_df = exact_dedup.drop_exact_duplicates(
        load_documents(spark, odd_corpus), counters=5
    )
    expected = run_sql(
        f"SELECT doc_id FROM ({sql.EXACT_DUPLICATES}) WHERE kept", odd_corpus
    )
    assert_same_rows(deduped_df.select("doc_id"), expected)


@pytest.mark.parametrize("counters, broadcast_rows", [(1, 0), (1, 1000), (100, 1000)])
def test_keeps_one_row_per_text_with_null_and_duplicate_ids(
    spark, monkeypatch, counters, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    docs = make_documents_df(spark, make_invalid_documents(), clashing=True)
    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert_extra_columns_preserved(deduped_df)
    assert_same_rows(deduped_df.select("doc_id"), [(1,), (2,), (2,), (None,), (3,)])
    duplicates_df = (
        exact_dedup.mark_exact_duplicates(docs, counters)
        .filter("group_size > 1")
        .drop("text_sha256")
    )
    assert_same_rows(
        duplicates_df,
        [(1, 1, 3, True), (None, None, 2, True)] * 2 + [(None, 1, 3, False)],
    )
