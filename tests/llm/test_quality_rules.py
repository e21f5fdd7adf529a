"""Test the quality rules against reference SQL, a Python log-ratio implementation and held-out labels."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from longstop.llm import quality_rules, queries, sql
from longstop.llm.corpus import load_documents, load_labels
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    read_rows,
    run_sql,
    make_invalid_documents,
    split_words,
)


def test_text_statistics_match_sql(spark, corpus_dir):
    result = queries.quality_verdicts(spark, corpus_dir).toArrow()
    expected = run_sql(sql.TEXT_STATISTICS, corpus_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    for row in result.to_pylist():
        assert row["kept"] == (
            not row["base_failed"] and row["log_ratio"] >= quality_rules.MIN_LOG_RATIO
        )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    word = F.col("id").cast("string")
    by_hash = spark.range(300_000).groupBy(F.hash(word, F.lit("b"), F.lit("c")))
    first, second = (
        by_hash.agg(F.collect_list(word).alias("words"))
        .filter("size(words) = 2")
        .first()
        .words
    )
    counts = quality_rules.text_statistics(F.lit(f"{first} b c {second} b c"))
    assert spark.range(1).select(counts["n_repeat_words"]).first()[0] == 0


def test_log_ratio_matches_multinomial_reference_on_invalid_rows(spark):
    def hash_ngrams(text):
        words = [word.encode() for word in split_words(text)]
        unigram_hashes = [xxh64_intdigest(word, 42) for word in words]
        return [
            value % 64
            for value in (
                *unigram_hashes,
                *map(xxh64_intdigest, words[1:], unigram_hashes),
            )
        ]

    rows = make_invalid_documents()
    trusted, raw = (
        Counter(b for row in subset for b in hash_ngrams(row["text"]))
        for subset in (rows[:3], rows)
    )
    scale = trusted.total() / raw.total()

    def mean_log_ratio(text):
        ratios = [
            math.log((trusted[b] + 1) / (scale * raw[b] + 1)) for b in hash_ngrams(text)
        ]
        return sum(ratios) / max(len(ratios), 1)

    docs = make_documents_df(spark, rows, clashing=True)
    model = quality_rules.fit_ratio_model(
        make_documents_df(spark, rows[:3]), docs, buckets=64, pseudo_count=1
    )
    actual = [
        row.log_ratio
        for row in quality_rules.apply_quality_rules(docs, model).collect()
    ]
    assert sorted(actual) == pytest.approx(
        sorted(mean_log_ratio(row["text"]) for row in rows), abs=1e-6
    )
    assert [
        ratio
        for (ratio,) in docs.select(
            model.log_ratio(F.col("text")).alias("ratio")
        ).collect()
    ] == actual


def test_quality_rules_split_text_once_without_shuffle(spark, small_dir):
    scored_df = quality_rules.apply_quality_rules(
        load_documents(spark, small_dir), quality_rules.RatioModel((71, -72))
    )
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count(r"\s+") == 1 and "[71,-72]" in plan


def test_classifies_held_out_documents_by_quality(spark, data_dir):
    docs = load_documents(spark, data_dir)
    trusted_df = quality_rules.select_trusted_documents(
        docs, load_labels(spark, data_dir).filter("doc_id % 3 > 0")
    )
    scored_df = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_ratio_model(trusted_df, docs)
    )
    assert "Python" not in scored_df._jdf.queryExecution().toString()
    predictions = dict(
        scored_df.filter("NOT base_failed AND doc_id % 3 = 0")
        .select("doc_id", "kept")
        .collect()
    )
    confusion = Counter(
        (row["quality"], predictions[i])
        for i, row in read_rows(data_dir, "labels").items()
        if i in predictions
    )
    assert (
        confusion[1, True] > 30 * confusion[1, False]
        and confusion[0, False] > 3 * confusion[0, True]
    )
