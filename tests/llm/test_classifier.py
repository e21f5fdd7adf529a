"""Test the quality classifier's components against reference results and its accuracy on held-out labels."""

import numpy as np
import pytest

from longstop.llm import classifier, queries
from longstop.llm.corpus import load_documents, load_labels
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    is_held_out,
    read_rows,
    read_texts,
    make_invalid_documents,
    split_words,
    write_corpus,
)


def test_every_document_gets_a_score(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.7,
        )
        assert 0 <= row.score <= bool(split_words(texts[row.doc_id]))


def test_predicts_held_out_labels_accurately_without_leakage(spark, data_dir, tmp_path):
    labels = read_rows(data_dir, "labels")
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    held_out = [
        (row, labels[row.doc_id]["quality"])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == quality for row, quality in held_out]) >= 0.97
    assert np.mean([(row.score - quality) ** 2 for row, quality in held_out]) <= 0.03

    flipped_labels = [
        {"doc_id": i, "quality": row["quality"] ^ is_held_out(i)}
        for i, row in labels.items()
    ]
    masked_rows = [
        {**row, "lang": None, "source": None} for row in read_rows(data_dir).values()
    ]
    assert_same_rows(
        queries.quality_scores(
            spark, write_corpus(tmp_path, masked_rows, flipped_labels)
        ).collect(),
        scored_rows,
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = classifier.FourierFeatureMap(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 20_000))
    )(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.allclose(
        features @ features.T, np.exp(-squared_distances / (2 * 2**2)), atol=0.03
    )


def test_distributed_fit_matches_closed_form_ridge_solution(
    spark, small_dir, monkeypatch, as_if_huge
):
    monkeypatch.setattr(classifier, "_ROWS_PER_TASK", 10)
    stats_df = classifier.compute_document_statistics(load_documents(spark, small_dir))
    model = classifier.fit_quality_model(
        stats_df, load_labels(spark, small_dir), features=16, penalty=0.5
    )
    texts = read_texts(small_dir)
    labels = read_rows(small_dir, "labels")
    features = model.features(
        np.array(
            [classifier.compute_text_statistics(texts[i].encode()) for i in labels]
        )
    )
    quality = np.array([row["quality"] for row in labels.values()])
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(16),
        features.T @ (quality - quality.mean()),
    )
    assert model.weights == pytest.approx(expected, abs=1e-5)
    assert (np.diff(model.margins) > 0).all() and (np.diff(model.chances) >= 0).all()


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    fitted = classifier.isotonic_fit(
        np.array([0, 1, 3, 0, 2]), np.array([1, 2, 3, 5, 2])
    )
    assert fitted.tolist() == [0, 0.4, 0.4, 0.4, 1]


@pytest.mark.parametrize(
    "labels, kept",
    [([], 7), ([(1, 1), (1, 1), (None, 0), (2, None)], 7), ([(2, 0)], 0)],
)
def test_single_class_labels_keep_or_drop_all_nonempty_documents(spark, labels, kept):
    docs = make_documents_df(spark, make_invalid_documents(), clashing=True)
    result = classifier.drop_low_quality(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert result.count() == kept
    if kept:
        assert_extra_columns_preserved(result)


def test_filter_matches_predictions_without_shuffle(spark, corpus_dir, as_if_huge):
    docs = load_documents(spark, corpus_dir)
    labels_df = queries.load_training_labels(spark, corpus_dir)
    filtered_df = classifier.drop_low_quality(docs, labels_df)
    assert "Exchange" not in filtered_df._jdf.queryExecution().toString()
    expected_df = queries.quality_scores(spark, corpus_dir).filter("predicted = 1")
    assert_same_rows(filtered_df.select("doc_id"), expected_df.select("doc_id"))
