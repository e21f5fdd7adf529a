"""Test the secret scanner. All credentials in this module are synthetic."""

import random
import re
import string

import pytest
import regex
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from longstop.llm import secrets
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
)


def make_labeled_documents(seed, count):
    """Return documents with one candidate each, and their labels. Candidates in test fixtures are never secrets."""
    rng = random.Random(seed)
    rows, labels = [], {}
    for doc_id in range(count):
        hex_token = rng.randbytes(rng.randrange(8, 30)).hex()
        alpha_token = "".join(rng.choices(string.ascii_letters, k=30))
        line, is_secret = rng.choice(
            [
                (f'token = "{hex_token}"', True),
                (f"password={alpha_token}", True),
                (f"ghp_{alpha_token}", True),
                (f"commit {hex_token}", False),
                (f'checksum = "{hex_token}"', False),
                ("password=your_password_here", False),
                (
                    "password=" + re.sub(r"\W", "", generate_prose(rng, 8).title()),
                    False,
                ),
            ]
        )
        path = rng.choice(["app/main.py", "app/main.py", None, "tests/fixtures.py"])
        rows.append(
            make_document(
                doc_id,
                f"{generate_prose(rng, 30)} {line} {generate_prose(rng, 5)}",
                path,
            )
        )
        labels[doc_id] = is_secret and path != "tests/fixtures.py"
    return rows, labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labeled_documents(seed=0, count=600)
    docs = make_documents_df(spark, rows)
    labels_df = spark.createDataFrame(
        list(labels.items()), "doc_id long, is_secret boolean"
    )
    return secrets.fit_secret_filter(
        secrets.find_candidates(docs).join(labels_df, "doc_id"),
        secrets.build_dictionary(docs),
    )


def test_random_forest_filters_false_positives_on_held_out_data(spark, model):
    rows, labels = make_labeled_documents(seed=1, count=400)
    findings_df = secrets.scan_secrets(
        make_documents_df(spark, rows, clashing=True), model
    )
    assert not re.search(
        "Python|UDF|MapIn", findings_df._jdf.queryExecution().executedPlan().toString()
    )
    findings = findings_df.collect()
    assert sorted(row.doc_id for row in findings) == sorted(labels)
    assert sum(row.is_secret == labels[row.doc_id] for row in findings) >= 0.98 * len(
        labels
    )
    assert all(0 <= row.score <= 1 and len(row.hint) <= 4 for row in findings)


def test_candidates_include_offset_and_context(spark):
    text = "😀 pwd: 'p@ss.word!', see https://example.org, Incomprehensibilities\nAAAAbbbbCCCC1234== x=short"
    rows = [make_document(None, text, None)] * 2 + [
        make_document(2, None),
        make_document(3, ""),
    ]
    candidates = (
        secrets.find_candidates(make_documents_df(spark, rows))
        .orderBy("start")
        .collect()
    )
    assert [(row.doc_id, row.start, row.candidate) for row in candidates] == [
        (None, 8, "p@ss.word!"),
        (None, text.index("AAAA"), "AAAAbbbbCCCC1234=="),
    ]
    assert (candidates[0].before, candidates[1].after) == ("😀 pwd: '", " x=short")


def test_scans_edge_case_and_long_texts_without_truncation(spark, model):
    blob = random.Random(0).randbytes(100_000).hex()
    rows = [
        *make_edge_case_documents(),
        make_document(10**6, f"{blob} {'id=12345678 ' * 3000} token = {blob[:40]}"),
    ]
    expected = [
        (row["doc_id"], match.start(), len(match[0]))
        for row in rows
        for match in regex.finditer(
            secrets.CANDIDATE_PATTERN, row["text"] or "", regex.ASCII
        )
    ]
    findings = secrets.scan_secrets(make_documents_df(spark, rows), model).collect()
    assert_same_rows(
        [(row.doc_id, row.start, row.length) for row in findings], expected
    )
    assert max(findings, key=lambda row: row.start).is_secret


def test_forest_sql_matches_model_probabilities(spark):
    label_expr = "double(sin(id) + cos(id * 3) > id % 7 / 9) AS label"
    train_df = spark.range(300).selectExpr("sin(id) AS x", "id % 7 AS y", label_expr)
    train_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        train_df
    )
    forest = RandomForestClassifier(numTrees=5, maxDepth=3, seed=0).fit(train_df)
    votes_expr = F.expr(" + ".join(secrets.forest_as_sql(spark, forest, ["x", "y"])))
    for features, votes in train_df.select("features", votes_expr).collect():
        assert votes / 5 == pytest.approx(forest.predictProbability(features)[1])


def test_flags_all_candidates_when_training_set_is_empty(spark):
    empty_df = make_documents_df(spark, [])
    labeled_df = secrets.find_candidates(empty_df).withColumn("is_secret", F.lit(True))
    untrained_model = secrets.fit_secret_filter(
        labeled_df, secrets.build_dictionary(empty_df)
    )
    assert secrets.scan_secrets(empty_df, untrained_model).collect() == []
    assert (
        secrets.scan_secrets(
            make_documents_df(spark, [make_document(1, "id=12345678")]), untrained_model
        )
        .first()
        .is_secret
    )
