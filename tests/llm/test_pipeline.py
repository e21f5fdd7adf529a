"""Test the corpus pipeline stage by stage and end to end."""

import hashlib
import random
from collections import Counter

import corpus_pipeline
from longstop.llm.corpus import load_documents
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    DOCUMENTS_SCHEMA,
    make_document,
    make_documents_df,
    junk,
    generate_prose,
    make_invalid_documents,
    write_corpus,
)


def run_pipeline_stages(spark, docs, input_dir, staging_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, input_dir).write.parquet(str(staging_dir / name))
        docs = spark.read.parquet(str(staging_dir / name))
        yield docs


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {
        i: generate_prose(rng, 4000 if i < 6 else rng.randrange(100, 300))
        for i in range(120)
    }
    low_quality = {i: junk(rng, rng.randrange(100, 300)) for i in range(200, 260)}
    duplicates = {300: clean[10], 301: clean[10]}
    near_duplicates = {400: clean[0] + " the end", 401: "an " + clean[1]}
    texts = clean | low_quality | duplicates | near_duplicates | {500: None}
    rows = [make_document(i, text, source=f"site {i % 4}") for i, text in texts.items()]
    input_dir = write_corpus(
        tmp_path,
        rows,
        [{"doc_id": i, "quality": int(i in clean)} for i in clean | low_quality],
    )

    *stage_dfs, encoded_df = run_pipeline_stages(
        spark, load_documents(spark, input_dir), input_dir, tmp_path
    )
    assert all(docs.columns == DOCUMENTS_SCHEMA.names for docs in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in docs.collect()) for docs in stage_dfs
    )
    assert filtered == Counter([*clean, *duplicates, *near_duplicates])
    assert filtered - exact_deduped == Counter([10, 300])
    assert exact_deduped - near_deduped == Counter(list(near_duplicates))
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}
    digests = [
        (i, hashlib.sha256(texts[i].encode()).hexdigest()) for i in mixed.elements()
    ]
    assert_same_rows(encoded_df.select("doc_id", "decoded_sha256"), digests)
    assert_same_rows(corpus_pipeline.run(spark, input_dir), encoded_df)


def test_handles_invalid_rows_and_column_name_collisions(spark, empty_corpus, tmp_path):
    docs = make_documents_df(spark, make_invalid_documents(), clashing=True)
    *_, encoded_df = run_pipeline_stages(spark, docs, empty_corpus, tmp_path)
    assert set(COLLIDING_COLUMNS) < set(encoded_df.columns)
    assert {row.doc_id for row in encoded_df.collect()} == {1, 2, None}


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
