"""Corpus table loaders, and helpers that filter and deduplicate documents with minimal shuffling of text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.operators.joins import split_by_ids
from longstop.sources import storage, tables

# Row limit for broadcasting a narrow table (a few numbers or a digest per row). Larger tables use a shuffle join.
BROADCAST_ROWS = 500_000


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return tables.read_table(spark, tables.table_path(data_dir, "documents"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels for a subset of documents: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    return tables.read_table(spark, tables.table_path(data_dir, "labels"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the local path of a vocabulary in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_key(*extra_columns: str) -> Column:
    """Build a composite key of the id and a hash of the text and ``extra_columns``, as ids may be null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text", *extra_columns).alias("content"),
    )


def nest_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Nest each row as ``(key, row)`` to avoid column name collisions in joins."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is at most ``BROADCAST_ROWS``."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def split_by_membership(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    on: str = "key",
    id_column: str = "key.doc_id",
) -> tuple[DataFrame, DataFrame]:
    """Split wide ``rows`` into those that match ``lookup`` on the join key ``on`` and those that don't.

    ``lookup`` is broadcast if its row count, ``lookup_count``, is small enough. Otherwise an id bitmap first
    separates the rows that cannot match, so only candidate matches are shuffled.
    """
    if lookup_count <= BROADCAST_ROWS:
        return tuple(
            rows.join(F.broadcast(lookup), on, how)
            for how in ("left_semi", "left_anti")
        )
    candidates, unmatched = split_by_ids(rows, lookup, id_column)
    return candidates.join(lookup, on, "left_semi"), candidates.join(
        lookup, on, "left_anti"
    ).unionByName(unmatched)


def deduplicate_by_key(keyed_docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per retained key from the output of ``nest_with_key``, restoring the original columns.

    ``decisions`` has one row per ``key``, with its row count (``found``) and whether to retain it (``kept``). Only
    duplicated or dropped keys are joined, which avoids shuffling the other documents.
    """
    affected_keys, counts = storage.Checkpoints(
        keyed_docs.sparkSession, "changes"
    ).save_and_measure(
        decisions.filter("found > 1 OR NOT kept").select("key", "kept"),
        rows=F.count("*"),
        repeated=F.count_if("kept"),
    )
    _, retained = split_by_membership(keyed_docs, affected_keys, counts["rows"])
    if counts["repeated"]:
        duplicates, _ = split_by_membership(
            keyed_docs, affected_keys.filter("kept"), counts["repeated"]
        )
        retained = retained.union(
            duplicates.groupBy("key").agg(F.min_by("row", F.to_json("row")))
        )
    return retained.select("row.*")
