"""Exact deduplication that avoids skew by keeping large duplicate groups out of the shuffle.

A Misra-Gries summary of the digests finds every text that may account for more than ``1 / (counters + 1)`` of all
rows. These heavy hitters are counted exactly and their ids to keep are broadcast, so their rows are resolved
map-side. All other groups are below that threshold and are shuffled by digest.

Texts are compared after ASCII lowercasing, with null treated as empty. Each group keeps its highest ``doc_id``, and
any non-null id takes precedence over null.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longstop.llm.corpus import nest_with_key, deduplicate_by_key
from longstop.llm.expressions import ascii_lower, text_or_empty
from longstop.sources.storage import materialize

MAX_COUNTERS = 10_000
DIGEST_COLUMN = "text_sha256"


def mark_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Duplicate rows each count toward the group size, and all rows whose id equals ``keep_id`` are marked as kept.
    """
    digests = _materialize_digests(docs)
    hot_keys = F.broadcast(heavy_hitters(digests, counters))
    digest_window = Window.partitionBy(DIGEST_COLUMN)
    hot_rows = digests.join(hot_keys, DIGEST_COLUMN)
    other_rows = digests.join(hot_keys, DIGEST_COLUMN, "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return hot_rows.unionByName(other_rows).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), DIGEST_COLUMN
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Keep exactly one row per distinct text, with all its columns, even if the retained row is itself duplicated.

    Duplicates in heavy-hitter groups are dropped map-side. The other groups are resolved using only ids and digests,
    which avoids shuffling unique texts.
    """
    digests = _materialize_digests(docs)
    hot_keys = F.broadcast(heavy_hitters(digests, counters))
    doc_id = F.col("key.doc_id")
    digest = F.col("key.digest")
    is_hot_duplicate = (digest == F.unhex(DIGEST_COLUMN)) & ~doc_id.eqNullSafe(
        F.col("keep_id")
    )
    keys = digests.select(_dedup_key(F.col(DIGEST_COLUMN))).join(
        hot_keys, is_hot_duplicate, "left_anti"
    )
    is_kept = doc_id.eqNullSafe(F.max(doc_id).over(Window.partitionBy(digest)))
    decisions = (
        keys.groupBy("key").agg(F.count("*").alias("found")).withColumn("kept", is_kept)
    )
    return deduplicate_by_key(
        nest_with_key(docs, _dedup_key(_text_digest())).join(
            hot_keys, is_hot_duplicate, "left_anti"
        ),
        decisions,
    )


def heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``keep_id`` and exact size for groups above ``1 / (counters + 1)`` of all rows (at most ``counters``)."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = misra_gries(
            (batch.column(0).to_pylist() for batch in batches), counters
        )
        columns = [
            pa.array(summary.keys(), pa.string()),
            pa.array(summary.values(), pa.int64()),
        ]
        yield pa.record_batch(columns, [DIGEST_COLUMN, "estimate"])

    summaries = digests.select(DIGEST_COLUMN).mapInArrow(
        summarise_partition, f"{DIGEST_COLUMN} string, estimate long"
    )
    # Summing the summaries and keeping the largest counters preserves the error bound (Agarwal et al., 2012).
    merged = summaries.groupBy(DIGEST_COLUMN).agg(F.sum("estimate").alias("estimate"))
    candidates = merged.orderBy(F.desc("estimate"), DIGEST_COLUMN).limit(counters)
    exact_counts = (
        digests.join(F.broadcast(candidates), DIGEST_COLUMN, "left_semi")
        .groupBy(DIGEST_COLUMN)
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.filter(
            F.col("group_size") > max(1, digests.count() // (counters + 1))
        ),
        "heavy-hitters",
    )


def misra_gries(batches: Iterable[list], counters: int) -> Counter:
    """Estimate counts for up to ``counters`` items, undercounting by at most ``1 / (counters + 1)`` of the total."""
    summary: Counter = Counter()
    for items in batches:
        summary.update(items)
        if len(summary) > counters:
            cutoff = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    item: count - cutoff
                    for item, count in summary.items()
                    if count > cutoff
                }
            )
    return summary


def _text_digest() -> Column:
    return F.sha2(ascii_lower(text_or_empty()), 256).alias(DIGEST_COLUMN)


def _dedup_key(digest: Column) -> Column:
    return F.struct("doc_id", F.unhex(digest).alias("digest")).alias("key")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", _text_digest()), "digests")
