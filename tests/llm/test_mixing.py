"""Test source mixing: target allocation, block scheduling and block packing."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from longstop.llm import corpus, mixing, queries
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_document,
    make_documents_df,
    make_edge_case_documents,
    read_rows,
    make_invalid_documents,
    split_words,
)


def reference_targets(sizes):
    """Allocate word targets by weight, capping each at twice its source's size and redistributing the excess."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_meets_target_within_one_word(spark, corpus_dir):
    documents = read_rows(corpus_dir)
    sizes = Counter()
    sampled_words = Counter()
    for row in documents.values():
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = reference_targets(sizes)
    result = queries.source_mix(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(documents)
    for row in result:
        source, size = documents[row.doc_id]["source"], len(
            split_words(documents[row.doc_id]["text"])
        )
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * size
        sampled_words[source] += row.taken
    assert all(-1e-6 < targets[source] - sampled_words[source] < 1 for source in sizes)


def test_allocation_redistributes_excess_over_cap():
    assert mixing.allocate_by_weight(
        Fraction(100), [5, 2, 1, 1, 0], [10, 40, 100, 100, 100]
    ) == [10, 40, 25, 25, 0]
    assert mixing.allocate_by_weight(Fraction(100), [1, 1], [10, 0]) == [10, 0]


def test_schedule_follows_van_der_corput_sequence_with_low_discrepancy(spark):
    block_counts = [700, 0, 1, 333, 90]
    sources = [
        source for source, count in enumerate(block_counts) for _ in range(count)
    ]
    points = (int(format(step, "011b")[::-1], 2) for step in range(2048))
    expected, scheduled = [], Counter()
    for slot, source in enumerate(
        sources[point] for point in points if point < len(sources)
    ):
        expected.append((slot, source, scheduled[source]))
        scheduled[source] += 1
        assert all(
            abs(scheduled[i] - (slot + 1) * count / len(sources)) < 4
            for i, count in enumerate(block_counts)
        )
    assert_same_rows(mixing.schedule_blocks(spark, block_counts), expected)


def test_blocks_are_full_and_independent_of_row_order_and_partitioning(
    spark, as_if_huge
):
    rows = [row for row in make_edge_case_documents() if (row["n_chars"] or 0) < 10_000]
    spans, repartitioned_spans = (
        collect_sorted_rows(
            mixing.plan_mix(
                docs, {"web": 1, None: 1}, 0.8, 2.5, block_words=64
            ).spans.drop("key")
        )
        for docs in (
            make_documents_df(spark, rows),
            make_documents_df(spark, rows[::-1]).repartition(5),
        )
    )
    assert spans == repartitioned_spans
    blocks, word_counts = defaultdict(list), Counter()
    for slot, block_offset, source, doc_id, epoch, first_word, n_words in sorted(spans):
        blocks[slot, source].append((block_offset, n_words))
        word_counts.update(
            (doc_id, epoch, word_index)
            for word_index in range(first_word, first_word + n_words)
        )
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    assert {source for _, source in blocks} == {"web", None}
    assert set(word_counts.values()) == {1}
    span_bounds = [
        list(accumulate((size for _, size in block), initial=0))
        for block in blocks.values()
    ]
    assert [bounds[:-1] for bounds in span_bounds] == [
        [offset for offset, _ in block] for block in blocks.values()
    ]
    assert sum(bounds[-1] != 64 for bounds in span_bounds) <= 2


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_each_distinct_document_appears_once_per_epoch(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    docs = make_documents_df(spark, make_invalid_documents(), clashing=True)
    mixed_df = mixing.plan_mix(docs, {"web": 1}, budget=5, max_passes=3).documents(docs)
    assert_extra_columns_preserved(mixed_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 3, 2: 6, None: 6}


def test_source_proportions_hold_in_every_sliding_window(spark):
    docs = make_documents_df(
        spark,
        [
            make_document(doc_id, "four words in all", "ab"[doc_id // 100])
            for doc_id in range(200)
        ],
    )
    mixed_df = mixing.plan_mix(
        docs, {"a": 3, "b": 1}, budget=0.64, block_words=4
    ).documents(docs)
    sources = "".join(row.source for row in mixed_df.collect())
    assert len(sources) == 128 and {
        sources[start : start + 8].count("b") for start in range(120)
    } == {2}
