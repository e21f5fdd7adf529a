"""Mix sources by target weight so that any contiguous range of the mix approximates the overall proportions.

Each source's documents are reshuffled every epoch and split into fixed-size blocks. A van der Corput sequence,
mapped through the sources' cumulative proportions, assigns a source to each slot of the schedule. Slots are then
ranked within each source, and the n-th slot is joined to the n-th block.

Sizes are measured in words. Null sources and null ids are treated as regular values. Rows are deduplicated on id,
text and source. Documents with no words are never sampled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.llm.corpus import nest_with_key, document_key, deduplicate_by_key
from longstop.llm.expressions import count_at_most, text_or_empty, split_on_whitespace
from longstop.llm.offsets import with_offsets
from longstop.sources.storage import materialize

Weights = Mapping[str | None, float]

BLOCK_WORDS = 2048
# Weights are configuration, with one entry per source. Exceeding this limit raises an error rather than truncating.
MAX_SOURCES = 100_000

_SOURCES_SCHEMA = pa.schema(
    {
        "source_no": pa.int32(),
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "quota": pa.int64(),
        "epochs": pa.int32(),
        "stream_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Contains metadata only, no document text.

    ``sizes`` has one row per document and ``sources`` one row per source. ``spans`` defines the mix: each row maps
    ``n_words`` words of a document, starting at ``first_word``, to position ``block_offset`` of the block in ``slot``.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target``, words ``taken`` and number of ``passes``."""
        usage_df = self.spans.groupBy("key").agg(
            F.sum("n_words").alias("taken"), (F.max("epoch") + 1).alias("passes")
        )
        return (
            _join_sources(
                self.sizes, self.sources.select("source", "source_size", "target")
            )
            .join(usage_df, "key", "left")
            .fillna(0, ["taken", "passes"])
            .withColumn("doc_id", F.col("key.doc_id"))
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in schedule order, once per epoch in which they are sampled.

        Documents are ordered by the position of their first word and are never truncated, even when a source
        reaches its target mid-document.
        """
        return self._placed(docs).orderBy("slot", "block_offset").select("row.*")

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``text`` of the sampled rows, unordered, with a ``place`` sort key for the writer."""
        return self._placed(docs).select(
            "row.doc_id", "row.text", F.struct("slot", "block_offset").alias("place")
        )

    def _placed(self, docs: DataFrame) -> DataFrame:
        key = document_key("source")
        deduplicated_df = deduplicate_by_key(
            nest_with_key(docs, key), self.sizes.withColumn("kept", F.lit(True))
        )
        first_spans_df = self.spans.filter("first_word = 0").select(
            "key", "slot", "block_offset"
        )
        return nest_with_key(deduplicated_df, key).join(first_spans_df, "key")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    budget: float = 1.0,
    max_passes: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, using each source at most ``max_passes`` times.

    ``weights`` maps sources to weights; missing sources default to 0. It can also be a callable that receives the
    sources sorted by code point, nulls last. Each source contributes its target rounded down to a whole word, so
    only its last block can be partial. The plan is deterministic for the same rows and seed.
    """
    spark = docs.sparkSession
    size = F.size(split_on_whitespace(text_or_empty())).cast("long").alias("size")
    word_counts_df = docs.select(document_key("source").alias("key"), "source", size)
    sizes_df = materialize(
        word_counts_df.groupBy("key", "source", "size").agg(
            F.count("*").alias("found")
        ),
        "sizes",
    )

    source_sizes = _collect_source_sizes(sizes_df)
    names = list(source_sizes)
    totals = list(source_sizes.values())
    weight_map = weights(names) if callable(weights) else weights
    limits = [Fraction(max_passes) * total for total in totals]
    targets = allocate_by_weight(
        Fraction(budget) * sum(totals),
        [weight_map.get(name, 0) for name in names],
        limits,
    )
    quotas = [int(target) for target in targets]
    epochs = [
        -(-quota // total) if quota else 0 for quota, total in zip(quotas, totals)
    ]
    *stream_starts, _ = accumulate(
        (count * total for count, total in zip(epochs, totals)), initial=0
    )
    columns = (
        list(range(len(names))),
        names,
        totals,
        list(map(float, targets)),
        quotas,
        epochs,
        stream_starts,
    )
    sources_df = spark.createDataFrame(pa.table(list(columns), schema=_SOURCES_SCHEMA))

    slots_df = schedule_blocks(spark, [-(-quota // block_words) for quota in quotas])
    spans_df = _build_block_spans(
        _join_sources(sizes_df, sources_df), block_words, seed
    ).join(slots_df, ["source_no", "block"])
    output_columns = (
        "slot",
        "block_offset",
        "source",
        "key.doc_id",
        "key",
        "epoch",
        "first_word",
        "n_words",
    )
    return MixPlan(sizes_df, sources_df, spans_df.select(*output_columns))


def make_cyclic_weights(*pattern: float) -> Callable[[list[str | None]], Weights]:
    """Return a function that assigns weights to sources in order by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_by_weight(
    amount: Fraction, weights: Sequence[float], limits: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``amount`` by weight, capping each allocation at its limit and redistributing the excess by weight."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    allocations = [Fraction(0)] * len(weights)
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: limits[i] / nonzero_weights[i]):
        allocations[i] = min(limits[i], amount * nonzero_weights[i] / remaining_weight)
        amount -= allocations[i]
        remaining_weight -= nonzero_weights[i]
    return allocations


def schedule_blocks(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign a source and one of its blocks to each slot, returning ``(slot, source_no, block)`` rows.

    The first ``2 ** bits`` points of the van der Corput sequence are the bit-reversal permutation of the integers
    below that bound, so each source gets exactly as many slots as ``block_counts`` specifies. Points beyond the last
    source are skipped. Preceding points in an interval can be counted from the bits alone, so ranking needs no shuffle.
    """
    edges = list(accumulate(block_counts, initial=0))
    bits = max(edges[-1] - 1, 1).bit_length()
    step, point = F.col("id"), F.col("point")

    def count_preceding_below(edge: Column) -> Column:
        # Each set bit of the step represents an aligned range of preceding steps whose points are evenly spaced.
        counts = []
        for bit in range(bits):
            spacing = 1 << (bits - bit)
            min_point = point % (spacing // 2)
            counts.append(
                F.getbit(step, F.lit(bit))
                * F.shiftright(edge - min_point + (spacing - 1), bits - bit)
            )
        return sum(counts)

    reversed_bits = sum(
        F.shiftleft(F.getbit(step, F.lit(bit)).cast("long"), bits - 1 - bit)
        for bit in range(bits)
    )
    points_df = (
        spark.range(1 << bits)
        .withColumn("point", reversed_bits)
        .filter(point < edges[-1])
    )
    bounds = F.lit(edges).cast("array<long>")
    assigned_df = points_df.withColumn(
        "source_no", count_at_most(edges, point) - 1
    ).withColumns(
        {
            "low": F.get(bounds, "source_no"),
            "high": F.get(bounds, F.col("source_no") + 1),
        }
    )
    rank = count_preceding_below(F.col("high")) - count_preceding_below(F.col("low"))
    return assigned_df.select(
        count_preceding_below(F.lit(edges[-1])).alias("slot"),
        "source_no",
        rank.alias("block"),
    )


def _build_block_spans(sizes_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs and split them into blocks, up to the source's quota."""
    doc_epochs_df = (
        sizes_df.filter("size > 0 AND epochs > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
        .select(
            "source_no",
            "epoch",
            "draw",
            "key",
            "source",
            "size",
            "quota",
            "stream_start",
        )
    )
    spans_df = (
        with_offsets(
            doc_epochs_df, ["source_no", "epoch", "draw", "key"], F.col("size")
        )
        .withColumn("begin", F.col("offset") - F.col("stream_start"))
        .withColumn("end", F.least(F.col("begin") + F.col("size"), "quota"))
        .filter(F.col("begin") < F.col("end"))
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(`begin` div {block_words}, (`end` - 1) div {block_words})"
                )
            ),
        )
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest("begin", block_start)
    span_end = F.least("end", block_start + block_words)
    return spans_df.withColumns(
        {
            "block_offset": span_start - block_start,
            "first_word": span_start - F.col("begin"),
            "n_words": span_end - span_start,
        }
    )


def _collect_source_sizes(sizes_df: DataFrame) -> dict[str | None, int]:
    totals = (
        sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources. Group them before giving them weights."
        )
    return dict(totals)


def _join_sources(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    lookup_df = F.broadcast(sources_df.withColumnRenamed("source", "name"))
    return df.join(lookup_df, F.col("source").eqNullSafe(F.col("name"))).drop("name")
