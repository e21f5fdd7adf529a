"""Quality filters: heuristics for short or repetitive texts, and a likelihood ratio against a trusted corpus.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on a trusted corpus and one on the
raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). It is normalised by
the document's n-gram count, so a single threshold applies to all lengths. Uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.llm.corpus import split_by_membership
from longstop.llm.expressions import let, text_or_empty, split_on_whitespace

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

NUM_BUCKETS = 1 << 16
PSEUDO_COUNT = 10.0
# In nats per n-gram. A text that is equally likely under both models scores 0.
MIN_LOG_RATIO = -0.1

# Weights are fixed-point integers (millionths), so sums are order-independent and exactly reproducible.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class RatioModel:
    """Log-likelihood ratios per hash bucket, in millionths. Model size is configurable and independent of the corpus."""

    weights: tuple[int, ...]

    def log_ratio(self, text: Column) -> Column:
        """Return the mean n-gram log ratio, or 0 if there are no n-grams. A plain expression, so it supports streaming."""
        return let(split_on_whitespace(text), self.log_ratio_of_words)

    def log_ratio_of_words(self, words: Column) -> Column:
        """Compute ``log_ratio`` for a text that is already split into words."""
        # Send the weights to the JVM in one call as a single string. The optimiser constant-folds it into an array.
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<long>"
        )

        def get_weight(*ngram: Column) -> Column:
            return weights[_bucket(F.xxhash64(*ngram), len(self.weights))]

        def score_position(word: Column, index: Column) -> Column:
            return get_weight(word) + F.when(
                index > 0, get_weight(words[index - 1], word)
            ).otherwise(0)

        total = F.aggregate(
            F.transform(words, score_position),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return F.when(
            F.size(words) > 0, total / (2 * F.size(words) - 1) / _FIXED_POINT_SCALE
        ).otherwise(0.0)


def fit_ratio_model(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    buckets: int = NUM_BUCKETS,
    pseudo_count: float = PSEUDO_COUNT,
) -> RatioModel:
    """Fit the model on all n-grams of both corpora. Only one aggregated count per bucket is collected to the driver.

    Raw counts are scaled to the size of the trusted corpus before both are smoothed, so sparse buckets get
    near-zero weights. If the trusted corpus has no words, all weights are 0.
    """

    def count_ngrams(docs: DataFrame) -> Counter[int]:
        return Counter(
            dict(_hash_ngrams(docs, buckets).groupBy("bucket").count().collect())
        )

    trusted_counts = count_ngrams(trusted_df)
    raw_counts = count_ngrams(raw_df)
    scale = trusted_counts.total() / (raw_counts.total() or 1)
    ratios = (
        (trusted_counts[b] + pseudo_count) / (raw_counts[b] * scale + pseudo_count)
        for b in range(buckets)
    )
    return RatioModel(
        tuple(round(math.log(ratio) * _FIXED_POINT_SCALE) for ratio in ratios)
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with at least one positive quality label."""
    positive_ids_df = labels.filter("quality = 1").select("doc_id")
    trusted_df, _ = split_by_membership(
        docs, positive_ids_df, positive_ids_df.count(), on="doc_id", id_column="doc_id"
    )
    return trusted_df


def apply_quality_rules(
    docs: DataFrame, model: RatioModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` fields, ``base_failed``, ``kept`` and ``log_ratio`` for each row.

    Short or mostly repetitive texts fail the base rules. Other texts are kept if their log ratio is at least
    ``min_log_ratio``. A text with no words has a log ratio of 0. Rows are evaluated independently without a
    shuffle, so null ids and duplicate rows pass through, and duplicates cannot cause partition skew.
    """
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        return F.struct(
            text_statistics(text, words).alias("counts"),
            model.log_ratio_of_words(words).alias("ratio"),
        )

    metrics_df = docs.select(
        "doc_id", let(split_on_whitespace(text), compute_metrics).alias("measures")
    ).select("doc_id", "measures.*")
    n_words = F.col("counts.n_words")
    n_repeated = F.col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    flag_columns = base_failed.alias("base_failed"), (
        ~base_failed & (F.col("ratio") >= min_log_ratio)
    ).alias("kept")
    return metrics_df.select(
        "doc_id", "counts.*", *flag_columns, F.col("ratio").alias("log_ratio")
    )


def text_statistics(text: Column, words: Column | None = None) -> Column:
    """Return a struct with counts of words, word characters, symbols, duplicate lines and repeated words.

    A word counts as repeated if it is part of a trigram that occurs at least twice in the text. Pass ``words``
    if the text is already split.
    """
    if words is None:
        return let(
            split_on_whitespace(text), lambda tokens: text_statistics(text, tokens)
        )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_words(words)
        ).otherwise(0),
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate trigrams. Sorting by hash cheaply prunes most trigrams; the rest are compared exactly."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("wording"), start.alias("start")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_start
    )
    candidates = _filter_duplicate_key_entries(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    starts = _filter_duplicate_key_entries(
        F.transform(candidates, unpack_trigram), lambda entry: entry["wording"]
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )


def _filter_duplicate_key_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must order them by key."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return let(F.sort_array(entries), select_duplicates)


def _hash_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """Return one row per unigram and bigram occurrence, containing its hash ``bucket``."""
    words_df = docs.select(split_on_whitespace(text_or_empty()).alias("word"))
    next_words = F.slice("word", 2, F.size("word")).alias("next")
    pairs_df = words_df.select(F.inline_outer(F.arrays_zip("word", next_words)))
    hashes = F.array(F.xxhash64("word"), F.xxhash64("word", "next"))
    ngrams_df = pairs_df.select("*", F.posexplode(hashes).alias("is_pair", "hash"))
    valid_df = ngrams_df.filter(
        F.when(F.col("is_pair") == 1, F.col("next"))
        .otherwise(F.col("word"))
        .isNotNull()
    )
    return valid_df.select(_bucket(F.col("hash"), buckets).alias("bucket"))


def _bucket(hash_value: Column, buckets: int) -> Column:
    return F.pmod(hash_value, F.lit(buckets)).cast("int")
