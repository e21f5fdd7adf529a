"""A quality classifier: kernel ridge regression on document statistics, calibrated into probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so fitting only requires the normal
equations, which tasks sum over all labelled rows. Their size depends only on the number of features. The sums are
accumulated per cross-validation fold, so every labelled row also gets an out-of-fold score. Isotonic regression of
the labels on those scores maps a raw score to the probability that a document is high quality.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.llm.batches import (
    DerivedColumn,
    with_derived_columns,
    list_array,
    text_bytes,
)
from longstop.llm.corpus import document_key
from longstop.operators.joins import split_by_ids
from longstop.sources.storage import Checkpoints, materialize

FOURIER_FEATURES = 256
BANDWIDTH = 6.0
PENALTY = 0.3
FOLDS = 4
ACCEPT_SCORE = 0.7

_CHARACTER_KINDS = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_end": b"\n",
    "pause": b".,;:",
    "emphasis": b"!?",
    "symbol": b"#*$%&|<>^~=_\\{}[]",
}
_IS_KIND = np.array(
    [[code in members for code in range(256)] for members in _CHARACTER_KINDS.values()],
    float,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "distinct_words",
    "distinct_pairs",
    "doubled_words",
    "distinct_lines",
    *_CHARACTER_KINDS,
)

_FURTHEST_DEVIATION = 4.0
_SCORE_BINS = 500
_ROWS_PER_TASK = 50_000


def compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute ``STATISTICS`` for a text (empty if it has no words). Non-ASCII letters count as lowercase.

    Character class ratios are square-root transformed to stabilise variance across rare and common classes.
    """
    words = text.split()
    if not words:
        return np.empty(0)
    lines = [line for line in text.splitlines() if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    char_count = max(len(text) - byte_counts[0x80:0xC0].sum(), 1)
    structure_stats = (
        np.log(len(words)),
        np.log(char_count / len(words)),
        len(set(words)) / len(words),
        (len(set(zip(words, words[1:]))) + 1) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
    )
    return np.concatenate(
        [structure_stats, np.sqrt(_IS_KIND @ byte_counts / char_count)]
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``key`` and ``statistics`` per row, so fitting and scoring don't reread the text."""
    keyed_docs = docs.select("doc_id", document_key().alias("key"), "text")
    statistics = DerivedColumn(
        "statistics", "array<float>", "text", _compute_batch_statistics
    )
    return materialize(
        with_derived_columns(keyed_docs, statistics, drop=["text"]), "measured"
    )


@dataclass(frozen=True)
class FourierFeatureMap:
    """Standardises statistics, and maps them to features whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.centre) / self.spread,
            -_FURTHEST_DEVIATION,
            _FURTHEST_DEVIATION,
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with a monotonic calibration from ``margins`` to probabilities (``chances``)."""

    features: FourierFeatureMap
    weights: np.ndarray
    margins: np.ndarray
    chances: np.ndarray

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Replace each row's ``statistics`` with a ``score`` from 0 to 1. A text without words scores 0."""
        return with_derived_columns(
            doc_stats,
            DerivedColumn("score", "double", "statistics", self._scores, 1 << 17),
            drop=["statistics"],
        )

    def score_text(self, text: Column) -> Column:
        """Compute ``score`` directly from a text column. Only the text and score cross the JVM/Python boundary."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return self._scores(_compute_batch_statistics(texts))

        return quality(text)

    def _scores(self, statistics: pa.ListArray) -> pa.Array:
        scores = np.zeros(len(statistics))
        margins = self.features(_to_matrix(statistics)) @ self.weights
        scores[statistics.value_lengths().to_numpy() > 0] = np.interp(
            margins, self.margins, self.chances
        )
        return pa.array(scores.round(9))


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    features: int = FOURIER_FEATURES,
    bandwidth: float = BANDWIDTH,
    penalty: float = PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit on all rows from ``compute_document_statistics`` that have words and a ``quality`` label of 0 or 1.

    Multiple labels for a document are averaged, and duplicate rows each count. If all labels agree, the model
    predicts that value for every text with words. With no labels it predicts 1, as there is no evidence of low quality.
    """
    avg_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    # Assign duplicate texts to the same fold to prevent label leakage.
    fold = F.pmod("key.content", F.lit(FOLDS)).alias("fold")
    stat_columns = [
        F.col("statistics")[i].cast("double") for i in range(len(STATISTICS))
    ]
    examples, summary = Checkpoints(
        doc_stats.sparkSession, "examples"
    ).save_and_measure(
        doc_stats.filter(F.size("statistics") > 0)
        .join(avg_labels, "doc_id")
        .select("statistics", "label", fold),
        rows=F.count("*"),
        prior=F.coalesce(F.avg("label"), F.lit(1.0)),
        centre=F.array(
            *(F.coalesce(F.avg(column), F.lit(0.0)) for column in stat_columns)
        ),
        spread=F.array(
            *(F.greatest(F.stddev_pop(column), F.lit(0.01)) for column in stat_columns)
        ),
    )
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), features // 2)
    )
    feature_map = FourierFeatureMap(
        np.array(summary["centre"]), np.array(summary["spread"]), frequencies
    )
    identity = np.eye(2 * frequencies.shape[1])
    if summary["prior"] in (0, 1):
        return QualityModel(
            feature_map,
            np.zeros(len(identity)),
            np.zeros(1),
            np.array([summary["prior"]]),
        )

    def solve_ridge(sums: np.ndarray) -> np.ndarray:
        return np.linalg.solve(sums[:, :-1] + penalty * identity, sums[:, -1])

    # Each task's partial sums are as large as thousands of input rows, so keep partitions larger than that.
    examples = examples.coalesce(summary["rows"] // _ROWS_PER_TASK + 1)
    fold_sums = _build_normal_equations(examples, feature_map, summary["prior"])
    total_sums = fold_sums.sum(axis=0)
    out_of_fold_weights = np.array(
        [solve_ridge(total_sums - sums) for sums in fold_sums]
    )
    return QualityModel(
        feature_map,
        solve_ridge(total_sums),
        *_calibrate(examples, feature_map, out_of_fold_weights),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = ACCEPT_SCORE
) -> DataFrame:
    """Fit a model to ``labels`` and keep the rows that score at least ``min_score``, preserving all columns.

    Each row is scored from its own text within its input partition. Text is never shuffled, regardless of corpus
    size, and null ids and duplicate rows are treated like any others.
    """
    maybe_labelled, _ = split_by_ids(docs, labels, "doc_id")
    model = fit_quality_model(compute_document_statistics(maybe_labelled), labels)
    return docs.filter(model.score_text(F.col("text")) >= min_score)


def isotonic_fit(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to the bin means using the pool adjacent violators algorithm (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sums, pool_counts, bins_per_pool = np.array(pools).T
    return np.repeat(pool_sums / pool_counts, bins_per_pool.astype(int))


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap, prior: float
) -> np.ndarray:
    """Compute the augmented matrix ``[X.T @ X | X.T @ y]`` per fold, for features X and centred labels y."""
    num_features = 2 * feature_map.frequencies.shape[1]
    shape = FOLDS, num_features, num_features + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [
                    feature_map(_to_matrix(batch["statistics"])),
                    batch["label"].to_numpy() - prior,
                ]
            )
            for fold in range(FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        examples.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return cells.sort_by("cell").column(1).to_numpy().reshape(shape)


def _calibrate(
    examples: DataFrame, feature_map: FourierFeatureMap, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the out-of-fold margins of all examples, aggregated into narrow bins."""

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = (
                feature_map(_to_matrix(batch["statistics"]))
                * out_of_fold_weights[batch["fold"].to_numpy()]
            )
            yield pa.record_batch(
                {"margin": products.sum(axis=1), "label": batch["label"]}
            )

    margin_bin = F.floor(F.tanh("margin") * (_SCORE_BINS / 2)).alias("bin")
    binned = examples.mapInArrow(
        compute_margins, "margin double, label double"
    ).groupBy(margin_bin)
    _, mean_margins, label_sums, counts = np.array(
        sorted(binned.agg(F.avg("margin"), F.sum("label"), F.count("*")).collect())
    ).T
    return mean_margins, isotonic_fit(label_sums, counts)


def _compute_batch_statistics(texts: pa.Array) -> pa.ListArray:
    rows = [compute_text_statistics(text) for text in text_bytes(texts)]
    return list_array(
        np.concatenate(rows).astype(np.float32), [len(row) for row in rows]
    )


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
