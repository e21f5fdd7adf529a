"""Detect distribution drift in the match features across years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.functions.cricket import BALLS_PER_OVER
from longstop.operators.ordered import OrderedGroups, group_aggregate, running_sum
from longstop.sources.storage import Checkpoints

# Critical value coefficient for the two-sample Kolmogorov-Smirnov test at the 1% significance level.
KS_CRITICAL_FACTOR = 1.63

_COMPARISON_KEYS = ["match_year", "feature"]
_SAMPLE_COUNT_COLUMNS = ("matches", "baseline_matches")


def compute_feature_drift(match_features: DataFrame) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance between a year's played matches and those of all prior years.

    Matches are pre-aggregated into counts by year and value, and only those counts are compared.
    The first year has no baseline, so its distance is null and it is never flagged as drifted.
    """
    features = {name: F.col(name) for name in ("total_runs", "total_wickets", "balls")}
    # Divide before multiplying so that equivalent fractions produce identical doubles.
    features["run_rate"] = F.col("total_runs") / F.col("balls") * BALLS_PER_OVER
    played_matches = match_features.filter(
        F.col("date").isNotNull() & (F.col("balls") > 0)
    )
    double_columns = (
        value.cast("double").alias(name) for name, value in features.items()
    )
    feature_values = played_matches.select(
        F.year("date").alias("year"), *double_columns
    )
    value_counts, metrics = Checkpoints(
        played_matches.sparkSession, "drift"
    ).save_and_measure(
        feature_values.unpivot("year", None, "feature", "value")
        .groupBy("year", "feature", "value")
        .count(),
        years=F.collect_set("year"),
        rows=F.count("*"),
    )

    current_col, baseline_col = _SAMPLE_COUNT_COLUMNS
    current_year_count = F.sum(
        F.when(F.col("year") == F.col("match_year"), F.col("count")).otherwise(0)
    )
    histograms = (
        value_counts.withColumn(
            "match_year", F.explode(F.lit(sorted(metrics["years"])).cast("array<int>"))
        )
        .filter(F.col("year") <= F.col("match_year"))
        .groupBy(*_COMPARISON_KEYS, "value")
        .agg(
            current_year_count.alias(current_col),
            (F.sum("count") - current_year_count).alias(baseline_col),
        )
    )
    cumulative_counts = OrderedGroups.measured(
        histograms, _COMPARISON_KEYS, ["value"], at_most=metrics["rows"]
    ).annotate(
        histograms,
        **{
            f"{count_col}_so_far": running_sum(count_col)
            for count_col in _SAMPLE_COUNT_COLUMNS
        },
        **{
            f"{count_col}_in_all": group_aggregate(F.sum, count_col)
            for count_col in _SAMPLE_COUNT_COLUMNS
        },
    )

    def empirical_cdf(count_col: str) -> Column:
        return F.try_divide(f"{count_col}_so_far", f"{count_col}_in_all")

    def weighted_mean(count_col: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(count_col)), F.sum(count_col))

    drift_stats = cumulative_counts.groupBy(*_COMPARISON_KEYS).agg(
        *(F.sum(count_col).alias(count_col) for count_col in _SAMPLE_COUNT_COLUMNS),
        weighted_mean(current_col).alias("mean"),
        weighted_mean(baseline_col).alias("baseline_mean"),
        F.max(F.abs(empirical_cdf(current_col) - empirical_cdf(baseline_col))).alias(
            "distance"
        ),
    )
    critical_value = KS_CRITICAL_FACTOR * F.sqrt(
        sum(F.try_divide(F.lit(1), count_col) for count_col in _SAMPLE_COUNT_COLUMNS)
    )
    return drift_stats.withColumn(
        "drifted", F.coalesce(F.col("distance") > critical_value, F.lit(False))
    )
