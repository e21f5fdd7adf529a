"""Match file versioning: latest versions, change previews and version history.

A drop is one submission of a file: ``(drop_id, match_id, issued_at, content)``. Null content is a tombstone
that withdraws the match. Drops can arrive out of order, so they are ordered by the publisher's timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop import schemas
from longstop.functions.coerce import safe_long_sum, zero_if_null
from longstop.ingest.balls import parse_balls
from longstop.ingest.deliveries import build_deliveries, delivery_runs
from longstop.operators.joins import salted_join, filter_by_ids
from longstop.operators.ordered import OrderedGroups, lead

VERSION_ORDER_COLUMNS = ["issued_at", "drop_id"]


def issue() -> Column:
    """Return the version sort key: ``issued_at``, with ties won by the higher ``drop_id``."""
    return F.struct(*VERSION_ORDER_COLUMNS)


def get_latest_versions(drops: DataFrame) -> DataFrame:
    """Return each match's latest version as ``(match_id, issued_at, drop_id)``, without reading file content."""
    return (
        drops.groupBy("match_id")
        .agg(F.max(issue()).alias("issue"))
        .select("match_id", "issue.*")
    )


def filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the ``incoming`` versions whose match has either an older version or no version in ``existing``."""
    existing_keys = existing.select("match_id", issue().alias("held"))
    return (
        incoming.join(existing_keys, "match_id", "left")
        .filter(F.col("held").isNull() | (issue() > F.col("held")))
        .drop("held")
    )


def get_files_for_versions(drops: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the files for the given versions. Superseded files are filtered out on read, before content is shuffled."""
    return filter_by_ids(
        drops.filter(F.col("content").isNotNull()), versions, "drop_id"
    )


def preview_changes(
    base_deliveries: DataFrame, drops: DataFrame, corrected: bool = False
) -> DataFrame:
    """Count the deliveries a merge would add and remove for each match with a drop, including duplicate rows."""
    latest_versions = get_latest_versions(drops)
    old_deliveries = salted_join(
        base_deliveries, latest_versions, ["match_id"], "left_semi"
    ).withColumn("change", F.lit(-1))
    new_deliveries = build_deliveries(
        get_files_for_versions(drops, latest_versions), corrected
    ).withColumn("change", F.lit(1))
    change = F.col("change")
    row_changes = (
        old_deliveries.unionByName(new_deliveries)
        .groupBy(*schemas.DELIVERIES.names)
        .agg(
            F.sum(change).alias("change"),
            F.bool_or(change < 0).alias("was"),
            F.bool_or(change > 0).alias("will_be"),
        )
    )
    action = (
        F.when(F.bool_and(change == 0), "none")
        .when(~F.bool_or("was"), "insert")
        .when(~F.bool_or("will_be"), "delete")
    )
    match_changes = row_changes.groupBy("match_id").agg(
        action.otherwise("replace").alias("action"),
        F.sum(F.greatest(change, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-change, F.lit(0))).alias("rows_removed"),
        F.sum(change.cast("decimal(19, 0)") * F.col("runs"))
        .try_cast("long")
        .alias("runs_change"),
    )
    return (
        latest_versions.drop("issued_at")
        .join(match_changes, "match_id", "left")
        .fillna(0)
        .fillna({"action": "none"})
    )


def build_version_history(drops: DataFrame) -> DataFrame:
    """Build each match's SCD Type 2 version history. Consecutive drops with identical content form one version.

    Files are compared by SHA-256 digest and their totals are computed map-side, so no content is shuffled.
    """
    totals = (
        parse_balls(drops.select("drop_id", "content"))
        .filter(F.col("innings") > 0)
        .groupBy("drop_id")
        .agg(
            F.count("*").alias("balls"),
            safe_long_sum(delivery_runs()).alias("total_runs"),
        )
    )
    drop_digests = drops.select(
        "match_id", *VERSION_ORDER_COLUMNS, F.sha2("content", 256).alias("digest")
    )
    match_groups = OrderedGroups.measured(drops, ["match_id"], VERSION_ORDER_COLUMNS)
    versions = (
        match_groups.number_stretches(
            drop_digests, "digest", "version", next_issued_at=lead("issued_at")
        )
        .groupBy("match_id", F.col("version").cast("int").alias("version"))
        .agg(
            F.min_by("drop_id", issue()).alias("drop_id"),
            F.min("issued_at").alias("valid_from"),
            F.max_by("next_issued_at", issue()).alias("valid_to"),
            F.count("*").alias("sendings"),
            (F.count("digest") == 0).alias("withdrawn"),
        )
    )
    total_columns = (
        F.when(~F.col("withdrawn"), zero_if_null(name)).alias(name)
        for name in ("balls", "total_runs")
    )
    return versions.join(totals, "drop_id", "left").select(
        *versions.columns, *total_columns
    )
