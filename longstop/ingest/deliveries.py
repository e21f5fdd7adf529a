"""Build the deliveries, matches and rejects tables from parsed match files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from longstop import schemas
from longstop.functions.coerce import to_date, to_whole_number, zero_if_null
from longstop.functions.text import has_text
from longstop.ingest.parser import parse_files


def rejects(summaries: DataFrame) -> DataFrame:
    """Extract the skipped or repaired entries from the output of ``summarize_files``."""
    return summaries.select("match_id", F.inline_outer("rejects")).filter(
        F.col("reason").isNotNull()
    )


def build_deliveries(files: DataFrame, corrected: bool = False) -> DataFrame:
    """Parse match files into rows of the deliveries table."""
    return normalize_deliveries(parse_files(files, corrected))


def delivery_runs() -> Column:
    """Return runs off the bat plus extras. As with other numeric values, 64-bit overflow returns 0."""
    return zero_if_null(F.try_add(zero_if_null("runs_off_bat"), zero_if_null("extras")))


def delivery_wicket() -> Column:
    """Return 1 if the ball has a dismissal type, otherwise 0."""
    return has_text("dismissal_kind").cast("long")


def cast_to_delivery_schema(df: DataFrame) -> DataFrame:
    """Cast the columns of ``df`` that appear in the deliveries schema to their declared types.

    Null or invalid numbers become 0 and null flags become false, so the same jobs can process
    deliveries produced by other tools.
    """
    target_types = {field.name: field.dataType for field in schemas.DELIVERIES}
    to_cast = (
        f
        for f in df.schema
        if f.name in target_types and (f.nullable or f.dataType != target_types[f.name])
    )
    return df.withColumns(
        {field.name: _cast_field(field, target_types[field.name]) for field in to_cast}
    )


def normalize_deliveries(
    raw_deliveries: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Conform raw deliveries to the 13-column deliveries schema, followed by ``passthrough_columns``."""
    enriched = raw_deliveries.withColumns(
        {"runs": delivery_runs(), "wicket": delivery_wicket()}
    )
    return cast_to_delivery_schema(enriched).select(
        *schemas.DELIVERIES.names, *passthrough_columns
    )


def build_matches_table(deliveries: DataFrame) -> DataFrame:
    """Return one row per match with its first known venue and date, and each flag set on any of its rows.

    "First" is determined by ``line_no``. Stored deliveries are unordered, so the minimum value is
    used instead, which gives the same result whenever the header precedes the balls.
    """
    line_no = F.col("line_no") if "line_no" in deliveries.columns else F.lit(0)
    # Aggregating strings forces a sort. These values rarely vary within a match, so hash-deduplicate them first.
    deduplicated = deliveries.groupBy(*schemas.MATCHES.names).agg(
        F.min(line_no).alias("line_no")
    )

    def first_valid(name: str, is_valid: Column) -> Column:
        return F.min(F.when(is_valid, F.struct("line_no", name)))[name].alias(name)

    return deduplicated.groupBy("match_id").agg(
        first_valid("venue", has_text("venue")),
        first_valid("date", F.col("date").isNotNull()),
        *(F.bool_or(flag).alias(flag) for flag in schemas.FLAGS),
    )


def _cast_field(field: StructField, target_type: DataType) -> Column:
    column = F.col(field.name)
    is_string = field.dataType == schemas.STRING
    if target_type == schemas.LONG:
        return (
            to_whole_number(column)
            if is_string
            else zero_if_null(column.try_cast(target_type))
        )
    if target_type == schemas.BOOLEAN:
        return F.coalesce(column.try_cast(target_type), F.lit(False))
    return (
        to_date(column)
        if target_type == schemas.DATE and is_string
        else column.try_cast(target_type)
    )
