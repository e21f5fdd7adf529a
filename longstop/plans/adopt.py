"""Import base tables written by other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.functions.times import utc_date
from longstop.ingest.deliveries import cast_to_delivery_schema
from longstop.session import defaults
from longstop.sources import storage
from longstop.sources.tables import read_table, save, table_path

# Without this setting, Spark rejects Parquet files with nanosecond timestamps.
_READ_NANOSECONDS = {"spark.sql.legacy.parquet.nanosAsLong": "true"}


def import_tables(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Copy ``matches`` and ``deliveries`` to another folder, in the declared schemas that the other jobs read.

    pandas, for one, stores dates as times in nanoseconds, and whole numbers with gaps as floats.
    """
    storage.require_distinct_paths(spark, input_dir, output_dir)
    with defaults(spark, _READ_NANOSECONDS):
        for name in ("matches", "deliveries"):
            save(
                cast_to_delivery_schema(
                    _normalize_date(read_table(spark, table_path(input_dir, name)))
                ),
                output_dir,
                name,
            )


def _normalize_date(df: DataFrame) -> DataFrame:
    timestamp_by_type = {
        "bigint": F.timestamp_micros(F.expr("date div 1000")),
        "timestamp": F.col("date"),
    }
    timestamp = timestamp_by_type.get(dict(df.dtypes)["date"])
    return df if timestamp is None else df.withColumn("date", utc_date(timestamp))
