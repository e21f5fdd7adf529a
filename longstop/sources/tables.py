"""Read and write Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longstop import schemas
from longstop.sources import storage


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return storage.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table registered in ``schemas.TABLES`` from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name), schemas.TABLES[name])


def load_if_present(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like ``load``, but return an empty DataFrame if the table does not exist."""
    table_exists = storage.exists(spark, table_path(folder, name))
    return (
        load(spark, folder, name)
        if table_exists
        else empty_table(spark, schemas.TABLES[name])
    )


def resolve_base_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a base table's path, trying the ingest output name first and then the ``stored_`` prefix."""
    candidate_paths = table_path(folder, name), table_path(folder, f"stored_{name}")
    return next(
        (path for path in candidate_paths if storage.exists(spark, path)),
        candidate_paths[0],
    )


def load_base_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the matches and deliveries base tables from ``folder``."""
    return read_table(
        spark, resolve_base_table_path(spark, folder, "matches"), schemas.MATCHES
    ), load_deliveries(spark, folder)


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deliveries base table from ``folder``."""
    return read_table(
        spark, resolve_base_table_path(spark, folder, "deliveries"), schemas.DELIVERIES
    )


def save(rows: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write table ``name`` to ``folder`` and read it back.

    A registered table is conformed to its declared schema first. If no folder is given, the table
    is written to a new temporary path in the shared working directory.
    """
    if name in schemas.TABLES:
        rows = conform_to_schema(rows, schemas.TABLES[name])
    return write_table(
        rows, table_path(folder or storage.new_temp_path(rows.sparkSession, name), name)
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema if none is given."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    if storage.exists(
        spark, storage.join(path, "_temporary")
    ) and not storage.is_complete(spark, path):
        raise FileNotFoundError(f"The table at {path} was not written to the end")
    return (
        spark.read.parquet(path)
        if schema is None
        else spark.read.schema(schema).parquet(path).select(*schema.names)
    )


def write_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Overwrite the Parquet table at ``path``, partitioned by ``partition_columns``, and read it back."""
    # Restarts detect complete tables by the _SUCCESS marker, which some clusters disable by default.
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_columns) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, casting those whose types differ."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    return rows.select(
        *(
            (
                f.name
                if actual_types.get(f.name) == f.dataType
                else F.col(f.name).cast(f.dataType)
            )
            for f in schema
        )
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )
