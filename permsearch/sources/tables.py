"""Read the service's tables with their declared schemas, and write results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permsearch import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def write_parquet(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df``; optionally Hive-partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: str | list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table with the same column order.

    Reading back cuts the lineage, so callers get the table as stored.
    """
    cols = df.columns
    schema = df.schema
    write_parquet(df, path, partition_by)
    return spark.read.schema(schema).parquet(path).select(*cols)
