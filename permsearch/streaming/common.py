"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_path(output_dir: str, batch_id: int) -> str:
    return f"{output_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Overwrite this micro-batch's folder, so a replay rewrites the same rows."""
    df.write.mode("overwrite").parquet(batch_path(output_dir, batch_id))


def read_batches(spark: SparkSession, output_dir: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All written micro-batches (optionally only those before ``before``).

    A folder with no batch yet reads as an empty table.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    try:
        df = spark.read.schema(full).parquet(output_dir)
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df.where(F.col("batch_id") < before) if before is not None else df


def run_stream(stream: DataFrame, process, checkpoint_dir: str, available_now: bool = True,
               processing_time: str | None = None):
    """Start ``foreachBatch(process)`` with a checkpoint; returns the StreamingQuery."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
