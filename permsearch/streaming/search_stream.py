"""Answer search requests as request files arrive.

Before each micro-batch the stored index is brought up to the documents as they
are, access lists included, so that a revoked grant counts from the next
micro-batch on.  Only changed documents are read with their texts.  The
datastore registry is read afresh too.  The ids of answered requests are kept as
the stream's own state, so that a redelivered copy never adds a row, however
much later it arrives, and earlier answers are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permsearch import schemas
from permsearch.plans.search import docs_index, search
from permsearch.session import shared_path
from permsearch.sources.tables import read_table
from permsearch.streaming.common import read_batches, run_stream, write_batch


def start_search_stream(spark: SparkSession, request_dir: str, tables_dir: str, output_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int = 1, k: int = 3):
    """Start the stream over request files in ``request_dir``; returns the StreamingQuery."""
    stream = (spark.readStream.schema(schemas.SEARCH_REQUESTS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(request_dir)
              .dropDuplicates(["request_id"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        index = docs_index(read_table(s, tables_dir, "docs"), shared_path(s, "search_index", tables_dir))
        answers = search(batch, None, read_table(s, tables_dir, "datastores"), k=k, index=index)
        write_batch(answers, output_dir, batch_id)

    return run_stream(stream, process, checkpoint_dir, available_now)


def read_stream_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """The answers written so far: one row per request."""
    return read_batches(spark, output_dir, schemas.ANSWERS).select(*schemas.ANSWERS.fieldNames())
