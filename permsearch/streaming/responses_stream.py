"""Classify and render service responses as they are logged.

Each micro-batch renders its requests from the highest attempt it holds and
stores that attempt with the answer; it reads the request log only within the
batch's request_id range.  Reading the answers keeps, per request,
the row of the highest attempt, so a later retry replaces an earlier answer,
a late-arriving earlier attempt never does, and copies change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permsearch import schemas
from permsearch.operators.render import render_hits
from permsearch.operators.requests import prepare_requests
from permsearch.operators.responses import classify_requests
from permsearch.sources.tables import read_table
from permsearch.streaming.common import read_batches, run_stream, write_batch

STORED = T.StructType(list(schemas.ANSWERS.fields) + [T.StructField("attempt", T.IntegerType(), True)])


def render_batch(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answers, with the attempt used, for the requests present in ``responses``.

    The request log is first filtered to the batch's request_id range (one
    small aggregate): the filter reaches the Parquet scan, so a log laid out by
    request_id is read only where the batch's requests can be.  The semi-join
    on the batch's ids then keeps exactly its requests.
    """
    lo, hi = responses.agg(F.min("request_id"), F.max("request_id")).first()
    if lo is not None:
        requests = requests.where(F.col("request_id").between(lo, hi))
    ids = responses.select("request_id").distinct()
    c = classify_requests(prepare_requests(requests.join(ids, "request_id", "left_semi")), responses)
    ok = F.col("status") == F.lit("OK")
    return c.select("request_id", "status",
                    F.when(ok, F.col("n_objects")).otherwise(F.lit(0)).cast("int").alias("n_hits"),
                    F.when(ok, render_hits(F.col("hits"))).alias("text"), "attempt")


def start_responses_stream(spark: SparkSession, response_dir: str, tables_dir: str,
                           output_dir: str, checkpoint_dir: str, available_now: bool = True,
                           max_files_per_trigger: int = 1):
    """Start the stream over response files in ``response_dir``; returns the StreamingQuery."""
    stream = (spark.readStream.schema(schemas.SEARCH_RESPONSES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(response_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_batch(render_batch(read_table(s, tables_dir, "search_requests"), batch),
                    output_dir, batch_id)

    return run_stream(stream, process, checkpoint_dir, available_now)


def read_latest_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per request, the answer rendered from its highest attempt."""
    rows = read_batches(spark, output_dir, STORED)
    best = F.max_by(F.struct("status", "n_hits", "text"), F.struct("attempt", "batch_id"))
    return (rows.groupBy("request_id").agg(best.alias("a"))
            .select("request_id", "a.status", "a.n_hits", "a.text"))
