"""Apply the document change feed continuously.

The starting corpus state is written once from docs.  Each micro-batch merges
its changes into the current state of the documents it touches and writes
the resulting rows (live documents and tombstones) to its batch folder.  The
corpus is the newest version per document over the base and all batches;
since a change only applies when it is newer than the stored version, that
equals merging the whole feed at once, however it was split.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch import schemas
from permsearch.operators.corpus import DOC_KEY, STATE_COLUMNS, initial_state, live_corpus, merge_changes
from permsearch.sources.tables import read_table
from permsearch.streaming.common import read_batches, run_stream, write_batch


def _state_schema(spark: SparkSession, tables_dir: str):
    return initial_state(read_table(spark, tables_dir, "docs")).schema


def ensure_base(spark: SparkSession, tables_dir: str, base_dir: str) -> None:
    """Write the starting state from docs, unless it is already there."""
    try:
        spark.read.parquet(base_dir).schema
    except AnalysisException:
        initial_state(read_table(spark, tables_dir, "docs")).write.mode("overwrite").parquet(base_dir)


def resolve_state(spark: SparkSession, base_dir: str, delta_dir: str, schema,
                  before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Newest stored version per document (tombstones included)."""
    base = spark.read.schema(schema).parquet(base_dir)
    deltas = read_batches(spark, delta_dir, schema, before).select(*schema.fieldNames())
    rows = base.unionByName(deltas)
    if keys is not None:
        rows = rows.join(keys, DOC_KEY, "left_semi")
    version = F.struct(F.col("updated_ts"), F.coalesce(F.col("version_uid"), F.lit(-1)))
    return (rows.groupBy(*DOC_KEY).agg(F.max_by(F.struct(*STATE_COLUMNS), version).alias("s"))
            .select(*[F.col("s." + c).alias(c) for c in STATE_COLUMNS]))


def start_corpus_stream(spark: SparkSession, change_dir: str, tables_dir: str, state_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int = 1):
    """Start merging change files from ``change_dir``; returns the StreamingQuery."""
    base_dir, delta_dir = f"{state_dir}/base", f"{state_dir}/deltas"
    ensure_base(spark, tables_dir, base_dir)
    schema = _state_schema(spark, tables_dir)
    stream = (spark.readStream.schema(schemas.DOC_UPDATES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(change_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        keys = batch.select(*DOC_KEY).distinct()
        current = resolve_state(s, base_dir, delta_dir, schema, before=batch_id, keys=keys)
        write_batch(merge_changes(current, batch).select(*STATE_COLUMNS), delta_dir, batch_id)

    return run_stream(stream, process, checkpoint_dir, available_now)


def read_corpus(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """The live corpus after all merged micro-batches."""
    schema = _state_schema(spark, tables_dir)
    return live_corpus(resolve_state(spark, f"{state_dir}/base", f"{state_dir}/deltas", schema))
