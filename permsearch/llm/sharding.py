"""Contiguous shards of nearly equal bytes, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permsearch.llm.common import stored, text_or_empty


def balanced_shards(rows: DataFrame, size: Column, order_by: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard.

    Rows are laid end to end in ascending ``order_by`` order and the line is cut
    at equal targets: a row belongs to the shard in which its middle falls, so
    a shard misses its target by one row's size at most.  Each range partition
    sums its own rows; only one total per partition meets the others.

    A null ``size`` counts as 0, null keys sort first, equal keys may stand in
    any order, and columns already named ``shard`` or ``slot`` are replaced.
    Without rows there are no shards; if all sizes are 0, shard 0 takes all.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    line = stored(
        rows.select(F.struct(*kept).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                    F.struct(*order_by).alias("key"))
        .repartitionByRange("key").sortWithinPartitions("key")
        .select("row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")),
        "shard_line")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (line.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(everything).alias("total")))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.expr("2 * (bytes_before + bytes_within) - size")
    placed = (line.withColumn("bytes_within", F.sum("size").over(within))
              .withColumn("rows_within", F.count("*").over(within))
              .join(F.broadcast(starts), "part")
              .select("row", (F.col("rows_before") + F.col("rows_within")).alias("nth"),
                      F.when(F.col("total") == 0, 0)
                      .otherwise(F.least(F.lit(shards - 1), F.floor(middle / (2 * F.col("total")) * shards)))
                      .cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("nth").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("nth") - F.col("first")).alias("slot"))


def document_shards(spark, tables_dir: str) -> DataFrame:
    """Which of 40 shards each document goes to, and its place there.

    A document takes its text's UTF-8 bytes (none for a null text) plus 16 for
    its length and id.
    """
    text = text_or_empty()
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(rows, F.col("size"), ["doc_id"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
