"""Near-equal vectors through an index of pivot permutations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import stored
from permsearch.llm.links import cells, components, countable, each_cell, linked, shared

#: Reference points grow with the root of the number of vectors, up to so many.
MOST_PIVOTS = 4_096
NEAREST = 8
#: Vectors with fewer common points among their nearest are not compared.
LEAST_SHARED = 2
BLOCK = 1_000


def spread(points: np.ndarray, most: float) -> np.ndarray:
    """The unit vectors ``points`` without those whose cosine with an earlier one that stays is ``most`` or more."""
    stays = np.ones(len(points), bool)
    for k, point in enumerate(points):
        if stays[k]:
            stays[k + 1:] &= points[k + 1:] @ point < most
    return points[stays]


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more; one row per vector.

    ``vectors`` holds vec_id, embedding and label; other columns are ignored.
    Each vector is described by its ``NEAREST`` reference points in order, which
    are vectors themselves, and stands in the list of each.  Vectors of one list
    that share at least ``LEAST_SHARED`` points are compared in double precision.
    Reference points lie more than twice as far apart as linked vectors, so that
    a large group of near-equal vectors has few of them and its members share
    them.  Equal vectors stand for each other, so that many copies cost no more
    than one.

    Null labels, and vectors that are null, empty, zero or not finite, link
    with nothing; neither do vectors of different lengths.  n_links counts the
    vectors linked directly, component_id is the smallest vec_id reachable, and
    kept tells whether that is the vector's own.  Rows that repeat a vec_id
    count as vectors of their own.
    """
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("id", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", F.size("embedding"), "embedding")))
    distinct = stored(rows.where("id is not null").groupBy("id").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")), "vectors")
    n = distinct.count()
    points = min(MOST_PIVOTS, max(NEAREST, int(2 * n ** 0.5)))
    pivots: dict[int, list] = {}
    for (p,) in distinct.orderBy(F.xxhash64("id")).limit(points).select("embedding").collect():
        pivots.setdefault(len(p), []).append(np.array(p) / np.abs(p).max())
    tables = {size: spread((v := np.stack(found)) / np.linalg.norm(v, axis=1)[:, None], 4 * least - 3) for size, found in pivots.items()}
    reach = (2 - 2 * least) ** 0.5  # the distance of linked unit vectors at most

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            nearest, lists = [[0] * LEAST_SHARED] * len(frame), [1] * len(frame)
            sizes = frame["embedding"].str.len().to_numpy()
            for size in set(sizes.tolist()) & tables.keys():
                at = np.flatnonzero(sizes == size)
                v = np.stack(frame["embedding"].iloc[at].to_list())
                v /= np.abs(v).max(axis=1)[:, None]
                v /= np.linalg.norm(v, axis=1)[:, None]
                cosines = v @ tables[size].T
                near = np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST]
                away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(cosines, near[:, :2], axis=1), 0))
                # where the second point is so much farther, all linked vectors have the same first one: its list is enough
                clear = away[:, -1] - away[:, 0] > 2 * reach
                for k, found, first in zip(at, near, clear):
                    nearest[k], lists[k] = found.tolist(), 1 if first else NEAREST
            yield frame[["id", "label", "copies", "embedding"]].assign(pivots=nearest, lists=lists)

    index = distinct.drop("vec_id").mapInPandas(describe, "id long, label int, copies long, embedding array<double>, pivots array<int>, lists int")
    lists = F.transform(F.slice("pivots", F.lit(1), F.col("lists")), lambda p: F.xxhash64("label", F.size("embedding"), p))
    postings = index.withColumn("lists", lists).withColumn("bucket", F.explode("lists"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in each_cell(frames):
            points = cell["pivots"].to_list()
            common = shared(np.repeat(np.arange(len(cell)), [len(p) for p in points]), np.concatenate(points), len(cell))
            candidates = countable(cell, cell["lists"].to_list()) & (common >= min(LEAST_SHARED, min(map(len, points))))
            if candidates.any():
                v = np.stack(cell["embedding"].to_list())
                v /= np.abs(v).max(axis=1)[:, None]
                v /= np.sqrt((v ** 2).sum(axis=1))[:, None]
                yield linked(cell, candidates & (v @ v.T >= least))

    found = stored(cells(postings.select("bucket", "id", "copies", "embedding", "pivots", "lists"), BLOCK)
                   .mapInPandas(compare, "id long, links long, reached long"), "vector_links")
    groups = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "id")
    each = distinct.select("id", "copies", "vec_id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = each.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = each.join(smallest, "component").join(links, "id", "left").select(
        "id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("vec_id", "id").join(known, "id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal embeddings within each label, at a cosine of 0.98."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
