"""Pairs within buckets, counted once, and the groups that they connect."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permsearch.llm.common import stored


def cells(entries: DataFrame, block: int) -> DataFrame:
    """Cut buckets into cells of about ``2 * block`` rows at most, so that each pair of rows meets in one cell.

    ``entries`` holds bucket, id and what the pairs are judged by.  A bucket of
    g blocks has a cell for every two blocks and for each block alone; its rows
    go to g cells.  Buckets of one row are left out.  Adds cell, alone (all
    pairs count, not just those across blocks) and side; cells lie together,
    in order.
    """
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / block).cast("int")
    return (entries.join(sizes, "bucket").withColumn("blocks", blocks).drop("rows")
            .withColumn("side", F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")))
            .withColumn("alone", F.col("side") == F.col("other")).drop("blocks", "other")
            .repartition("cell").sortWithinPartitions("cell", "id"))


def each_cell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one cell after the other."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        cell = frame["cell"].to_numpy()
        bounds = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist()]
        for first, last in zip(bounds, bounds[1:]):
            yield frame.iloc[first:last]
        rest = frame.iloc[bounds[-1]:]
    if rest is not None and len(rest):
        yield rest


def shared(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """For every two of ``n`` rows, how many of their values (distinct in a row) are equal."""
    order = np.argsort(values, kind="stable")
    rows, values = rows[order], values[order]
    new = np.append(True, values[1:] != values[:-1]) if len(values) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1 if len(column) else new
    rows, column = rows[often], np.unique(column[often], return_inverse=True)[1]
    found = np.zeros((n, n), np.float32)
    for first in range(0, int(column.max()) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((n, min(4096, int(column[b - 1]) - first + 1)), np.float32)
        part[rows[a:b], column[a:b] - first] = 1
        found += part @ part.T
    return found


def countable(cell: pd.DataFrame, buckets: list[np.ndarray]) -> np.ndarray:
    """The pairs that this cell counts: of all buckets that two rows share, the one with the smallest number counts them."""
    own, n = cell["bucket"].iloc[0], len(cell)
    smaller = [b[b < own] for b in buckets]
    pairs = shared(np.repeat(np.arange(n), [len(b) for b in smaller]), np.concatenate(smaller), n) == 0
    if not cell["alone"].iloc[0]:
        side = cell["side"].to_numpy()
        pairs &= side[:, None] != side
    np.fill_diagonal(pairs, False)
    return pairs


def linked(cell: pd.DataFrame, pairs: np.ndarray) -> pd.DataFrame:
    """For each row with a link: how many rows it stands linked to, by their ``copies``, and the smallest id it reaches here."""
    some = np.flatnonzero(pairs.any(axis=1))
    pairs, ids = pairs[np.ix_(some, some)], cell["id"].to_numpy()[some]
    group, before = ids.copy(), None
    while before is None or (group != before).any():
        before = group
        group = np.minimum(group, np.where(pairs, group, np.iinfo(np.int64).max).min(axis=1)) if len(some) else group
    return pd.DataFrame({"id": ids, "links": pairs @ cell["copies"].to_numpy(np.int64)[some], "reached": group})


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all nodes of ``edges`` (a, b).

    Stars are formed in turn around the smallest neighbour of larger and of
    smaller nodes, until nothing changes; no node's neighbours are collected.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                       .union(least).distinct(), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
