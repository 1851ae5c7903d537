"""Whitened embeddings, from eigenvectors that are kept up to date one vector at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import stored

#: Vectors that a task holds at once, and tables of numbers that one task combines.
BLOCK, TOGETHER = 4_096, 16
HALVINGS = 60  # of the interval that holds a root
STEPS, OFFSET = 64, 1_000_000  # an entry c counts as floor(STEPS * c) + OFFSET


def updated(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of a symmetric matrix after adding ``change`` times itself transposed.

    The new eigenvalues are the roots of the secular equation
    1 + sum(z^2 / (old - new)) = 0, one between every two old ones.  Deflation
    takes out the old ones that stay: those whose eigenvector ``change`` does
    not touch, and all but one of equal ones, after a rotation.
    """
    z, vectors = vectors.T @ change, vectors.copy()
    size = float(z @ z)
    if size == 0:
        return values, vectors
    tiny = 8 * np.finfo(float).eps * max(abs(values[-1]), size)
    before = None
    for k in np.flatnonzero(np.abs(z) * size ** 0.5 > tiny):
        if before is not None and values[k] - values[before] <= tiny:
            length = np.hypot(z[before], z[k])
            c, s = z[k] / length, z[before] / length
            vectors[:, [before, k]] = vectors[:, [before, k]] @ np.array([[c, s], [-s, c]])
            z[before], z[k] = 0, length
        before = k
    moved = np.flatnonzero(np.abs(z) * size ** 0.5 > tiny)
    if not len(moved):
        return values, vectors
    old, part = values[moved], z[moved]
    squares, n = part ** 2, len(moved)
    gaps = np.append(old[1:] - old[:-1], squares.sum())
    # Each root is sought as its distance from the nearer of the two old values around it.
    middle = old + gaps / 2
    rising = 1 + (squares / (old - middle[:, None])).sum(axis=1)
    origin = np.where((rising >= 0) | (np.arange(n) == n - 1), np.arange(n), np.minimum(np.arange(n) + 1, n - 1))
    low = np.where(origin == np.arange(n), 0, -gaps / 2)
    high = np.where(origin == np.arange(n), np.where(np.arange(n) == n - 1, gaps, gaps / 2), 0)
    apart = old - old[origin][:, None]  # of all old values from each root's origin
    for _ in range(HALVINGS):
        at = (low + high) / 2
        with np.errstate(divide="ignore"):
            right = 1 + (squares / (apart - at[:, None])).sum(axis=1) < 0
        low, high = np.where(right, at, low), np.where(right, high, at)
    at = (low + high) / 2
    away = apart - at[:, None]  # old value of the column less new value of the row
    away[away == 0] = np.finfo(float).tiny
    # The change whose exact result these roots are makes the eigenvectors orthogonal.
    between = old[:, None] - old + np.eye(n)
    ratio = -away.T / between  # (new of the column - old of the row) / (old of the column - old of the row)
    ratio[np.arange(n), np.arange(n)] = -np.diagonal(away)
    exact = np.sqrt(np.abs(np.prod(np.abs(ratio), axis=1))) * np.sign(part)
    turn = exact / away
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, vectors[:, moved] = values.copy(), vectors[:, moved] @ turn.T
    values[moved] = old[origin] + at
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean, and the eigenvalues and eigenvectors of the summed squares around the mean, of some vectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, mean: np.ndarray, changes: np.ndarray) -> None:
        """Take in ``n`` vectors by their mean and rows whose squares sum up to theirs around it."""
        between = (mean - self.mean) * (self.n * n / (self.n + n)) ** 0.5
        for change in (between, *changes):
            self.values, self.vectors = updated(self.values, self.vectors, change)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add_vectors(self, block: np.ndarray) -> None:
        """Take in the rows of ``block``; an orthogonal factorization leaves no more rows than they have entries."""
        mean = block.mean(axis=0)
        self.add(len(block), mean, np.linalg.qr(block - mean, mode="r") if len(block) > 1 else block[:0])

    def add_spectrum(self, other: Spectrum) -> None:
        self.add(other.n, other.mean, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)


def arrays(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_list()) if len(values) else np.zeros((0, 0))


def combined(parts: DataFrame, merge: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Merge a row per task, numbered by ``part``, into one row; no task merges more than ``TOGETHER``."""
    while parts.count() > 1:
        parts = stored(parts.withColumn("part", F.floor(F.col("part") / TOGETHER).cast("int")).groupBy("part").applyInPandas(merge, parts.schema), "combined")
    return parts


def spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows' ``x``: each task updates one of its own, and these are merged."""
    def row(part: int, s: Spectrum) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [s.n], "mean": [s.mean], "values": [s.values], "vectors": [s.vectors.ravel()]})

    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, part = Spectrum.empty(size), 0
        for frame in frames:
            for first in range(0, len(frame), BLOCK):
                own.add_vectors(arrays(frame["x"].iloc[first:first + BLOCK]).astype(float) - OFFSET)
                part = int(frame["part"].iloc[0])
        if own.n:
            yield row(part, own)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        total = Spectrum.empty(size)
        for r in rows.sort_values("n").itertuples():
            total.add_spectrum(Spectrum(r.n, r.mean, r.values, r.vectors.reshape(size, size)))
        return row(int(rows["part"].iloc[0]), total)

    parts = stored(vectors.select("x", F.spark_partition_id().alias("part"))
                   .mapInPandas(follow, "part int, n long, mean array<double>, values array<double>, vectors array<double>"), "spectra")
    r = combined(parts, merge).first()
    return Spectrum(r["n"], np.array(r["mean"]), np.array(r["values"]), np.array(r["vectors"]).reshape(size, size))


def covariance(vectors: DataFrame, centre: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """The covariance of all rows' ``x`` in ``basis``, summed up by the tasks around the true mean."""
    width = basis.shape[1]

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, part = np.zeros((width, width)), 0
        for frame in frames:
            for first in range(0, len(frame), BLOCK):
                seen = (arrays(frame["x"].iloc[first:first + BLOCK]) - OFFSET - centre) @ basis
                total += seen.T @ seen
                part = int(frame["part"].iloc[0])
        yield pd.DataFrame({"part": [part], "sums": [total.ravel()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "sums": [arrays(rows["sums"]).sum(axis=0)]})

    parts = stored(vectors.select("x", F.spark_partition_id().alias("part")).mapInPandas(sums, "part int, sums array<double>"), "covariances")
    return np.array(combined(parts, merge).first()["sums"]).reshape(width, width) / n


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors on their ``components`` strongest directions, each scaled to variance 1.

    Each entry c of ``embedding`` counts as x = floor(64 c) + 1,000,000, and
    equal vectors count once in all statistics.  Each task keeps a spectrum of
    its vectors by rank-one updates, the spectra are merged in the same way, and
    a last pass over all vectors refines the result (Rayleigh-Ritz).

    Returns a row per vector and component: vec_id, component (1: strongest), n
    (distinct vectors), deviation (squared distance from the mean, times n
    squared; null beyond 64 bits), whitened, explained (share of the variance)
    and identity_error (how far the covariance of ``whitened`` is from the
    identity).

    Vectors that are null or empty or hold null or non-finite entries have no
    rows, nor have those of another length than most.  Directions without
    variance are left out, so a single distinct vector has no rows.  Repeated
    rows stay; other columns are ignored.
    """
    spark = embeddings.sparkSession
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(usable & (F.size("embedding") > 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")

    def totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"sums": [(arrays(frame["x"]) - OFFSET).sum(axis=0)]})

    sums = np.array([int(r["total"]) for r in distinct.mapInPandas(totals, "sums array<long>").select(F.posexplode("sums")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()], object)
    n = distinct.count()
    centre = np.array([s / n for s in sums], float)

    basis = np.linalg.qr(spectrum(distinct, size).vectors)[0]
    values, turn = np.linalg.eigh(covariance(distinct, centre, basis, n))
    vectors = basis @ turn
    total = float(values.sum())
    best = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > size * np.finfo(float).eps * total]
    if not best:
        return spark.createDataFrame([], schema)
    scaled = vectors[:, best] / np.sqrt(values[best])
    explained = values[best] / total
    error = float(np.abs(covariance(distinct, centre, scaled, n) - np.eye(len(best))).max())

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), BLOCK):
                some = frame.iloc[first:first + BLOCK]
                x = arrays(some["x"]) - OFFSET
                farthest = n * int(np.abs(x).max()) + max(map(abs, sums))
                number = np.int64 if farthest ** 2 * size < 2 ** 63 else object
                squares = ((x.astype(number) * n - sums.astype(number)) ** 2).sum(axis=1)
                yield pd.DataFrame({"vec_id": some["vec_id"], "deviation": pd.array([int(d) if d < 2 ** 63 else None for d in squares], "Int64"),
                                    "whitened": list((x - centre) @ scaled)})

    found = rows.mapInPandas(project, "vec_id long, deviation long, whitened array<double>")
    shares = F.array(*[F.lit(float(e)) for e in explained])
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
            .select("vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 strongest directions."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
