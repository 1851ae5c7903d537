"""Document fingerprints that subtract: invertible Bloom lookup tables over paragraphs."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import slices, text_or_empty

# A paragraph ends with its line; long lines are cut behind sentences and table cells.
PARAGRAPH = re.compile(r"[^\n.!?|]+[.!?|]*")

HASHES = 3
#: Cells of a stored fingerprint; comparisons that it can't settle use larger tables.
CELLS = 30
GROWTH = 4


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Another 64-bit hash of 64-bit hashes."""
    x = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(29)


def paragraph_digests(text: str) -> np.ndarray:
    """64-bit digests of the distinct paragraphs of ``text``, ascending; outer spaces don't count."""
    from xxhash import xxh3_64_intdigest

    found = {xxh3_64_intdigest(p.strip()) for p in set(PARAGRAPH.findall(text))}
    return np.sort(np.fromiter(found, np.uint64, len(found)))


class Tables:
    """A lookup table for each of many digest sets, all with ``cells`` cells.

    A cell holds how many digests fell into it, and their exclusive or with
    that of their checks.
    """

    def __init__(self, sets: list[np.ndarray], cells: int):
        self.rows, self.cells = len(sets), cells
        self.count = np.zeros(self.rows * cells, np.int32)
        self.key, self.check = np.zeros(self.rows * cells, np.uint64), np.zeros(self.rows * cells, np.uint32)
        if sets:
            self.put(np.repeat(np.arange(self.rows), [len(s) for s in sets]), np.concatenate(sets), 1)

    def put(self, row: np.ndarray, digests: np.ndarray, times: int | np.ndarray) -> None:
        part = self.cells // HASHES
        check = mixed(digests, 99).astype(np.uint32)
        for h in range(HASHES):
            at = row * self.cells + h * part + (mixed(digests, h + 1) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, at, times)
            np.bitwise_xor.at(self.key, at, digests)
            np.bitwise_xor.at(self.check, at, check)

    def minus(self, other: Tables) -> Tables:
        difference = Tables([], self.cells)
        difference.rows, difference.count = self.rows, self.count - other.count
        difference.key, difference.check = self.key ^ other.key, self.check ^ other.check
        return difference

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out digests that are alone in a cell until none is left.

        Returns the row and value of each digest found, and for each row
        whether its table is empty now, that is, all its digests were found.
        """
        rows, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        at = np.flatnonzero(np.abs(self.count) == 1)
        while len(at := at[mixed(self.key[at], 99).astype(np.uint32) == self.check[at]]):
            pairs = np.unique(np.rec.fromarrays([at // self.cells, self.key[at], self.count[at]], names="row,key,sign"))
            self.put(pairs["row"], pairs["key"], -pairs["sign"])
            rows.append(pairs["row"])
            digests.append(pairs["key"])
            at = np.flatnonzero(np.abs(self.count) == 1)
        left = (self.count != 0) | (self.key != 0)
        return np.concatenate(rows), np.concatenate(digests), ~left.reshape(self.rows, self.cells).any(axis=1)

    def texts(self, sizes: list[int]) -> list[str]:
        """Each table in base64, behind the size of its set."""
        cells = np.rec.fromarrays([self.count.astype("<i4"), self.key.astype("<u8"), self.check.astype("<u4")]).reshape(self.rows, self.cells)
        return [base64.b64encode(n.to_bytes(4, "little") + row.tobytes()).decode() for n, row in zip(sizes, cells)]


def differing_digests(ours: list[np.ndarray], theirs: list[np.ndarray], cells: int = CELLS) -> list[np.ndarray]:
    """For each pair of digest sets, the digests that only one of them holds.

    The pair's tables are subtracted and peeled; pairs that don't come out
    empty are tried again with larger tables.
    """
    found: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(ours)
    open_pairs = np.arange(len(ours))
    while len(open_pairs):
        again = []
        for first in range(0, len(open_pairs), step := max(1, 3_000_000 // cells)):
            some = open_pairs[first:first + step]
            rows, digests, done = Tables([ours[k] for k in some], cells).minus(Tables([theirs[k] for k in some], cells)).peel()
            order = np.argsort(rows, kind="stable")
            each = np.split(digests[order], np.cumsum(np.bincount(rows, minlength=len(some)))[:-1])
            for k, digest, whole in zip(some, each, done):
                if whole:
                    found[k] = digest
                else:
                    again.append(k)
        open_pairs, cells = np.array(again, int), cells * GROWTH
    return found


def likeness(ours: list[np.ndarray], theirs: list[np.ndarray]) -> list[float]:
    """Share of the paragraphs of either text that both hold; 1 for two empty texts."""
    return [1.0 if not len(a) + len(b) else (len(a) + len(b) - len(d)) / (len(a) + len(b) + len(d))
            for a, b, d in zip(ours, theirs, differing_digests(ours, theirs))]


def with_previous(documents: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` and ``text`` in ``parts`` runs of ascending doc_id, each headed by the row before its first.

    Adds ``part`` and ``before``, true for the extra rows.  The row before the
    very first is the very last.  Only the parts' bounds reach the driver.
    Rows without an id come first.
    """
    rank = F.coalesce(F.col("doc_id"), F.lit(-(2 ** 63)))
    cuts = documents.select(F.percentile_approx(rank, [k / parts for k in range(1, parts)], 10_000)).first()[0] if parts > 1 else []
    cut = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or []))]).cast("array<long>")
    line = documents.select("doc_id", "text", F.size(F.filter(cut, lambda c: c < rank)).alias("part"))
    lasts = {r["part"]: r["last"] for r in line.groupBy("part").agg(F.max(rank).alias("last")).collect()}  # a row per part
    order = sorted(lasts)
    heads = {lasts[part]: order[(k + 1) % len(order)] for k, part in enumerate(order)}
    place = F.struct(F.col("part"), F.lit(False).alias("before"))
    if heads:
        follower = F.create_map(*[F.lit(x).cast("long") for pair in heads.items() for x in pair])
        place_of_last = F.struct(follower[rank].cast("int").alias("part"), F.lit(True).alias("before"))
        places = F.when(follower[rank].isNotNull(), F.array(place, place_of_last)).otherwise(F.array(place))
    else:
        places = F.array(place)
    return (line.select("doc_id", "text", F.explode(places).alias("place"))
            .select("doc_id", "text", "place.*").repartitionById(parts, F.col("part"))
            .sortWithinPartitions("part", F.desc("before"), "doc_id"))


def fingerprint_edits(documents: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint each text and its edited version, and compare it with that version and the next text.

    The next document is the one with the next smaller doc_id; behind the last
    comes the first.  An edited text has its last half replaced by as much of
    the start of the next text.  A null text is empty; a null id counts as the
    smallest; documents with equal ids follow each other in any order; other
    columns are ignored.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text, digests = "", np.zeros(0, np.uint64)
        for some in slices(frames, "text", 4_000_000):
            rows, whole, changed, following, edits = [], [], [], [], []
            for doc_id, own, before in zip(some["doc_id"].astype("Int64"), some["text"], some["before"]):
                own_digests = paragraph_digests(own)
                if not before:
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    rows.append((doc_id, len(own), hashlib.sha256(edited.encode()).hexdigest()))
                    whole.append(own_digests)
                    changed.append(paragraph_digests(edited))
                    following.append(digests)
                text, digests = own, own_digests
            found = pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256"])
            yield found.assign(fingerprint=Tables(whole, CELLS).texts([len(x) for x in whole]),
                               edited_fingerprint=Tables(changed, CELLS).texts([len(x) for x in changed]),
                               near_edited=likeness(whole, changed), near_next=likeness(whole, following))

    return with_previous(documents.select("doc_id", text_or_empty().alias("text")), parts).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, with how alike they are."""
    return fingerprint_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
