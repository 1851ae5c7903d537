"""Documents whose word shingles are alike, found by chosen paths."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import slices, stored, text_or_empty
from permsearch.llm.links import cells, components, countable, each_cell, linked, shared

SKETCH = 64  # sampled tokens that stand for a set
SMALL = 200  # buckets up to this size are compared at once
DEPTH = 3  # splits at most; larger buckets left then are compared block by block
BLOCK = 700

random = np.random.default_rng(5)
MULTIPLY = random.integers(1, 2 ** 32, (SKETCH, 1), np.uint32) | np.uint32(1)
ADD = random.integers(0, 2 ** 32, (SKETCH, 1), np.uint32)
WEIGH = random.integers(1, 2 ** 63, 64, np.uint64) | np.uint64(1)


class Shingles:
    """Hashed runs of words of a text."""

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def of(self, text: str) -> np.ndarray:
        """Distinct 64-bit hashes, ascending; a text of fewer words is one shingle, one without words has none."""
        from xxhash import xxh3_64_intdigest

        words = text.lower().split()
        if len(self.known) > 1_000_000:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        run = min(self.words, len(words))
        total = np.zeros(len(words) - run + 1 if run else 0, np.uint64)
        for k in range(run):
            total += hashes[k:k + len(total)] * WEIGH[k]
        total = (total ^ total >> np.uint64(32)) * WEIGH[-1]
        return np.unique(total ^ total >> np.uint64(29))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest of a set's hashes under each of SKETCH hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([(short[k:k + 4096] * MULTIPLY + ADD).min(axis=1) for k in range(0, len(short), 4096)], axis=0)


def runs_needed(least: float, recall: float) -> int:
    """Repetitions after which a pair of similarity ``least`` met with probability ``recall``, even at full depth."""
    met = 1.0
    for _ in range(DEPTH):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def children(node: Column, least: float) -> Column:
    """The buckets below ``node`` for a set's ``sketch``: one per token that the node samples, 1 / ``least`` on average."""
    chosen = F.filter(F.sequence(F.lit(0), F.lit(SKETCH - 1)),
                      lambda k: F.pmod(F.xxhash64(node, k), F.lit(1 << 20)) < int((1 << 20) / least / SKETCH))
    return F.transform(chosen, lambda k: F.xxhash64(node, k, F.get("sketch", k)))


def similar_documents(documents: DataFrame, words: int = 5, least: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``least`` or more.

    Chosen-path join: each run splits the sets by sampled tokens that they
    share, again and again until a bucket is small, and compares what is left.
    Sketches settle clearly different pairs; the rest is compared by all
    shingles.  Texts with equal shingles stand for each other.

    Returns doc_id, text_hash (xxhash64 of the text, which tells rows that share
    an id apart), n_links (documents linked directly), class_id (the smallest
    doc_id reachable by links) and kept (whether that is its own).  Case and
    white space don't count.  A text of fewer words is one shingle; texts
    without words, null ones among them, link with nothing.  Repeated rows are
    documents of their own; other columns are ignored.
    """
    def sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(words)
        for some in slices(frames, "text"):
            sets = [shingles.of(t) for t in some["text"]]
            yield some.drop(columns="text").assign(
                id=pd.array([int(np.bitwise_xor.reduce(s * WEIGH[5] ^ s >> np.uint64(7)).view(np.int64)) if len(s) else None for s in sets], "Int64"),
                sketch=[sketch(s).view(np.int32) if len(s) else None for s in sets])

    source = documents.select("doc_id", text_or_empty().alias("text"))
    own = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    members = stored(source.withColumn("text_hash", F.xxhash64("text")).mapInPandas(
        sketched, "doc_id long, text_hash long, id long, sketch array<int>"), "sketches")
    sets = members.where("id is not null").groupBy("id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("own"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"))
    sets = stored(sets, "shingle_sets")

    roots = F.transform(F.sequence(F.lit(1), F.lit(runs_needed(least, recall))), lambda r: children(r.cast("long"), least))
    entries, leaves = sets.select("id", F.explode(F.flatten(roots)).alias("bucket")), None
    for depth in range(1, DEPTH + 1):
        sizes = entries.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
        entries = stored(entries.join(sizes, "bucket"), "buckets")
        done = entries if depth == DEPTH else entries.where(F.col("rows") <= SMALL)
        leaves = done.select("bucket", "id") if leaves is None else leaves.union(done.select("bucket", "id"))
        entries = (entries.where(F.col("rows") > SMALL).join(sets.select("id", "sketch"), "id")
                   .select("id", F.explode(children(F.col("bucket"), least)).alias("bucket")))
    buckets = leaves.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))  # a few per run

    def screened(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enough = SKETCH * (least - 4 * math.sqrt(least * (1 - least) / SKETCH))
        for cell in each_cell(frames):
            tokens = np.stack(cell["sketch"].to_list())
            alike = np.zeros((len(cell), len(cell)), np.uint8)
            for token in tokens.T:
                alike += token[:, None] == token
            np.fill_diagonal(alike, 0)
            if (alike >= enough).any():
                some = (countable(cell, cell["buckets"].to_list()) & (alike >= enough)).any(axis=1)
                if some.any():
                    yield cell[some].drop(columns="sketch")

    kept = "bucket long, id long, copies long, buckets array<long>, own struct<doc_id:long,text_hash:long>, side int, cell long, alone boolean"
    entries = leaves.join(buckets, "id").join(sets.select("id", "copies", "own", "sketch"), "id")
    candidates = stored(cells(entries, BLOCK).mapInPandas(
        lambda frames: (f[[c.split()[0] for c in kept.split(", ")]] for f in screened(frames)), kept), "candidates")

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(words)
        for cell in each_cell(frames):
            cell = cell.drop_duplicates("id")
            found = [shingles.of(t) for t in cell["text"]]
            size = np.array([len(s) for s in found], np.float64)
            both = shared(np.repeat(np.arange(len(cell)), size.astype(int)), np.concatenate(found), len(cell)).astype(np.float64)
            pairs = both >= least * (size[:, None] + size - both) - 1e-9
            if (pairs := pairs & countable(cell, cell["buckets"].to_list())).any():
                yield linked(cell, pairs)

    texts = source.select("text", F.coalesce("doc_id", F.lit(-1)).alias("d"), own["text_hash"].alias("h"))
    wanted = candidates.withColumns({"d": F.coalesce("own.doc_id", F.lit(-1)), "h": F.col("own.text_hash")}).drop("own")
    found = stored(wanted.join(texts, ["d", "h"]).drop("d", "h").repartition("cell").sortWithinPartitions("cell", "id")
                   .mapInPandas(compared, "id long, links long, reached long"), "document_links")

    groups = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "id")
    each = sets.select("id", "copies", "doc_id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = each.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = each.join(smallest, "component").join(links, "id", "left").select(
        "id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (members.select("doc_id", "text_hash", "id").join(known, "id", "left")
            .select("doc_id", "text_hash", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal documents: five-word shingles, similarity of 0.8 or more."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_hash")
