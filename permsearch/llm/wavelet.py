"""Token ids in wavelet matrices: compressed shards that answer access, count and position queries."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permsearch.llm.common import slices, stored, text_or_empty
from permsearch.llm.word_bpe import word_encoder

BLOCK = 512  # bits between two stored ranks
#: A shard is closed once it holds so many tokens; one longer document makes a longer shard.
SHARD_TOKENS = 1_000_000


class WaveletMatrix:
    """A sequence of unsigned integers as one bit plane per binary digit, highest first.

    Each plane is in the order that the planes above leave: zeros first, then
    ones.  ``ranks`` holds the ones before every block of a plane, so that a
    rank takes one stored number and the bits of one block, and a select a
    search of these numbers and the bits of one block.
    """

    def __init__(self, planes: list[np.ndarray], ranks: list[np.ndarray], length: int):
        self.planes, self.ranks, self.length = planes, ranks, length  # packed bits

    @classmethod
    def build(cls, values: np.ndarray, digits: int) -> WaveletMatrix:
        planes, ranks, rest = [], [], values.astype(np.uint16 if digits <= 16 else np.uint32, copy=False)
        blocks = -(-len(values) // BLOCK)
        for digit in reversed(range(digits)):
            ones = (rest & rest.dtype.type(1 << digit)) != 0
            planes.append(np.packbits(ones))
            padded = np.zeros(blocks * BLOCK // 8, np.uint8)
            padded[:len(planes[-1])] = planes[-1]
            ranks.append(np.append(0, np.cumsum(np.bitwise_count(padded).reshape(blocks, -1).sum(axis=1, dtype=np.int64))).astype("<u4"))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(planes, ranks, len(values))

    def rank(self, plane: int, at: int) -> int:
        """Ones in the first ``at`` bits of a plane."""
        block = at // BLOCK
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8:(at + 7) // 8])[:at - block * BLOCK]
        return int(self.ranks[plane][block]) + int(bits.sum())

    def select(self, plane: int, bit: int, nth: int) -> int:
        """Where the bit ``nth`` (from 0) of those equal to ``bit`` stands in a plane."""
        before = self.ranks[plane].astype(np.int64)
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.length) - before
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8:(block + 1) * BLOCK // 8])[:self.length - block * BLOCK]
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def access(self, at: int) -> int:
        """The value at position ``at``."""
        value = 0
        for k, plane in enumerate(self.planes):
            bit, ones = plane[at // 8] >> 7 - at % 8 & 1, self.rank(k, at)
            at = self.length - int(self.ranks[k][-1]) + ones if bit else at - ones
            value = value * 2 + int(bit)
        return value

    def span(self, value: int, before: int) -> tuple[int, int]:
        """Where the copies of ``value`` among the first ``before`` values stand below the last plane."""
        first, last = 0, before
        for k in range(len(self.planes)):
            a, b = self.rank(k, first), self.rank(k, last)
            if value >> len(self.planes) - 1 - k & 1:
                zeros = self.length - int(self.ranks[k][-1])
                first, last = zeros + a, zeros + b
            else:
                first, last = first - a, last - b
        return first, last

    def count(self, value: int, before: int | None = None) -> int:
        """Copies of ``value`` among the first ``before`` values, or in all."""
        first, last = self.span(value, self.length if before is None else before)
        return last - first

    def position(self, value: int, nth: int) -> int:
        """Where the copy ``nth`` (from 0) of ``value`` stands."""
        at = self.span(value, self.length)[0] + nth
        for k in reversed(range(len(self.planes))):
            bit = value >> len(self.planes) - 1 - k & 1
            at = self.select(k, bit, at - (self.length - int(self.ranks[k][-1])) * bit)
        return at

    def positions(self, value: int) -> np.ndarray:
        """Every position of ``value``, ascending."""
        return np.array([self.position(value, k) for k in range(self.count(value))], np.int64)

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        number = np.uint16 if len(self.planes) <= 16 else np.uint32
        rest = np.zeros(self.length, number)
        for k in reversed(range(len(self.planes))):
            ones, zeros = np.unpackbits(self.planes[k], count=self.length).astype(bool), self.length - int(self.ranks[k][-1])
            above = np.empty_like(rest)
            above[~ones], above[ones] = rest[:zeros], rest[zeros:] | number(1 << len(self.planes) - 1 - k)
            rest = above
        return rest.astype(np.uint32)

    def to_bytes(self) -> bytes:
        return struct.pack("<QB", self.length, len(self.planes)) + b"".join(a.tobytes() for both in zip(self.planes, self.ranks) for a in both)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, digits = struct.unpack_from("<QB", data)
        size, blocks = -(-length // 8), -(-length // BLOCK) + 1
        starts = [9 + k * (size + 4 * blocks) for k in range(digits)]
        return cls([np.frombuffer(data, np.uint8, size, at) for at in starts], [np.frombuffer(data, "<u4", blocks, at + size) for at in starts], length)


def write_shards(documents: DataFrame, vocabulary: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``text``, append ``end_id`` to each document, and store the ids in ascending doc_id order.

    Returns the stored shards: part and shard give their order, before the ids
    in earlier shards of the part, doc_ids and lengths their documents, and
    ``matrix`` the wavelet matrix of all their ids.  Documents are never split.  A null text is empty and yields the end
    id alone; null ids sort first; of equal ids any may come first; other
    columns are ignored.  Without documents there are no shards.
    """
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        digits = max(encoder.size - 1, end_id).bit_length()
        part, shard, before, doc_ids, lengths, ids, size = None, 0, 0, [], [], [], 0

        def closed() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "shard": [shard], "before": [before], "doc_ids": [doc_ids], "lengths": [lengths],
                                 "matrix": [WaveletMatrix.build(np.concatenate(ids), digits).to_bytes()]})

        for some in slices(frames, "text", 24_000_000):
            part = int(some["part"].iloc[0])
            found, ends = encoder.encode(some["text"].tolist())
            found, ends = np.insert(found, ends, end_id), np.append(0, ends + np.arange(1, len(ends) + 1))
            first, own = 0, [None if d is None else int(d) for d in some["doc_id"].astype(object).where(some["doc_id"].notna(), None)]
            while first < len(some):
                last = min(len(some), int(np.searchsorted(ends, ends[first] + shard_tokens - size)))
                doc_ids += own[first:last]
                lengths += np.diff(ends[first:last + 1]).tolist()
                ids.append(found[ends[first]:ends[last]])
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield closed()
                    shard, before, doc_ids, lengths, ids, size = shard + 1, before + size, [], [], [], 0
                first = last
        if ids:
            yield closed()

    line = (documents.select("doc_id", text_or_empty().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .withColumn("part", F.spark_partition_id()))
    return stored(line.mapInPandas(build, "part int, shard int, before long, doc_ids array<long>, lengths array<long>, matrix binary"),
                  "token_shards")


def with_starts(shards: DataFrame) -> DataFrame:
    """Add ``first``, the ids in all earlier shards; the matrices stay where they are."""
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per writing task
    parts = shards.groupBy("part").agg(F.sum(size).alias("size")).select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("parts_before"))
    return shards.join(F.broadcast(parts), "part").withColumn("first", F.col("parts_before") + F.col("before"))


def read_documents(shards: DataFrame, keep_ids: bool = True) -> DataFrame:
    """One row per document of stored shards.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32
    and, with ``keep_ids``, token_ids (little-endian unsigned 32-bit integers).
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids binary" * keep_ids

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (row for frame in frames for row in frame.itertuples()):
            ids = WaveletMatrix.from_bytes(shard.matrix).values().astype("<u4")
            ends = np.cumsum(shard.lengths)
            each = [ids[b - n:b] for b, n in zip(ends, shard.lengths)]
            found = pd.DataFrame({"doc_id": pd.array(shard.doc_ids, "Int64") if None in shard.doc_ids else shard.doc_ids,
                                  "start": shard.first + ends - shard.lengths, "n_tokens": shard.lengths, "ids_crc32": list(map(zlib.crc32, each))})
            yield found.assign(token_ids=[part.tobytes() for part in each]) if keep_ids else found

    return with_starts(shards).mapInPandas(read, schema)


def find_token(shards: DataFrame, token_id: int) -> DataFrame:
    """Where a token occurs: doc_id and position within the document, found without decoding any shard."""
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (row for frame in frames for row in frame.itertuples()):
            found, ends = WaveletMatrix.from_bytes(shard.matrix).positions(token_id), np.cumsum(shard.lengths)
            document = np.searchsorted(ends, found, side="right")
            yield pd.DataFrame({"doc_id": pd.array([shard.doc_ids[k] for k in document], "Int64"), "position": found - (ends - shard.lengths)[document]})

    return shards.select("doc_ids", "lengths", "matrix").mapInPandas(find, "doc_id long, position long")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ids of all documents in wavelet matrices and list what the files hold."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary, end_id=1)
    return read_documents(shards, keep_ids=False)
