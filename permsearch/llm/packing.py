"""Pack documents into sequences of a fixed number of tokens, by a configuration linear program."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permsearch.llm.byte_bpe import token_ids
from permsearch.llm.common import slices, stored, text_or_empty

#: Rounds of the multiplicative weights method, and how fast its weights fall.
ROUNDS, STEP = 120, 0.1


def cut_documents(documents: DataFrame, vocabulary: str, end_id: int, capacity: int, keep_ids: bool = True) -> DataFrame:
    """Encode each ``text``, append ``end_id`` and cut what is longer than ``capacity`` into pieces.

    Returns doc_id, piece, start, length, ids_crc32 and, with ``keep_ids``,
    token_ids (little-endian unsigned 32-bit integers).  All pieces of a cut
    document are full but the first.  A null text is empty and yields the end
    id alone; repeated rows are documents of their own; other columns are
    ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", token_ids binary" * keep_ids

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in slices(frames, "text"):
            rows = []
            for doc_id, text in zip(some["doc_id"].astype("Int64"), some["text"]):
                ids = np.append(token_ids(text, vocabulary), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    data = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(data), data)[:5 + keep_ids])
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return documents.select("doc_id", text_or_empty().alias("text")).mapInPandas(cut, schema)


def best_fillings(worth: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: for each room up to ``capacity`` the largest worth of lengths in it, and the length to take first.

    ``worth[n]`` is that of length n; a first length of 0 leaves one token free.
    """
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        gains = worth[1:room + 1] + best[room - 1::-1]
        k = int(gains.argmax())
        best[room], take[room] = (gains[k], k + 1) if gains[k] > best[room - 1] else (best[room - 1], 0)
    return best, take


def fractional_plan(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """How often to use which combination of lengths, from the covering program over all combinations.

    Multiplicative weights: lengths covered less than others gain weight, and
    the knapsack prices combinations by those weights.  Each round uses, for
    every length, the best combination that holds it, if it is nearly as good
    as the best of all.
    """
    lengths = np.flatnonzero(counts)
    covered, used = np.zeros(capacity + 1), defaultdict(float)
    for _ in range(rounds):
        worth = np.zeros(capacity + 1)
        least = covered[lengths].min()
        worth[lengths] = lengths * np.exp(-(covered[lengths] - least) * 4)
        best, take = best_fillings(worth, capacity)
        held = worth[lengths] + best[capacity - lengths]
        gained, chosen = np.zeros(capacity + 1), {}
        for length in lengths[held >= (1 - STEP) * best[capacity]]:
            combination, room = [int(length)], capacity - int(length)
            while room:
                combination.append(int(take[room]))
                room -= max(1, combination[-1])
            content = Counter(n for n in combination if n)
            share = min(counts[n] / k for n, k in content.items())
            key = tuple(sorted(content.elements(), reverse=True))
            if key not in chosen:
                chosen[key] = share
                for n, k in content.items():
                    gained[n] += share * k / counts[n]
        scale = STEP / gained.max()
        covered += gained * scale
        for key, share in chosen.items():
            used[key] += share * scale
    enough = np.average(covered[lengths], weights=counts[lengths])
    return {key: share / enough for key, share in used.items()}


def sequence_plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and their numbers that hold ``counts[n]`` pieces of each length n exactly.

    The fractional plan is rounded down; what it leaves over goes, longest
    first, where it fits best, many equal sequences at a time.
    """
    left = counts.copy()
    whole: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        whole.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    groups: dict[int, list[list]] = defaultdict(list)  # by free room: [combination, number]
    if left.any():
        for key, share in sorted(fractional_plan(left, capacity).items(), key=lambda x: -x[1]):
            if n := int(min(share, *(left[k] // m for k, m in Counter(key).items()))):
                groups[capacity - sum(key)].append([key, n])
                np.subtract.at(left, list(key), n)
    free = np.zeros(capacity + 1, bool)
    free[[room for room, found in groups.items() if found]] = True
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            room = length + int(free[length:].argmax())
            if free[room]:
                group = groups[room][-1]
                fits = min(n, group[1])
                group[1] -= fits
                key = group[0]
                if not group[1]:
                    groups[room].pop()
                    free[room] = bool(groups[room])
            else:
                room, key = capacity, ()
                fits = n if 2 * length > capacity else -(-n // (capacity // length))
            groups[room - length].append([(*key, length), fits])
            free[room - length] = True
            n -= fits
    return whole + [(key, n) for found in groups.values() for key, n in found]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is 1 to ``capacity``.

    Only the number of pieces of each length reaches the driver.  The plan made
    from it says, for runs of pieces of one length, in which sequences and
    where they stand; each piece finds its own place by its number among the
    pieces of its length.  Columns already named like the new ones are
    replaced.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    line = stored(pieces.select(F.struct(*kept).alias("row"), F.col("length").cast("int").alias("n"),
                                F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "pieces")
    sizes = line.groupBy("n", "part").agg(F.count("*").alias("rows"))
    counts = np.zeros(capacity + 1, np.int64)
    for n, rows in sizes.groupBy("n").agg(F.sum("rows")).collect():  # a row per length
        counts[n] = rows

    runs, sequence, ranked = [], 0, np.zeros(capacity + 1, np.int64)
    for key, number in sequence_plan(counts, capacity):
        offset = 0
        for n in key:
            runs.append((n, ranked[n], sequence, offset))
            ranked[n] += number
            offset += n
        sequence += number
    plan = np.array(sorted(runs), np.int64).reshape(-1, 4)
    starts = (plan[:, 0] << 48) + plan[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            run = plan[np.searchsorted(starts, (frame["n"].to_numpy(np.int64) << 48) + frame["nth"].to_numpy(), side="right") - 1]
            yield frame.drop(columns=["n", "nth"]).assign(sequence_id=run[:, 2] + frame["nth"].to_numpy() - run[:, 1], offset=run[:, 3])

    before = Window.partitionBy("n").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("n", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    numbered = (line.withColumn("within", F.row_number().over(Window.partitionBy("n", "part").orderBy("place")))
                .join(first, ["n", "part"])
                .select("row.*", "n", (F.col("first") + F.col("within") - 1).alias("nth")))
    schema = numbered.drop("n", "nth").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInPandas(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as the plan finds."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_pieces(cut_documents(documents, vocabulary, end_id=0, capacity=2048, keep_ids=False), 2048)
