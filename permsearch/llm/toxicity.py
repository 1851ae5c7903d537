"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import slices, text_or_empty

WORD = re.compile(r"[^\W\d_]+")
#: Hash buckets of the terms.
BUCKETS = 1 << 20
#: Labelled texts that a model is fitted on at most, chosen by a hash of their id.
MOST_TEXTS = 10_000
#: Terms found in fewer of those texts have no weight.
LEAST_TEXTS = 6
#: Texts seen while fitting, each several times if there are fewer.
SEEN = 40_000
FACTORS, BATCH, RATE = 8, 256, 0.02
#: What a term's weight and its vector must be worth to differ from zero.
LEAST_WEIGHT, LEAST_VECTOR = 2e-3, 3e-3


class Terms:
    """Hashed terms of texts: each word and its first letters, so that inflected forms share a term."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def of(self, text: str) -> np.ndarray:
        words = set(WORD.findall(text.lower()))
        if len(self.known) > 300_000:
            self.known.clear()
        for word in words.difference(self.known):
            terms = {word} | {f"{word[:n]}*" for n in range(3, 9) if len(word) > n}
            self.known[word] = np.array([zlib.crc32(t.encode()) % BUCKETS for t in sorted(terms)], np.int32).tobytes()
        return np.unique(np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32))


@dataclass
class FactorizationMachine:
    """Bias, a weight per term, and a vector per term whose products weigh pairs of terms."""

    column: np.ndarray  # of each bucket; 0 for terms without a weight
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of the positive class for each text's terms."""
        columns = [c[c > 0] for c in (self.column[t] for t in texts)]
        row = np.repeat(np.arange(len(texts)), [len(c) for c in columns])
        return 1 / (1 + np.exp(-self.sums(row, np.concatenate([*columns, np.zeros(0, int)]).astype(int), len(texts))[0]))

    def sums(self, row: np.ndarray, column: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """The machine's value for each row, and each row's summed vectors."""
        vectors = self.vectors[column]
        together = np.stack([np.bincount(row, v, rows) for v in vectors.T], axis=1)
        alone = np.bincount(row, (vectors ** 2).sum(axis=1), rows)
        value = self.bias + np.bincount(row, self.weights[column], rows) + ((together ** 2).sum(axis=1) - alone) / 2
        return np.clip(value, -30, 30), together

    def compact(self) -> FactorizationMachine:
        """The same machine without terms that count nothing."""
        stays = (self.weights != 0) | self.vectors.any(axis=1)
        stays[0] = True
        number = np.where(stays, np.cumsum(stays) - 1, 0).astype(np.int32)
        return FactorizationMachine(number[self.column], self.bias, self.weights[stays], self.vectors[stays])


def term_counts(texts: list[np.ndarray]) -> np.ndarray:
    """In how many texts each bucket's terms occur."""
    found = np.zeros(BUCKETS, np.int64)
    for first in range(0, len(texts), 500):
        found += np.bincount(np.concatenate(texts[first:first + 500]), minlength=BUCKETS)
    return found


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> FactorizationMachine:
    """Fit by logistic loss with adaptive steps; without both classes every text gets the share of ones.

    All frequent terms take part, those too that look ordinary alone, as a pair
    of them may not.  After each step weights and vectors shrink by a fixed
    amount, down to zero, so that only terms that keep telling something count.
    """
    share = float(np.clip(labels.mean() if len(labels) else 0, 1e-3, 1 - 1e-3))
    frequent = np.flatnonzero(term_counts(texts) >= LEAST_TEXTS)
    column = np.zeros(BUCKETS, np.int32)
    column[frequent] = np.arange(1, len(frequent) + 1)
    random = np.random.default_rng(seed)
    model = FactorizationMachine(column, float(np.log(share / (1 - share))), np.zeros(len(frequent) + 1),
                                 random.normal(0, 0.005, (len(frequent) + 1, FACTORS)))
    if len(set(labels.tolist())) < 2:
        model.vectors[:] = 0
        return model
    columns = [c[c > 0] for c in (column[t] for t in texts)]
    squares_w, squares_v = np.full(len(model.weights), 1e-6), np.full(len(model.weights), 1e-6)
    for _ in range(max(2, SEEN // len(columns))):
        for some in np.array_split(random.permutation(len(columns)), -(-len(columns) // BATCH)):
            row = np.repeat(np.arange(len(some)), [len(columns[k]) for k in some])
            if not len(row):
                continue
            at = np.concatenate([columns[k] for k in some])
            value, together = model.sums(row, at, len(some))
            error = 1 / (1 + np.exp(-value)) - labels[some]
            model.bias -= RATE * error.mean()
            own, own_at = np.unique(at, return_inverse=True)
            step_w = np.bincount(own_at, error[row]) / len(some)
            pulls = error[row, None] * (together[row] - model.vectors[at])
            step_v = np.stack([np.bincount(own_at, p) for p in pulls.T], axis=1) / len(some)
            squares_w[own] += step_w ** 2
            squares_v[own] += (step_v ** 2).mean(axis=1)
            rate_w, rate_v = 5 * RATE / np.sqrt(squares_w[own]), RATE / np.sqrt(squares_v[own])
            weights, vectors = model.weights[own] - rate_w * step_w, model.vectors[own] - rate_v[:, None] * step_v
            model.weights[own] = np.sign(weights) * np.maximum(np.abs(weights) - rate_w * LEAST_WEIGHT, 0)
            lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
            model.vectors[own] = vectors * np.maximum(1 - rate_v * LEAST_VECTOR / lengths, 0)[:, None]
    return model.compact()


def train(labelled: DataFrame, most: int = MOST_TEXTS) -> FactorizationMachine:
    """Fit a machine on ``text`` and ``label`` (0 or 1) of up to ``most`` rows, those with the smallest hash of ``doc_id``.

    Rows without a label are left out.  One task fits the machine on these
    texts, whose number is bounded; the driver receives the machine only.
    """
    def fitted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, texts, labels = Terms(), [], []
        for some in slices(frames, "text"):
            texts += map(known.of, some["text"])
            labels += some["label"].tolist()
        known.known.clear()
        yield pd.DataFrame({"machine": [pickle.dumps(fit(texts, np.array(labels, float)))]})

    chosen = (labelled.where("label is not null").select("doc_id", text_or_empty().alias("text"), F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(most))
    rows = chosen.coalesce(1).mapInPandas(fitted, "machine binary").collect()
    return pickle.loads(rows[0]["machine"]) if rows else fit([], np.zeros(0))


def score(documents: DataFrame, model: FactorizationMachine, name: str = "toxicity") -> DataFrame:
    """Add the column ``name`` (0 to 1) to each row, from its whole ``text``; null counts as empty.

    A column already named so is replaced.
    """
    kept = documents.drop(name)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by BUCKETS

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Terms()
        for some in slices(frames, "text"):
            yield some.assign(**{name: shared.value.scores([known.of(t or "") for t in some["text"]])})

    return kept.mapInPandas(scored, kept.withColumn(name, F.lit(0.0)).schema)


def held_out() -> Column:
    """Documents that no model learns from, a quarter of all."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def train_on_labels(documents: DataFrame, labels: DataFrame, most: int = MOST_TEXTS) -> FactorizationMachine:
    """Fit a machine on up to ``most`` labelled documents that aren't held out.

    They are chosen by their ids, so that no other text is moved.  A document
    with several labels is toxic if one of them says so.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label")).where(~held_out())
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return train(documents.select("doc_id", "text").join(chosen, "doc_id"), most)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one that scores 0.3 or more is predicted to be toxic."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_on_labels(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
