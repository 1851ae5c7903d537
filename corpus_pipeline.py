"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all that the stage before
it kept, and is written before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import stored, unused
from permsearch.llm.jaccard import similar_documents
from permsearch.llm.packing import cut_documents, pack_pieces
from permsearch.llm.pseudonyms import pseudonymize, secret_key
from permsearch.llm.toxicity import score, train_on_labels

CAPACITY = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.3 or more.

    A null text counts as empty.  Repeated rows are scored alike, so all or
    none of them stay.  Columns of any name stay as they are; an empty table
    stays empty.
    """
    model = train_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    name = unused(docs, "toxicity")
    return score(docs, model, name).where(F.col(name) < 0.3).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    Rows that repeat an id and its text count as one; documents without words
    and without an id stay.  Where an id stands for several texts, only those
    that are near copies go.  Columns of any name stay as they are; an empty
    table stays empty.
    """
    copy_id, copy_hash = unused(docs, "copy_id"), unused(docs, "copy_hash")
    dropped = similar_documents(docs).where("not kept").select(F.col("doc_id").alias(copy_id), F.col("text_hash").alias(copy_hash)).distinct()
    same = (F.col("doc_id") == F.col(copy_id)) & (F.xxhash64("text") == F.col(copy_hash))
    return docs.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text"])


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put keyed pseudonyms in place of personal data, by the session's key (see ``secret_key``).

    Only ``text`` and its length ``n_chars`` change.  A null text stays null;
    repeated rows stay and change alike; an empty table stays empty.
    """
    changed = pseudonymize(docs.select("text", F.struct("*").alias("row")), secret_key(spark))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents, as token ids, in sequences of 2,048 tokens.

    A null text counts as empty and is an end id alone; repeated rows are
    documents of their own; longer documents are cut.  Columns but doc_id and
    text are left behind; an empty table has no pieces.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(cut_documents(docs, vocabulary, end_id=0, capacity=CAPACITY), CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_stage")
    return docs
