"""Byte-level BPE token ids of whole texts, and the bytes that ids stand for."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import slices, text_or_empty

# The split pattern that belongs to the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WHOLE = r"(?s).+"

#: Longer texts are encoded in parts of about so many characters.
LONG = 200_000
# A single space between two solid characters always starts a match of PATTERN.
SAFE = re.compile(r"(?<=[\S\x1c-\x1f]) (?=[\S\x1c-\x1f])")
# PATTERN steps back through white space character by character, which the library can't do for about a million of them.
WHITE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def byte_values() -> dict[str, int]:
    """The byte behind each character of a JSON vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, got the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a ``.tiktoken`` rank file or a ``tokenizers`` JSON file of byte-level BPE."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    values, special = byte_values(), {t["content"] for t in content["added_tokens"]}
    return {bytes(values[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=4)
def encoding(path: str, pattern: str = PATTERN):
    """The encoder of a vocabulary file, once per worker process."""
    import tiktoken

    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={})


def parts(text: str, long: int = LONG) -> Iterator[tuple[str, str]]:
    """``text`` in parts that encode on their own to the ids of the whole, each with the pattern that splits it.

    A long run of white space is one match of PATTERN, but for its last
    character if something follows.
    """
    first = 0
    for run in [*WHITE.finditer(text), None]:
        last = run.start() if run else len(text)
        while last - first > long and (cut := SAFE.search(text, first + long, last)):
            yield text[first:cut.start()], PATTERN
            first = cut.start()
        yield text[first:last], PATTERN
        if run:
            first = run.end() - (run.end() < len(text))
            yield text[last:first], WHOLE


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of one text as unsigned 32-bit integers; special tokens are ordinary text."""
    found = [encoding(vocabulary, pattern).encode_to_numpy(part, disallowed_special=()) for part, pattern in parts(text)]
    return found[0] if len(found) == 1 else np.concatenate(found)


def encode_texts(texts: DataFrame, rank_file: str) -> DataFrame:
    """Add ``token_ids`` to each row: its ``text``'s ids as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  Texts of any length are encoded
    whole, in parts.  All other columns stay; one already named ``token_ids`` is replaced.  ``rank_file`` must exist on every
    machine.
    """
    kept = texts.drop("token_ids")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in slices(frames, "text"):
            yield some.assign(token_ids=[token_ids(t or "", rank_file).astype("<u4").tobytes() for t in some["text"]])

    return kept.mapInPandas(encode, kept.withColumn("token_ids", F.lit(b"")).schema)


def decode_ids(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded`` to each row: the bytes that its ``token_ids`` stand for (null: none)."""
    kept = tokens.drop("decoded")

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        back = encoding(rank_file).decode_bytes
        for frame in frames:
            for first in range(0, len(frame), 2_000):
                some = frame.iloc[first:first + 2_000]
                yield some.assign(decoded=[back(np.frombuffer(ids or b"", "<u4").tolist()) for ids in some["token_ids"]])

    return kept.mapInPandas(decode, kept.withColumn("decoded", F.lit(b"")).schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; digests let both be compared with another encoder's."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", text_or_empty().alias("text"))
    tokens = encode_texts(documents, ranks).drop("text")
    return decode_ids(tokens, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
