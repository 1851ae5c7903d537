"""Secrets in texts: fixed formats, and values behind credential words that are hard to guess."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import slices, text_or_empty

#: The kinds of span, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "value")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# What else introduces a credential, and its value up to a space, quote or bracket.
CONTEXT = re.compile(r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|bearer)\b"""
                     r"""["']?\x20*(?:[:=]|=>|\x20is\x20)\x20*["']?([^\s"'<>()\[\]{}]{6,})""", re.ASCII | re.IGNORECASE)

#: Values that take at least 2 to the power of so many guesses are secrets.
HARD = 40.0

KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEYS = {key: (x, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row)}
LOOKALIKES = str.maketrans("01345@$!7", "oleasasit")
DATE = re.compile(r"(?=((?:19|20)\d\d([-/.]?)\d{1,2}\2\d{1,2}|\d{1,2}([-/.]?)\d{1,2}\3(?:19|20)\d\d))")
YEAR = re.compile(r"(?=((?:19|20)\d\d))")
DATE_BITS, YEAR_BITS = math.log2(365 * 200), math.log2(200)
LONGEST_WORD, LONGEST_PERIOD = 24, 8
JOINTS, JOINT_BITS = "-_./:+ ", 3.0  # what usually stands between words


@lru_cache(maxsize=2)
def ranked_words(vocabulary: str) -> dict[str, float]:
    """log2 of each word's rank among the whole words of a BPE vocabulary with word ends, which lists frequent ones first."""
    with open(vocabulary, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    words = [t[:-4] for t in sorted(tokens, key=tokens.get) if t.endswith("</w>") and len(t) > 6 and t[:-4].isalpha()]
    return {word: math.log2(k + 2) for k, word in enumerate(words)}


def steps(a: str, b: str) -> set[tuple]:
    """The ways from one character to the next: to a neighbour on the keyboard, and in the order of characters."""
    found = {("order", ord(b) - ord(a))} if abs(ord(b) - ord(a)) == 1 else set()
    if a in KEYS and b in KEYS:
        way = (KEYS[b][0] - KEYS[a][0], KEYS[b][1] - KEYS[a][1])
        if max(map(abs, way)) == 1:
            found.add(way)
    return found


def guess_bits(value: str, words: dict[str, float]) -> float:
    """log2 of the guesses that ``value`` takes, cut into spans so that they are as few as possible.

    A span is a word (also capitalised, or with look-alike characters), a date
    or year, a repetition of what stands before it, a walk on the keyboard, or
    characters tried one by one.  The work grows with the length of ``value``.
    """
    lower = value.lower()
    plain = lower.translate(LOOKALIKES)
    each = math.log2(sum(size for size, found in ((10, r"[0-9]"), (26, r"[a-z]"), (26, r"[A-Z]"), (33, r"[^0-9A-Za-z]")) if re.search(found, value)) or 1)
    dates: dict[int, list[tuple[int, float]]] = {}
    for pattern, bits in ((DATE, DATE_BITS), (YEAR, YEAR_BITS)):
        for m in pattern.finditer(value):
            dates.setdefault(m.end(1), []).append((m.start(1), bits))

    best = [0.0]
    repeats = [math.inf] * (LONGEST_PERIOD + 1)
    walk, ways = math.inf, set()
    for end in range(1, len(value) + 1):
        fewest = best[end - 1] + (JOINT_BITS if value[end - 1] in JOINTS else each)
        for first in range(max(0, end - LONGEST_WORD), end - 2):
            for form in {lower[first:end], plain[first:end]}:
                if (rank := words.get(form)) is not None:
                    written = value[first:end]
                    capitals = 0 if written == lower[first:end] else 1 if written.istitle() or written.isupper() else len(form)
                    changed = sum(a != b for a, b in zip(form, lower[first:end]))
                    fewest = min(fewest, best[first] + 1 + rank + capitals + changed)
        for first, bits in dates.get(end, ()):
            fewest = min(fewest, best[first] + 1 + bits)
        for period in range(1, min(LONGEST_PERIOD, end - 1) + 1):
            same = lower[end - 1] == lower[end - 1 - period]
            repeats[period] = min(repeats[period], best[end - 1] + 1 + math.log2(2 * period)) + 0.25 if same else math.inf
            fewest = min(fewest, repeats[period])
        if end > 1:
            new = steps(lower[end - 2], lower[end - 1])
            turn = 0.25 if new & ways else 3
            walk = min(walk + turn, best[end - 2] + 1 + math.log2(len(KEYS)) + 3) if new else math.inf
            ways = new & ways or new
            fewest = min(fewest, walk)
        best.append(fewest)
    return best[-1]


def secret_spans(text: str, words: dict[str, float], hard: float = HARD) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every secret in ``text``, in order, in code points."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if found := [m.span(1) for m in CONTEXT.finditer(text)]:
        assigned = {end for _, kind, end in spans if kind == 0}
        spans += [(first, 3, end) for first, end in found if end not in assigned and guess_bits(text[first:end], words) >= hard]
    return sorted(spans)


def find_secrets(documents: DataFrame, vocabulary: str, hard: float = HARD) -> DataFrame:
    """Add ``secrets`` to each row: kind, start and end (code points, end exclusive) of every secret in its whole ``text``.

    ``assign`` is a credential word with a value of 12 characters or more,
    ``access`` an access key id, ``hex`` a run of 16 or more hexadecimal digits.
    ``value`` is any other value behind a credential word that takes 2 to the
    power of ``hard`` guesses; placeholders and plain words take fewer.
    ``vocabulary`` ranks the words and must exist on every machine.

    A null text counts as empty and has none.  All rows and other columns stay;
    a column already named ``secrets`` is replaced.
    """
    kept = documents.drop("secrets")

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = ranked_words(vocabulary)
        for some in slices(frames, "text"):
            yield some.assign(secrets=[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t or "", words, hard)] for t in some["text"]])

    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return kept.mapInPandas(find, kept.withColumn("secrets", empty).schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the secrets of all documents stand, by kind; no secret itself is returned."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", text_or_empty().alias("text"))
    found = find_secrets(documents, vocabulary)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS[:3]),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "value")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
