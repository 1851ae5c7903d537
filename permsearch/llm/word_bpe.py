"""Token ids for a ``tokenizers`` vocabulary of lower-case BPE tokens that mark the end of a word.

The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.  Texts
of Latin letters, the bulk of most corpora, take a shorter way to them: what
stands between two spaces always has the same ids, so that each distinct run of
many texts is encoded once.  The library that merges bytes fastest knows no word
ends; a space stands for each, which such vocabularies never hold otherwise.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from permsearch.llm.byte_bpe import byte_values

# Up to U+024F: letters, numbers, and white space as Unicode defines them.
LETTERS, NUMBERS, SPACES = r"a-zA-Zªµºß-öø-ɏ", r"0-9²³¹¼-¾", r"\t-\r \x85\xa0"
WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
# Anything else, and what Python alone takes for white space.
OTHER = re.compile("[^\0-\x1b\x20-ɏ]")
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Encodes lists of texts, best some ten million characters at a time."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(vocabulary)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        self.size = self.library.get_vocab_size()
        with open(vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        values, special = byte_values(), {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(values[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): k
                 for token, k in content["model"]["vocab"].items() if token not in special}
        self.ends = np.zeros(self.size, bool)
        self.ends[[k for token, k in ranks.items() if token.endswith(b" ")]] = True
        self.merged = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs of solid characters, and where each run's ids end; an empty run has none."""
        words = [[run] if run.isalpha() else WORD.findall(run) for run in runs]
        ids = self.merged.encode_to_numpy(" ".join(word for some in words for word in some) + " ", disallowed_special=())
        ends = np.append(0, np.flatnonzero(self.ends[ids]) + 1)
        return ids, ends[np.cumsum([len(some) for some in words], dtype=np.int64)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids end."""
        plain = [t.lower() if t.isascii() else unicodedata.normalize("NFC", t).lower() for t in texts]
        other = {k: np.array(self.library.encode(texts[k], add_special_tokens=False).ids, np.uint32)
                 for k, t in enumerate(plain) if (any(c in t for c in SEPARATORS) if t.isascii() else OTHER.search(t))}
        runs = pc.utf8_split_whitespace(pa.array(["" if k in other else t for k, t in enumerate(plain)], pa.string()))
        distinct = runs.values.dictionary_encode()
        found, found_ends = self.encode_runs(distinct.dictionary.to_pylist())
        found = found.astype(np.uint16 if self.size <= 1 << 16 else np.uint32)
        sizes, run = np.diff(found_ends, prepend=0).astype(np.int32), distinct.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[run]))
        place = np.arange(ends[-1], dtype=np.int32)  # of each id; then among those of the distinct runs
        place += np.repeat(((found_ends - sizes)[run] - ends[:-1]).astype(np.int32), sizes[run])
        ids, ends = found[place], ends[runs.offsets.to_numpy()]
        if other:
            parts = [other.get(k, ids[a:b]) for k, (a, b) in enumerate(zip(ends, ends[1:]))]
            return np.concatenate(parts), np.cumsum([len(part) for part in parts])
        return ids, ends[1:]


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process and vocabulary file."""
    return WordEncoder(vocabulary)
