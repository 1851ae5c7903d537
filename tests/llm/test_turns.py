"""The conversation trie against a version that lists every prefix, on made-up chat turns."""

import hashlib
import random
import zlib

import pytest

from permsearch.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def made_up_turns():
    rng = random.Random(8)
    rows = []
    for conv in range(230):
        if conv == 100:
            continue  # the first of a hundred may be missing
        for turn in range(rng.choice([1, 1, 2, 3, 7])):
            rows.append((conv, None if turn == 0 and conv % 9 == 0 else turn, rng.choice(["user", None]), rng.choice(["hi", "", None, "yes 😀"]), "x"))
    return rows + [(k, t, "user", "same") for k in range(300, 420) for t in range(3)]


def every_prefix(rows):
    """The same nodes from a dictionary of all prefixes."""
    texts = {}
    for conv, turn, role, text, *_ in rows:
        texts.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    texts = {c: [t[2:] for t in sorted(ts)] for c, ts in texts.items()}
    members, ends = {}, {}
    for conv, own in texts.items():
        h = zlib.crc32(str(conv).encode()) % 6
        path = tuple(texts.get(conv - conv % 100, [])[:h] + own[h:])
        ends.setdefault(path, []).append(conv)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        leaves, saved = 0, (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        for child in children.get(path, []):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves or 1, saved

    return sorted((min(ids), len(path), min(members[path[:-1]]) if path else -1, len(ids), len(children.get(path, [])), *below(path),
                   hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()) for path, ids in members.items())


@pytest.mark.parametrize("shard_turns", [10_000, 60, 7])
def test_trie_equals_the_list_of_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(turns, "IDS_PER_ROW", 11)
    rows = [(*r, None)[:5] for r in made_up_turns()]
    paths = turns.with_shared_openings(turns.turn_paths(spark.createDataFrame(rows, SCHEMA)))
    got = turns.prefix_trie(paths, shard_turns).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in got) == every_prefix(rows)


def test_no_conversations_have_no_nodes(spark):
    assert turns.prefix_trie(turns.turn_paths(spark.createDataFrame([], SCHEMA))).count() == 0
