"""Operators for training data against brute force and round trips, on made-up rows with nulls, copies and odd columns."""

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from permsearch.llm import (byte_bpe, fingerprints, jaccard, packing, pivots, pseudonyms, sharding, toxicity, warc, wavelet,
                            word_bpe)

VOCABULARIES = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken")
BYTES = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
WORDS = os.path.join(VOCABULARIES, "word_bpe_49k.json")
LONG = " ".join(f"word{k % 977}" for k in range(30_000))
TEXTS = [None, "", "  a  b\n\n c", "İx! é é, <|endoftext|>", LONG, "one two three four five six seven", "one two three four five six seven", "short"]


@pytest.fixture
def documents(spark):
    # part, id and shard clash with names that the operators use themselves
    rows = [(k, t, 9, "x", 1) for k, t in enumerate(TEXTS)] + [(7, "short", 9, "x", 1), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, part int, id string, shard int")


def odd_texts(n=3000):
    rng = random.Random(3)
    letters = list(" \n\t\x1c　'sxé1.,Á \raİक़²½_’́̇")
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 25))) for _ in range(n)]


def test_word_ids_equal_the_library():
    encoder, texts = word_bpe.WordEncoder(WORDS), odd_texts() + TEXTS[1:]
    expected = encoder.library.encode_batch(texts, add_special_tokens=False)
    ids, ends = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, ends)][:-1] == [e.ids for e in expected] and ends[-1] == len(ids)
    assert [encoder.encode(some)[0].tolist() for some in ([], [""], [" "])] == [[], [], []]


def test_byte_ids_equal_the_library_and_decode(spark, documents):
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    for text in odd_texts(500) + TEXTS[1:]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert byte_bpe.token_ids(text, BYTES).tolist() == byte_bpe.token_ids(text, RANKS).tolist() == expected
    assert "".join(part for part, _ in byte_bpe.parts(LONG, 1000)) == LONG
    for text in ["a" + " " * 3000 + "b", "\n" * 2999, " \t" * 1500 + "1", "x" + "\u3000" * 1200 + "\x1c", " " * 1000 + "'s" + "\n" * 1001 + " 9 "]:
        assert byte_bpe.token_ids(text, BYTES).tolist() == library.encode(text, add_special_tokens=False).ids
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, RANKS), RANKS).collect()
    assert len(got) == 10 and all(bytes(r.decoded).decode() == (r.text or "") for r in got)


def test_a_million_line_ends_are_encoded(spark):
    text = "first" + "\n" * 1_200_000 + "last"
    row = byte_bpe.decode_ids(byte_bpe.encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS), RANKS).first()
    assert bytes(row.decoded).decode() == text
    ids = np.frombuffer(row.token_ids, "<u4").tolist()
    few = Tokenizer.from_file(BYTES).encode("first" + "\n" * 1_201 + "last", add_special_tokens=False).ids
    assert ids[:1] == few[:1] and ids[-2:] == few[-2:]
    assert sum(r.length for r in packing.cut_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), BYTES, 0, 2048).collect()) == len(ids) + 1


def test_wavelet_matrix_answers_and_round_trip(spark, documents):
    values = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(values, 6).to_bytes())
    assert (matrix.values() == values).all()
    assert [matrix.access(k) for k in range(0, 3000, 97)] == values[::97].tolist()
    assert matrix.count(7, 1234) == (values[:1234] == 7).sum() and matrix.count(63) == 0
    assert matrix.positions(7).tolist() == np.flatnonzero(values == 7).tolist() and matrix.positions(63).tolist() == []
    assert matrix.positions(0).tolist() == np.flatnonzero(values == 0).tolist()
    shards, library = wavelet.write_shards(documents, WORDS, 1, shard_tokens=10), word_bpe.WordEncoder(WORDS).library
    got = wavelet.read_documents(shards).orderBy("start").collect()
    assert len(got) == 10 and got[0].doc_id is None
    texts = {**dict(enumerate(TEXTS)), None: "no id"}
    at, short = 0, []
    for row in got:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(row.token_ids))
        assert row.start == at and ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        at += len(ids)
        short += [(row.doc_id, k) for k, i in enumerate(ids) if i == library.token_to_id("short</w>")]
    assert sorted(tuple(r) for r in wavelet.find_token(shards, library.token_to_id("short</w>")).collect()) == sorted(short) != []
    assert wavelet.read_documents(wavelet.write_shards(documents.limit(0), WORDS, 1)).count() == 0


def test_shards_are_contiguous_and_balanced(spark, documents):
    rows = spark.range(1000).select((999 - F.col("id")).alias("doc_id"), (F.col("id") % 50).alias("size"), F.lit(1).alias("Shard"))
    got = sharding.balanced_shards(rows, F.col("size"), ["doc_id"], 7).orderBy("doc_id").collect()
    sums = [sum(r["size"] for r in got if r["shard"] == k) for k in range(7)]
    assert max(sums) - min(sums) <= 100 and [r["shard"] for r in got] == sorted(r["shard"] for r in got)
    for k in range(7):
        assert [r["slot"] for r in got if r["shard"] == k] == list(range(sum(r["shard"] == k for r in got)))
    assert sharding.balanced_shards(documents, F.octet_length("text"), ["doc_id"], 3).count() == 10
    assert sharding.balanced_shards(documents.limit(0), F.lit(1), ["doc_id"], 3).count() == 0


def test_captures_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "COPIES", 2)
    pages = [(1, "http://a/\r\nX: y", "WARC/1.1\r\n\r\n<p>é</p>\r\n\r\n"), (2, "http://b", None), (3, None, ""), (4, "http://c", "<p>"), (5, "http://d", "<p>")]
    pages += [pages[4]] + 5 * [(6, "http://e", "six")]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    rows = {int(r.metadata["fields"]["page-id"]): r for r in captures}
    kinds = sorted((int(r.metadata["fields"]["page-id"]), r.response.kind) for r in captures)
    assert kinds == [(1, "response"), (2, "response"), (3, "revisit"), (4, "response"), (5, "revisit"), (5, "revisit"), (6, "response")] + 4 * [(6, "revisit")]
    assert bytes(rows[1].response.payload).decode() == pages[0][2] and all(r.request for r in captures)
    assert rows[5].response.payload_bytes == 3 and ":4:" in rows[5].response.refers_to
    assert {r.response.refers_to.split(":")[2] for r in captures if r.response.kind == "revisit"} == {"2", "4", "6"}
    text = b"".join(gzip.open(f).read() for f in (tmp_path / "w").glob("*.gz")).decode()
    records = text.split("WARC/1.1\r\nWARC-Type: ")[1:]
    assert len(records) == 33 and all("\r\nContent-Type: application/" in r for r in records)
    assert all(("WARC-Profile: " in r) == r.startswith("revisit") for r in records)
    warc.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_records(spark, str(tmp_path / "none")).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # made-up values
    text = "4111 1111 1111 1111 and 4111111111111111, 2024-02-29 2023-02-30, 10.1.2.3, +1 (017) 555-7713, jo@a.example.com"
    rows = spark.createDataFrame([(1, text), (2, "again 4111111111111111"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(rows, "k").collect()}
    card = got[2].split()[1]
    digits = [int(c) for c in card[::-1]]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert card in got[1] and card in got[1].replace(" ", "") and "2023-02-30" in got[1]
    assert not any(x in got[1] for x in ("4111", "2024-02-29", "10.1.2.3", "555-7713", "jo@")) and (got[3], got[4]) == (None, "")
    mixed = spark.range(600).select(pseudonyms.permuted(F.col("id"), F.lit(20), F.lit(30), "k", "t").alias("v")).collect()
    assert sorted(r.v for r in mixed) == list(range(600))


def test_fingerprints_and_differences(spark, documents):
    a, b = np.arange(1, 900, dtype=np.uint64) ** np.uint64(5), np.arange(5, 903, dtype=np.uint64) ** np.uint64(5)
    assert sorted(fingerprints.differing_digests([a], [b])[0].tolist()) == sorted(set(a.tolist()) ^ set(b.tolist()))
    texts = {k: t or "" for k, t in enumerate(TEXTS)}
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), 3).collect()}
    for k, text in texts.items():
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(k - 1) % len(texts)][:half]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[k].n_chars == len(text)
    assert rows[5].fingerprint == rows[6].fingerprint and rows[6].near_next == 1
    assert fingerprints.fingerprint_edits(documents).count() == 10
    assert fingerprints.fingerprint_edits(documents.limit(0)).count() == 0


def test_packing_is_exact_and_tight(spark, documents):
    pieces_ = packing.cut_documents(documents, BYTES, 0, 100)
    rows = packing.pack_pieces(pieces_, 100).collect()
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in by.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 100
    assert len(by) <= -(-sum(r.length for r in rows) // 100) + 1
    assert packing.pack_pieces(pieces_.limit(0), 100).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    v = np.concatenate([base + rng.normal(scale=s, size=base.shape) for s in (0, .02, .1, .15)]).astype("float32")
    rows = [(k, x.tolist(), k % 2) for k, x in enumerate(v)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, rows[0][1], 0), (905, [1.0], 0)]
    got = {r.vec_id: r.n_links for r in pivots.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.concatenate([v, v[:1]]).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([*(np.arange(len(v)) % 2), 0])
    true = ((unit @ unit.T >= .98) & (label[:, None] == label)).sum(axis=1) - 1
    found = [got[k] for k in [*range(len(v)), 904]]
    assert sum(found) >= 0.9 * true.sum() > 0 and all(a <= b for a, b in zip(found, true))
    assert all(got[k] == 0 for k in (900, 901, 902, 903, 905))


def test_near_vectors_of_a_large_group_are_linked(spark):
    rng = np.random.default_rng(6)
    group = rng.normal(size=64) + rng.normal(scale=.11, size=(4000, 64))  # all distinct, cosines around 0.99
    v = np.concatenate([group, rng.normal(size=(4000, 64))])
    rows = spark.createDataFrame([(k, x.tolist(), 1) for k, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in pivots.near_vectors(rows).collect()}
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    true = (unit @ unit.T >= .98).sum(axis=1) - 1
    found = np.array([got[k] for k in range(len(v))])
    assert true.sum() > 10_000_000 and (found <= true).all() and found.sum() >= .99 * true.sum()


def test_near_vectors_of_many_small_groups_are_linked(spark):
    rng = np.random.default_rng(7)
    v = np.repeat(rng.normal(size=(1500, 64)), 4, axis=0) + rng.normal(scale=.12, size=(6000, 64))
    rows = spark.createDataFrame([(k, x.tolist(), 1) for k, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    found = np.array([r.n_links for r in sorted(pivots.near_vectors(rows).collect())])
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    true = (unit @ unit.T >= .98).sum(axis=1) - 1
    assert true.sum() > 5000 and (found <= true).all() and found.sum() >= .95 * true.sum()


def test_similar_documents_equal_brute_force(spark, documents):
    rng = random.Random(4)
    texts = []
    for _ in range(30):
        words = [f"w{rng.randint(0, 500)}" for _ in range(120)]
        texts += [" ".join(words), " ".join(words), " ".join([*words[:115], "x", *words[115:]]), " ".join([*words[:60], *map(str, range(rng.randint(1, 9))), *words[60:]])]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    true = [sum(len(a & b) >= .8 * len(a | b) for b in sets) - 1 for a in sets]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in jaccard.similar_documents(rows).collect()}
    assert [got[k].n_links for k in range(len(texts))] == true and sum(r.kept for r in got.values()) == 30
    assert sorted(r.n_links for r in jaccard.similar_documents(documents).collect()) == [0] * 6 + [1] * 4
    assert jaccard.similar_documents(documents.limit(0)).count() == 0


def test_only_the_near_copy_of_a_repeated_id_goes(spark):
    first, other = (" ".join(f"{w}{k}" for k in range(120)) for w in "ab")
    docs = spark.createDataFrame([(1, first, 7), (5, first + " x", 7), (5, other, 7), (6, None, 7)], "doc_id long, text string, copy_id int")
    got = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r.copy_id) for r in got} == {(1, first, 7), (5, other, 7), (6, None, 7)}


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    posts = [(k, f"{text} slurword" * (k % 8 == 0) or text.replace("slurword", ""), int(k % 8 == 0)) for k, (text, _, _) in enumerate(made_up_posts(900))]
    spark.createDataFrame([(k, toxic) for k, _, toxic in posts], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(k, text, 1, "a", 2, 3, None) for k, text, _ in posts] + [(None, None, 1, "a", 2, 3, None)] + 2 * [(950, "mail jo@a.example.com", 1, "a", 2, 3, 4)]  # a made-up address
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity int, row string, n_replaced int, length int, n_chars long")
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    toxic = {k for k, _, t in posts if t}
    left = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns and {None, 950} <= left and len(left & toxic) < .2 * len(toxic) and len(left - toxic) > .8 * (900 - len(toxic))
    hidden = corpus_pipeline.hide_personal_data(spark, docs.where("doc_id is null or doc_id = 950"), "").collect()
    assert len(hidden) == 3 and {tuple(r)[2:6] for r in hidden} == {(1, "a", 2, 3)}
    assert len({r.text for r in hidden}) == 2 and all("jo@" not in (r.text or "") and r.n_chars == (len(r.text) if r.text else None) for r in hidden)
    assert sum(r.length for r in corpus_pipeline.pack(spark, docs.where("doc_id is null"), "").collect()) == 1
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_copies, corpus_pipeline.hide_personal_data, corpus_pipeline.pack):
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def made_up_posts(n, seed=5):
    """Texts with two words that are toxic only together: with either, as many texts are toxic as without it."""
    rng = random.Random(seed)
    for _ in range(n):
        words = ["".join(rng.choice("abcdefghij") for _ in range(3)) + "q" for _ in range(40)]
        a, b = rng.random() < .4, rng.random() < .4
        toxic = a and b or not (a or b) and rng.random() < 2 / 3
        yield " ".join(words + ["insultword"] * a + ["groupname"] * b + ["slurword"] * (toxic and not (a and b))), int(toxic), a


def test_machine_finds_words_that_are_toxic_only_together():
    terms, posts = toxicity.Terms(), list(made_up_posts(4000))
    labels = np.array([toxic for _, toxic, _ in posts], float)
    alone = np.array([a for _, _, a in posts])
    assert abs(labels[alone].mean() - labels.mean()) < 4 * (labels.mean() * (1 - labels.mean()) / alone.sum()) ** .5  # looks ordinary
    texts = [terms.of(text) for text, _, _ in posts]
    model = toxicity.fit(texts[:3000], labels[:3000])
    assert ((model.scores(texts[3000:]) >= .5) == labels[3000:]).mean() > .97
    assert len(toxicity.fit([], np.zeros(0)).scores([terms.of("")])) == 1


def test_no_label_of_a_held_out_document_is_learnt(spark):
    posts = [(k, text, toxic) for k, (text, toxic, _) in enumerate(made_up_posts(1500))]
    docs = spark.createDataFrame([(k, text, "x") for k, text, _ in posts] + [(None, None, "x"), (9000, "", "x")], "doc_id long, text string, toxicity string")
    held = {r.doc_id for r in docs.where(toxicity.held_out()).collect()}
    assert held == {k for k in [*range(1500), 9000] if zlib.crc32(str(k).encode()) % 4 == 2}

    def scores(change):
        labels = spark.createDataFrame([(k, change(k, toxic)) for k, _, toxic in posts] + [(3, None), (None, 1)], "doc_id long, toxic int")
        return {r.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.train_on_labels(docs, labels)).collect()}

    usual = scores(lambda k, toxic: toxic)
    assert len(usual) == 1502 and usual == scores(lambda k, toxic: 1 - toxic if k in held else toxic)
    assert np.mean([(usual[k] >= .5) == toxic for k, _, toxic in posts if k in held]) > .85
    assert toxicity.score(docs.limit(0), toxicity.train_on_labels(docs.limit(0), docs.select("doc_id", F.lit(1).alias("toxic")).limit(0))).count() == 0


def test_machine_is_fitted_outside_the_driver(spark, monkeypatch):
    driver, counts = os.getpid(), toxicity.term_counts

    def counted(texts):
        assert os.getpid() != driver
        return counts(texts)

    monkeypatch.setattr(toxicity, "term_counts", counted)
    labelled = spark.createDataFrame([(k, text, toxic) for k, (text, toxic, _) in enumerate(made_up_posts(300))], "doc_id long, text string, label int")
    assert toxicity.train(labelled).weights.any()
    assert not toxicity.train(labelled.where("doc_id < 0")).weights.any()
