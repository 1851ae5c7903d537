"""Secrets in texts against hand-placed spans. All credentials here are made up."""

import os
import random
import string

from permsearch.llm import credentials

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_hard_values_take_more_guesses_than_words_dates_and_walks():
    words = credentials.ranked_words(WORDS)
    easy = ["password", "Information", "p4ssw0rd", "qwertyuiop", "abcabcabcabc", "aaaaaaaaaaaaaaaa", "1984-06-12", "zaq12wsx", "12345678901234", "changeme2024", ""]
    rng = random.Random(1)
    hard = ["".join(rng.choices(string.ascii_letters + string.digits + "!#%", k=10)) for _ in range(50)]
    assert max(credentials.guess_bits(v, words) for v in easy) < credentials.HARD < min(credentials.guess_bits(v, words) for v in hard)
    assert credentials.guess_bits("xq" + "z" * 50_000, words) > 0


def test_spans_count_code_points_and_keep_failing_matches_apart(spark):
    texts = {
        1: "😀 Api_Key: 'abc/DEF+1234' end",
        2: "token=token:abcdefghijklmn",  # the first match is too short and still takes the second word
        3: "AKIAABCDEFGHIJKLMN and AKIASHORT; 0123456789abcdef0 0123456789abcde",
        4: "secret = 0123456789abcdef",
        5: "pwd: kJ8#vQ2!pL, pwd: changeme",
        6: "", 7: None, 8: "long " * 200_000 + "passwd:aaaaaaaaaaaa",
    }
    rows = spark.createDataFrame([(k, t, 3, "x") for k, t in texts.items()], "doc_id long, text string, start int, secrets string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in credentials.find_secrets(rows, WORDS).collect()}
    assert got[1] == [("assign", 2, 24)] and got[2] == []
    assert got[3] == [("access", 0, 18), ("hex", 34, 51)]
    assert got[4] == [("assign", 0, 25), ("hex", 9, 25)]
    assert got[5] == [("value", 5, 16)]
    assert got[6] == got[7] == [] and got[8] == [("assign", 1_000_000, 1_000_019)]
    assert credentials.find_secrets(rows.limit(0), WORDS).count() == 0
