"""Passages move only what queries ask for."""

from permsearch.operators.passages import choose_passages, passage_postings, passage_units

BODY = "alpha beta. gamma Alpha!\n\ndelta alpha beta gamma\nepsilon"


def test_only_asked_terms_of_a_document_become_postings(spark):
    docs = spark.createDataFrame([("s", "d", BODY, ["alpha", "epsilon", "absent"]), ("s", "e", None, ["alpha"]), ("s", "f", " ", ["alpha"])],
                                 "datastore_id string, doc_id string, body string, asked array<string>")
    found = {(r.doc_id, r.term): {tuple(u) for u in r.units} for r in passage_postings(passage_units(docs), "asked", 4).collect()}
    # Kind 0 are sentences, 1 lines, and 2 windows of four words, one at every second word.
    assert found == {("d", "alpha"): {(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2)},
                     ("d", "epsilon"): {(0, 2), (1, 2), (2, 3), (2, 4)}}


def test_passages_of_hits_with_different_queries(spark):
    docs = spark.createDataFrame([("s", "d", BODY), ("s", "e", None)], "datastore_id string, doc_id string, body string")
    hits = spark.createDataFrame([(1, 1, "s", "d", ["gamma", "beta"]), (2, 1, "s", "d", ["epsilon"]), (2, 2, "s", "e", ["epsilon"]), (3, 1, "s", "d", ["none"])],
                                 "request_id long, pos int, datastore_id string, doc_id string, qterms array<string>")
    found = choose_passages(hits, docs, words=4).select("request_id", "pos", "answer", "segment", "snippet")
    last = "delta alpha beta gamma\nepsilon"
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, last, "alpha beta. gamma Alpha!", "alpha beta. gamma Alpha!"), (2, 1, last, "epsilon", "beta gamma epsilon"), (2, 2, None, None, None), (3, 1, None, None, None)]


def test_hits_are_not_dealt_out_by_the_units_that_match_them(spark):
    docs = spark.createDataFrame([("s", "d", BODY)], "datastore_id string, doc_id string, body string")
    hits = spark.createDataFrame([(1, 1, "s", "d", ["gamma"])], "request_id long, pos int, datastore_id string, doc_id string, qterms array<string>")
    plan = choose_passages(hits, docs, words=4)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(datastore_id" in plan and "hashpartitioning(request_id" not in plan
