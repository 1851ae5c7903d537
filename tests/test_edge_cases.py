"""Hand-built rows for the tool's rules, including odd and malformed inputs.

All ids, principals and response bodies below are made up for the tests.
"""

import json
import math

import pytest
from pyspark.sql import functions as F

from permsearch import schemas
from permsearch.operators.requests import prepare_requests
from permsearch.operators.responses import explode_responses
from permsearch.plans.search import search
from permsearch.plans.stored import render_stored_responses


def _requests(spark, rows):
    """rows: (request_id, query, session_state, allow_fallback, location, engine_id)."""
    full = [(rid, None, q, st, fb, "proj", loc, None, eng) for rid, q, st, fb, loc, eng in rows]
    return spark.createDataFrame(full, schemas.SEARCH_REQUESTS)


def _responses(spark, rows):
    """rows: (request_id, status, error_kind, body)."""
    full = [(rid, 1, None, st, kind, body) for rid, st, kind, body in rows]
    return spark.createDataFrame(full, schemas.SEARCH_RESPONSES)


def _hit(title=None, link=None, answers=None, snippets=None, struct=None, segments=None):
    dsd = {}
    if title is not None:
        dsd["title"] = title
    if link is not None:
        dsd["link"] = link
    if answers is not None:
        dsd["extractive_answers"] = answers
    if segments is not None:
        dsd["extractive_segments"] = segments
    if snippets is not None:
        dsd["snippets"] = snippets
    doc = {"name": "projects/p/locations/global/collections/c/dataStores/ds1/branches/0/documents/d1",
           "id": "d1", "derivedStructData": dsd}
    if struct is not None:
        doc["structData"] = struct
    return {"document": doc}


TOKEN = {"enterprise_oauth": "user-a@corp.example"}  # a made-up principal


def _render(spark, bodies, states=None):
    reqs = _requests(spark, [(i, "quarterly report", (states or {}).get(i, TOKEN), False, None, "e")
                             for i in range(1, len(bodies) + 1)])
    resp = _responses(spark, [(i, 200, None, b) for i, b in enumerate(bodies, 1)])
    return {r["request_id"]: r for r in render_stored_responses(reqs, resp).collect()}


def test_token_propagates_and_title_is_shown(spark):
    body = json.dumps({"results": [_hit("Q3 Report", "https://x.example/1", snippets=[{"snippet": "S"}])]})
    r = _render(spark, [body])[1]
    assert r["status"] == "OK" and r["n_hits"] == 1
    assert r["text"] == "[1] Title: Q3 Report\nLink: https://x.example/1\nExcerpt: S\n"


def test_fail_closed_and_fallback(spark):
    reqs = _requests(spark, [(1, "q", {}, False, None, "e"), (2, "q", {}, True, None, "e"),
                             (3, "q", None, None, None, "e"), (4, "q", {"enterprise_oauth": ""}, True, None, "e"),
                             (5, "  ", {}, False, None, "e")])
    got = {r["request_id"]: r for r in prepare_requests(reqs).collect()}
    assert got[1]["auth_status"] == "AUTH_REQUIRED" and got[1]["principal"] is None
    assert got[2]["principal"] == "svc-search-indexer@corp.example" and got[2]["source"] == "service"
    assert got[3]["auth_status"] == "AUTH_REQUIRED"
    assert got[4]["source"] == "service"
    resp = _responses(spark, [])
    st = {r["request_id"]: r["status"] for r in render_stored_responses(reqs, resp).collect()}
    assert st[5] == "INVALID_QUERY" and st[1] == "AUTH_REQUIRED"


def test_extractive_answer_and_fallbacks(spark):
    bodies = [
        json.dumps({"results": [_hit("T", answers=[{"content": "The answer."}])]}),
        json.dumps({"results": [7, {}]}),
        json.dumps({"results": [7, None]}),
        json.dumps({"results": [_hit("ok"), {"document": "x"}]}),
        "<html>", "[]", "{}",
        json.dumps({"results": [_hit("", struct={"title": "B"})]}),
        json.dumps({"results": [_hit(0, struct={"title": "B"})]}),
        json.dumps({"results": [_hit(" ", struct={"title": "B"})]}),
        json.dumps({"results": [_hit("T", answers=[{"content": ""}, {"content": "second"}], snippets=[{"snippet": "S"}])]}),
        '{"results": [], "results": []}',
        '{"results": [{"document": {"derivedStructData": {"title": NaN}}}]}',
        json.dumps({"results": "abc"}),
    ]
    r = _render(spark, bodies)
    assert "Excerpt: The answer.\n" in r[1]["text"]
    assert r[2]["status"] == "OK" and r[2]["text"] == "[2] Title: Record #2\nLink: #\nExcerpt: No preview available.\n"
    assert r[3]["status"] == "NO_READABLE_CONTENT" and r[3]["text"] is None
    assert r[4]["status"] == "INTERNAL_ERROR"
    assert [r[i]["status"] for i in (5, 6, 7)] == ["INVALID_RESPONSE", "INTERNAL_ERROR", "NO_MATCH"]
    assert "Title: B\n" in r[8]["text"] and "Title: B\n" in r[9]["text"]
    assert "Title: \n" in r[10]["text"]
    assert r[11]["text"].endswith("Excerpt: S\n")
    assert r[12]["status"] == "INVALID_RESPONSE" and r[13]["status"] == "INVALID_RESPONSE"
    assert r[14]["status"] == "INTERNAL_ERROR"


def test_excerpt_and_query_limits(spark):
    exact = "a" * 500
    bodies = [json.dumps({"results": [_hit("T", answers=[{"content": exact}])]}),
              json.dumps({"results": [_hit("T", answers=[{"content": exact + " "}])]}),
              json.dumps({"results": [_hit("x" * 149 + " tail")]})]
    r = _render(spark, bodies)
    assert r[1]["text"].endswith("Excerpt: " + exact + "\n")
    assert r[2]["text"].endswith("Excerpt: " + exact + "...\n")
    assert "Title: " + "x" * 149 + "\n" in r[3]["text"]
    q = "b" * 499 + " more text"
    reqs = _requests(spark, [(1, q, TOKEN, False, None, "e")])
    got = prepare_requests(reqs).first()
    assert got["clean_query"] == "b" * 499 + " " and len(got["clean_query"]) == 500
    ws = "　\t  \x1c"
    reqs = _requests(spark, [(1, ws + "Mixed  Case" + ws, TOKEN, False, None, "e"), (2, ws, TOKEN, False, None, "e")])
    got = {r["request_id"]: r for r in prepare_requests(reqs).collect()}
    assert got[1]["clean_query"] == "Mixed  Case" and got[2]["valid"] is False


def test_acl_allow_and_deny(spark):
    docs = spark.createDataFrame([
        (1, "ds1", "payroll", "projects/p/dataStores/ds1/documents/payroll", "Payroll", "l1", None, None, None,
         "salary payroll data", ["hr-user@corp.example"], None),
        (2, "ds1", "arch", "projects/p/dataStores/ds1/documents/arch", "Architecture guide", "l2", None, None, None,
         "architecture payroll overview", ["hr-user@corp.example", "dev-user@corp.example", "DEV-USER@corp.example"], None),
        (3, "ds1", "closed", "projects/p/dataStores/ds1/documents/closed", "Closed", "l3", None, None, None,
         "payroll", [], None),
    ], schemas.DOCS).withColumn("updated_ts", F.current_timestamp())
    ds = spark.createDataFrame([(1, "proj", "global", "default_collection", "datastore", "ds1_dataStore", "ds1")],
                               schemas.DATASTORES)
    ds = ds.withColumn("resource_id", F.lit("ds1_dataStore"))
    reqs = _requests(spark, [(1, "payroll", {"enterprise_oauth": "hr-user@corp.example"}, False, None, "ds1_dataStore"),
                             (2, "payroll", {"enterprise_oauth": "dev-user@corp.example"}, False, None, "ds1_dataStore"),
                             (3, "payroll", {"enterprise_oauth": "dev-user@corp.example "}, False, None, "ds1_dataStore")])
    ans = {r["request_id"]: r for r in search(reqs, docs, ds).collect()}
    assert ans[1]["n_hits"] == 2 and "Payroll" in ans[1]["text"] and "Architecture" in ans[1]["text"]
    assert ans[2]["n_hits"] == 1 and "Payroll" not in ans[2]["text"]
    assert ans[3]["status"] == "NO_MATCH"
    assert "Closed" not in ans[1]["text"]


def _judgments(spark, rows):
    return spark.createDataFrame([(i, "set", q, t, raw) for i, (q, t, raw) in enumerate(rows, 1)],
                                 schemas.JUDGMENTS)
