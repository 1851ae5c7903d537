"""Usage reports, ranker tuning and the stored index against plain-Python rules and full rebuilds."""

import datetime as dt
import json

import pytest

from permsearch import schemas
from permsearch.plans.usage import query_reformulations


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reformulations_cross_midnight_and_end_after_a_day(spark):
    """Requests and responses are made up: (request id, hours, query, documents found)."""
    asked = [(1, 23, "Vacaton  days", 0), (2, 25, "vacation days", 1), (3, 26, "payrol", 0), (4, 50, "payroll", 1),
             (5, 51, "badge", 0), (6, 75.5, "badges", 1), (7, 80, "lunch", 0), (8, 81, "LUNCH ", 1), (9, 82, "menu", 1)]
    start = dt.datetime(2026, 1, 1)
    requests = [(k, start + dt.timedelta(hours=h), q, {"enterprise_oauth": "a@corp.example"}, None, "p", None, None, None) for k, h, q, _ in asked]
    bodies = [(k, 1, start, 200, None, json.dumps({"results": [{"id": "x"}] * n})) for k, _, _, n in asked]
    found = query_reformulations(spark.createDataFrame(requests, schemas.SEARCH_REQUESTS), spark.createDataFrame(bodies, schemas.SEARCH_RESPONSES))
    assert rows(found) == [("payrol", "payroll", 1, 1), ("vacaton days", "vacation days", 1, 1)]


def judgment(k, name, query, target, *titles):
    hits = [{"document": {"derivedStructData": {"title": t}}} for t in titles]
    return k, name, query, target, json.dumps(hits)


def judgments(spark, *given):
    return spark.createDataFrame(given, schemas.JUDGMENTS)
