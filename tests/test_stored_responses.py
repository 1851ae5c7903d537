"""Stored-response jobs against the plain-Python rules, on real and odd tables."""

import re

import pytest

from permsearch import jobs
from .conftest import tables


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_pack_round_trip(spark, tables_dir):
    from permsearch.operators.responses import explode_responses, pack_responses
    from permsearch.sources.tables import read_table

    requests = read_table(spark, tables_dir, "search_requests")
    hits = jobs.explode_responses(spark, tables_dir)
    packed = pack_responses(requests, hits)
    as_responses = packed.selectExpr("request_id", "1 as attempt", "cast(null as timestamp) as received_ts",
                                     "200 as http_status", "cast(null as string) as error_kind", "body")
    again = explode_responses(as_responses)
    assert again.exceptAll(hits).count() == 0
    assert hits.exceptAll(again).count() == 0
    assert packed.count() == requests.select("request_id").distinct().count()


@pytest.mark.parametrize("job", [jobs.format_citations, jobs.rerank_top_changes])
def test_response_bodies_are_parsed_once(spark, job, capsys):
    job(spark, tables("sf0.01")).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert len(re.findall("parse_?json", plan, re.IGNORECASE)) == 1
