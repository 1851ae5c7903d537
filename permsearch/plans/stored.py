"""Plans over the logged requests and stored service responses.

``classified`` joins the prepared requests to their decoded final response;
every report here is a projection or a small aggregation of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permsearch.functions.arrays import explode_rows
from permsearch.functions.text import collapse_ws
from permsearch.operators.render import render_hits, render_renumbered, summarize_hits
from permsearch.operators.requests import prepare_requests
from permsearch.operators.rerank import RERANKERS, rank_in_row
from permsearch.operators.responses import classify_requests, final_responses



def _ok():
    return F.col("status") == F.lit("OK")


def utc_day(ts: str):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def classified(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Prepared requests with decoded final response and outcome ``status``."""
    return classify_requests(prepare_requests(requests), responses)


def classify_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    return classified(requests, responses).select("request_id", "status")


def render_stored_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One answer per logged request: status, citation count and citations."""
    c = classified(requests, responses)
    return c.select("request_id", "status",
                    F.when(_ok(), F.col("n_objects")).otherwise(F.lit(0)).cast("int").alias("n_hits"),
                    F.when(_ok(), render_hits(F.col("hits"))).alias("text"))


def format_citations(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Rendered citation blocks of requests that end OK."""
    c = classified(requests, responses).where(_ok())
    return c.select("request_id", F.col("n_objects").cast("int").alias("n_hits"),
                    render_hits(F.col("hits")).alias("text"))


def summarize_results(requests: DataFrame, responses: DataFrame, n: int = 3) -> DataFrame:
    """Extractive summary of the first ``n`` hits of each OK request."""
    c = classified(requests, responses).where(_ok())
    return c.select("request_id", summarize_hits(F.col("hits"), F.col("clean_query"), n).alias("summary"))


def rerank_stored_hits(requests: DataFrame, responses: DataFrame,
                       reranker: str = "saturated") -> DataFrame:
    """Reorder each OK response's hits with a reranker and render them renumbered."""
    c = classified(requests, responses).where(_ok())
    ranked = rank_in_row(F.col("hits"), F.col("clean_query"), RERANKERS[reranker])
    hits = F.transform(ranked, lambda x: x["c"])
    return c.select("request_id", F.size("hits").cast("int").alias("n_hits"),
                    render_renumbered(hits).alias("text"))


def rerank_top_changes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per OK request with two or more hits and per reranker: does the top hit change?"""
    c = classified(requests, responses).where(_ok())
    tops = [F.struct(F.lit(name).alias("ranker"),
                     F.try_element_at(rank_in_row(F.col("hits"), F.col("clean_query"), fn),
                                      F.lit(1))["c"]["pos"].alias("top_pos"))
            for name, fn in RERANKERS.items()]
    service = F.array_min(F.transform("hits", lambda h: h["pos"]))
    return (explode_rows(c.withColumn("service_pos", service), ["request_id", "service_pos"],
                         F.when(F.col("n_objects") >= 2, F.array(*tops)), "t")
            .select("request_id", "t.ranker", F.col("service_pos").cast("int"),
                    F.col("t.top_pos").cast("int").alias("top_pos"),
                    (F.col("t.top_pos") != F.col("service_pos")).alias("changed")))


def zero_match_queries(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Queries that found nothing, per engine, with request and principal counts."""
    c = classified(requests, responses).where(F.col("status") == F.lit("NO_MATCH"))
    return (c.withColumn("norm_query", collapse_ws(F.lower("clean_query")))
            .groupBy("engine_id", "norm_query")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_distinct("principal").alias("n_principals")))


def status_counts_by_engine_day(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests per raw engine id, UTC day and outcome status."""
    c = classified(requests, responses)
    return (c.groupBy("engine_id", utc_day("ts").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n_requests")))


def response_delay_quantiles(requests: DataFrame, responses: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """Per raw engine id: approximate p50/p90/p99 of the delay (ms) between a
    request and its final response.  ``percentile_approx`` keeps a bounded
    sketch per engine (rank error about 1/accuracy), so a hot engine never
    gathers its delays in one place."""
    req = prepare_requests(requests).select("request_id", "ts", "engine_id")
    fin = final_responses(responses, with_body=False).select("request_id", "received_ts")
    d = req.join(fin, "request_id").withColumn(
        "delay_ms", (F.unix_micros("received_ts") - F.unix_micros("ts")) / F.lit(1000.0))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("engine_id").agg(F.count(F.lit(1)).alias("n_requests"), q.alias("q"))
            .select("engine_id", "n_requests", F.col("q")[0].cast("double").alias("p50_ms"),
                    F.col("q")[1].cast("double").alias("p90_ms"),
                    F.col("q")[2].cast("double").alias("p99_ms")))


def engine_daily_principals_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct principals per raw engine id and UTC day (HyperLogLog++)."""
    p = prepare_requests(requests).where(F.col("principal").isNotNull())
    return (p.groupBy("engine_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.approx_count_distinct("principal", rsd).cast("double").alias("n_principals"))
            .select("engine_id", "day", "n_requests", "n_principals"))


def fallback_identity_usage(requests: DataFrame) -> DataFrame:
    """Requests per UTC day by how they got their identity: session, service or refused."""
    p = prepare_requests(requests)
    outcome = F.coalesce(F.col("source"), F.col("auth_status"))
    return (p.groupBy(utc_day("ts").alias("day"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(F.coalesce(F.col("allow_fallback"), F.lit(False))).alias("n_fallback_allowed")))


# Reference SQL (DuckDB) for the identity usage report.
FALLBACK_IDENTITY_USAGE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
x AS (SELECT *, session_state['enterprise_oauth'] AS tok FROM r)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN tok <> '' THEN 'session' WHEN allow_fallback THEN 'service' ELSE 'AUTH_REQUIRED' END AS outcome,
       count(*) AS n_requests, count(*) FILTER (WHERE allow_fallback) AS n_fallback_allowed
FROM x GROUP BY ALL
"""
