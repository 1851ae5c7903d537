"""Request validation: de-duplication, query cleaning and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permsearch.functions.text import WS_SQL, cut, is_blank, strip_ws

MAX_QUERY_CHARS = 500
AUTH_KEY = "enterprise_oauth"
SERVICE_PRINCIPAL = "svc-search-indexer@corp.example"


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; redelivered copies are exact, so any copy will do.

    Spark aggregates map-side first, so adjacent copies collapse before the
    shuffle on request_id, and later joins on request_id reuse that partitioning.
    """
    return requests.dropDuplicates(["request_id"])


def clean_queries(requests: DataFrame, max_chars: int = MAX_QUERY_CHARS) -> DataFrame:
    """Add ``valid`` and ``clean_query``.

    A null, empty or whitespace-only query is invalid and has no clean form.
    Otherwise the query is stripped and **then** cut to ``max_chars`` code
    points, so a trailing space can survive the cut.
    """
    q = F.col("query")
    valid = ~is_blank(q)
    return (requests
            .withColumn("valid", valid)
            .withColumn("clean_query", F.when(valid, cut(strip_ws(q), max_chars))))


def resolve_principals(requests: DataFrame, auth_key: str = AUTH_KEY,
                       service_principal: str | None = SERVICE_PRINCIPAL) -> DataFrame:
    """Add ``principal``, ``source`` and ``status`` from the session state.

    A non-empty value under ``auth_key`` is the principal, byte for byte
    (source 'session').  Otherwise the service identity is used if fallback is
    allowed (source 'service'; 'AUTH_ERROR' when there is none), and the request
    is refused with 'AUTH_REQUIRED' if not.  Null state or flag count as empty
    and false.
    """
    token = F.try_element_at(F.col("session_state"), F.lit(auth_key))
    has_token = token.isNotNull() & (token != F.lit(""))
    fallback = F.coalesce(F.col("allow_fallback"), F.lit(False))
    svc = F.lit(service_principal).cast("string")
    principal = F.when(has_token, token).when(fallback, svc)
    source = (F.when(has_token, F.lit("session"))
              .when(fallback & svc.isNotNull(), F.lit("service")))
    status = (F.when(has_token, F.lit(None).cast("string"))
              .when(fallback, F.when(svc.isNull(), F.lit("AUTH_ERROR")))
              .otherwise(F.lit("AUTH_REQUIRED")))
    return (requests.withColumn("principal", principal)
            .withColumn("source", source)
            .withColumn("auth_status", status))


def prepare_requests(requests: DataFrame, auth_key: str = AUTH_KEY,
                     service_principal: str | None = SERVICE_PRINCIPAL) -> DataFrame:
    """De-duplicate, clean and resolve identities in one pass."""
    return (dedupe_requests(requests)
            .transform(clean_queries)
            .transform(lambda df: resolve_principals(df, auth_key, service_principal)))


# Reference SQL (DuckDB, tables as views under their names) for the request jobs.
_DISTINCT_REQUESTS = "SELECT DISTINCT ON (request_id) * FROM search_requests"

DEDUPE_REQUESTS_SQL = _DISTINCT_REQUESTS

CLEAN_QUERIES_SQL = f"""
SELECT request_id,
       coalesce(trim(query, {WS_SQL}) <> '', false) AS valid,
       CASE WHEN trim(query, {WS_SQL}) <> '' THEN substr(trim(query, {WS_SQL}), 1, 500) END AS clean_query
FROM ({_DISTINCT_REQUESTS})
"""

RESOLVE_PRINCIPALS_SQL = f"""
WITH r AS (SELECT request_id, allow_fallback,
                  session_state['{AUTH_KEY}'] AS tok FROM ({_DISTINCT_REQUESTS}))
SELECT request_id,
       CASE WHEN tok <> '' THEN tok WHEN allow_fallback THEN '{SERVICE_PRINCIPAL}' END AS principal,
       CASE WHEN tok <> '' THEN 'session' WHEN allow_fallback THEN 'service' END AS source,
       CASE WHEN tok <> '' OR allow_fallback THEN NULL ELSE 'AUTH_REQUIRED' END AS status
FROM r
"""
