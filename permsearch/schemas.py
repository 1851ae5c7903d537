"""Declared schemas of the stored tables.

Jobs read with these schemas instead of inferring them, so a drifting file
fails fast and every reader sees the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
B = T.BooleanType()
D = T.DoubleType()
STRS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DATASTORES = _struct(("route_id", L), ("project_id", S), ("location", S), ("collection", S),
                     ("resource_type", S), ("resource_id", S), ("datastore_id", S))

PRINCIPALS = _struct(("principal_id", L), ("principal", S), ("kind", S), ("home_location", S),
                     ("created_ts", TS), ("disabled", B))

DOCS = _struct(("doc_key", L), ("datastore_id", S), ("doc_id", S), ("name", S), ("title", S),
               ("link", S), ("url", S), ("html_url", S), ("description", S), ("body", S),
               ("allowed", STRS), ("updated_ts", TS))

TICKETS = _struct(("ticket_id", L), ("project_key", S), ("ticket_key", S), ("summary", S),
                  ("details", S), ("web_url", S), ("reporter", S), ("watchers", STRS),
                  ("visibility", S), ("updated_ts", TS))

DOC_UPDATES = _struct(("update_id", L), ("doc_key", L), ("datastore_id", S), ("doc_id", S),
                      ("op", S), ("title", S), ("body", S), ("allowed", STRS),
                      ("updated_ts", TS), ("ingested_ts", TS))

SEARCH_REQUESTS = _struct(("request_id", L), ("ts", TS), ("query", S),
                          ("session_state", T.MapType(S, S)), ("allow_fallback", B),
                          ("project_id", S), ("location", S), ("collection", S), ("engine_id", S))

SEARCH_RESPONSES = _struct(("request_id", L), ("attempt", I), ("received_ts", TS),
                           ("http_status", I), ("error_kind", S), ("body", S))

JUDGMENTS = _struct(("judgment_id", L), ("set_name", S), ("query", S),
                    ("target_top_title", S), ("raw_results", S))

INSIGHTS = T.ArrayType(_struct(("label", S), ("text", S)))

EVALUATIONS = _struct(("ranker", S), ("ordinal", I), ("n_queries", L), ("n_verified", L),
                      ("n_correct", L), ("precision", D), ("elapsed_ms", D), ("score", D),
                      ("insights", INSIGHTS))

ANSWERS = _struct(("request_id", L), ("status", S), ("n_hits", I), ("text", S))

CORPUS = _struct(("doc_key", L), ("datastore_id", S), ("doc_id", S), ("title", S), ("body", S),
                 ("allowed", STRS), ("updated_ts", TS))

TABLES = {
    "datastores": DATASTORES,
    "principals": PRINCIPALS,
    "docs": DOCS,
    "tickets": TICKETS,
    "doc_updates": DOC_UPDATES,
    "search_requests": SEARCH_REQUESTS,
    "search_responses": SEARCH_RESPONSES,
    "judgments": JUDGMENTS,
}
