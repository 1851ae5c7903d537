"""Stored service responses: final attempt, decoding, hits and outcome status.

A request's hits all live in one response body, so hits are first decoded
into an in-row array (``hits``) and rendered, reranked or counted there with
higher-order functions; no shuffle is needed to regroup them.  ``explode_hits``
turns the array into one row per hit when a flat table is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permsearch.functions.arrays import explode_rows
from permsearch.functions.text import nonempty
from permsearch.functions.variants import first_object, is_json_null, json_kind, strict_json, truthy, truthy_text, vget

HIT_FIELDS = ["doc_id", "name", "derived_title", "derived_link", "struct_title", "struct_link",
              "struct_url", "struct_html_url", "description", "answer", "segment", "snippet"]

# A displayed field whose value is a number, list, object or false, or any name or text that spells out a letter by its code.
OTHER_VALUE = r'"(?:id|name|title|link|url|html_url|description|content|snippet)"\s*:\s*[-0-9\[{f]|\\u00[4-7]'
# A result entry with its displayed fields; what has another shape is null.
ENTRY = ("struct<document: struct<id: string, name: string,"
         " derivedStructData: struct<title: string, link: string, extractive_answers: array<struct<content: string>>,"
         " extractive_segments: array<struct<content: string>>, snippets: array<struct<snippet: string>>>,"
         " structData: struct<title: string, link: string, url: string, html_url: string, description: string>>>")


def final_responses(responses: DataFrame, with_body: bool = True) -> DataFrame:
    """The highest attempt per request, with attempt statistics.

    Adds ``n_attempts`` (distinct attempts) and ``first_status`` (status of
    attempt 1).  Copies are exact, so the maximum is well defined.  One
    aggregation keyed on request_id, partially computed before the shuffle.
    """
    payload = ["http_status", "error_kind", "received_ts"] + (["body"] if with_body else [])
    final = F.max(F.struct(F.col("attempt"), *[F.col(c) for c in payload])).alias("final")
    return (responses.groupBy("request_id")
            .agg(final,
                 F.size(F.collect_set("attempt")).alias("n_attempts"),
                 F.max(F.when(F.col("attempt") == 1, F.col("http_status"))).alias("first_status"))
            .select("request_id", "final.attempt", "n_attempts", "first_status",
                    *[F.col("final." + c).alias(c) for c in payload]))


def hit_struct(e: Column, pos: Column, source: Column | None = None) -> Column:
    """Display fields of one result entry, given as a VARIANT object and, for values that aren't strings, as its JSON text.

    Falsy JSON values give null; non-string values give their compact JSON.
    Passage fields read element 0 of their list only, and only if it is an object.
    """
    dsd = "$.document.derivedStructData"
    sd = "$.document.structData"

    def field(path: str) -> Column:
        return truthy_text(vget(e, path), None if source is None else F.get_json_object(source, path))

    def passage(path: str, key: str) -> Column:
        return truthy_text(vget(first_object(e, path), f"$.{key}"), None if source is None else F.get_json_object(source, f"{path}[0].{key}"))

    return F.struct(
        pos.cast("int").alias("pos"),
        field("$.document.id").alias("doc_id"),
        field("$.document.name").alias("name"),
        field(dsd + ".title").alias("derived_title"),
        field(dsd + ".link").alias("derived_link"),
        field(sd + ".title").alias("struct_title"),
        field(sd + ".link").alias("struct_link"),
        field(sd + ".url").alias("struct_url"),
        field(sd + ".html_url").alias("struct_html_url"),
        field(sd + ".description").alias("description"),
        passage(dsd + ".extractive_answers", "content").alias("answer"),
        passage(dsd + ".extractive_segments", "content").alias("segment"),
        passage(dsd + ".snippets", "snippet").alias("snippet"),
    )


def plain_hit(entry: Column, pos: Column) -> Column:
    """``hit_struct`` of an ``ENTRY`` whose displayed fields hold strings, true or null only."""
    doc = entry["document"]
    dsd, sd = doc["derivedStructData"], doc["structData"]
    found = [doc["id"], doc["name"], dsd["title"], dsd["link"], sd["title"], sd["link"], sd["url"], sd["html_url"], sd["description"],
             F.get(dsd["extractive_answers"], F.lit(0))["content"], F.get(dsd["extractive_segments"], F.lit(0))["content"], F.get(dsd["snippets"], F.lit(0))["snippet"]]
    return F.struct(pos.cast("int").alias("pos"), *[nonempty(value).alias(name) for name, value in zip(HIT_FIELDS, found)])


def is_bad_hit(e: Column, entry: Column) -> Column:
    """An object entry whose truthy ``document`` or ``derivedStructData`` is not an object; ``entry`` is ``e`` as ``ENTRY``."""
    doc = entry["document"]
    return entry.isNotNull() & F.when(doc.isNull(), truthy(vget(e, "$.document"))).otherwise(
        doc["derivedStructData"].isNull() & truthy(vget(e, "$.document.derivedStructData")))


def decode_responses(final: DataFrame) -> DataFrame:
    """Decode final bodies of status-200 responses.

    Adds ``decode_error`` (null, 'no_body', 'not_json', 'not_object',
    'bad_results' or 'bad_hit'), ``n_entries``, ``n_objects`` and ``hits``:
    the object entries as structs, numbered by their index among all entries.
    ``hits`` is null unless the body decodes cleanly.
    """
    body = F.col("body")
    parsed = strict_json(body)
    ok_status = F.coalesce(F.col("http_status") == 200, F.lit(False))
    df = final.withColumn("_v", F.when(ok_status, parsed))
    results = vget(F.col("_v"), "$.results")
    results_arr = F.try_variant_get(F.col("_v"), "$.results", "array<variant>")
    df = df.withColumn("_arr", results_arr)
    # One pass over the entries reads all displayed fields.
    df = df.withColumn("_ents", F.transform(F.col("_arr"), lambda e, i: F.struct(
        e.alias("e"), (i + 1).alias("i"), F.try_variant_get(e, "$", ENTRY).alias("entry"))))
    error = (F.when(~ok_status, F.lit(None).cast("string"))
             .when(body.isNull(), F.lit("no_body"))
             .when(F.col("_v").isNull(), F.lit("not_json"))
             .when(json_kind(body) != F.lit("{"), F.lit("not_object"))
             .when(F.col("_arr").isNull() & ~is_json_null(results), F.lit("bad_results"))
             .when(F.exists(F.col("_ents"), lambda x: is_bad_hit(x["e"], x["entry"])), F.lit("bad_hit")))
    df = df.withColumn("decode_error", error)
    texts = F.coalesce(F.from_json(body, "results array<string>")["results"], F.array().cast("array<string>"))

    def objects(entries: Column) -> Column:
        return F.filter(entries, lambda x: x["entry"].isNotNull())

    def any_hit(x: Column) -> Column:
        other = F.coalesce(x["text"].rlike(OTHER_VALUE), F.lit(True))
        return F.when(other, hit_struct(x["e"], x["i"], x["text"])).otherwise(plain_hit(x["entry"], x["i"]))

    # Few bodies hold other values than strings: only these are parsed once more for their text.
    with_text = F.zip_with(F.col("_ents"), texts, lambda x, text: F.struct(x["e"].alias("e"), x["i"].alias("i"), x["entry"].alias("entry"), text.alias("text")))
    hits = (F.when(body.rlike(OTHER_VALUE), F.transform(objects(with_text), any_hit))
            .otherwise(F.transform(objects(F.col("_ents")), lambda x: plain_hit(x["entry"], x["i"]))))
    clean = ok_status & F.col("decode_error").isNull()
    return (df.withColumn("n_entries", F.when(clean, F.coalesce(F.size("_arr"), F.lit(0))))
            .withColumn("hits", F.when(clean & F.col("_arr").isNotNull(), hits))
            .withColumn("n_objects", F.size(F.coalesce(F.col("hits"), F.array())))
            .drop("_v", "_arr", "_ents"))


def explode_hits(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per decoded hit: ``request_id``, ``pos`` and the hit fields."""
    keep = keep or []
    return (explode_rows(decoded, ["request_id", *keep], "hits", "h")
            .select("request_id", *keep, "h.*"))


def explode_responses(responses: DataFrame) -> DataFrame:
    """Final stored responses as one row per hit (object entries of ``results``).

    Only status-200 bodies that are strict JSON objects count.  ``pos`` is the
    entry's 1-based index counting every entry, so skipped entries leave gaps.
    A request with a wrongly shaped hit gives no rows at all.
    """
    decoded = decode_responses(final_responses(responses))
    return explode_hits(decoded).select("request_id", *[F.col(c) for c in ["pos"] + HIT_FIELDS])


def outcome_status(query_invalid: Column, auth_status: Column) -> Column:
    """The twelve-way outcome of a logged request, first match wins.

    Expects the decoded final response columns (null when there is none) and
    a ``has_response`` flag.
    """
    kind = F.col("error_kind")
    status = F.col("http_status")
    return (F.when(query_invalid, F.lit("INVALID_QUERY"))
            .when(auth_status.isNotNull(), auth_status)
            .when(kind == F.lit("credential"), F.lit("AUTH_ERROR"))
            .when(kind == F.lit("timeout"), F.lit("TIMEOUT"))
            .when(status == 401, F.lit("AUTH_EXPIRED"))
            .when(status == 429, F.lit("RATE_LIMITED"))
            .when(status.between(400, 599), F.lit("HTTP_ERROR"))
            .when(F.col("decode_error").isin("no_body", "not_json"), F.lit("INVALID_RESPONSE"))
            .when(~F.col("has_response") | (kind == F.lit("other")) | status.isNull()
                  | F.col("decode_error").isNotNull(), F.lit("INTERNAL_ERROR"))
            .when(F.col("n_entries") == 0, F.lit("NO_MATCH"))
            .when(F.col("n_objects") == 0, F.lit("NO_READABLE_CONTENT"))
            .otherwise(F.lit("OK")))


def classify_requests(prepared: DataFrame, responses: DataFrame) -> DataFrame:
    """Prepared (deduplicated, cleaned, identity-resolved) requests with their
    decoded final response and ``status``.

    Both sides are keyed by request_id, so the left join reuses the shuffle
    partitioning of the de-duplication and of the response aggregation.
    """
    decoded = decode_responses(final_responses(responses)).withColumn("has_response", F.lit(True))
    joined = prepared.join(decoded, "request_id", "left")
    joined = joined.withColumn("has_response", F.coalesce(F.col("has_response"), F.lit(False)))
    return joined.withColumn("status", outcome_status(~F.col("valid"), F.col("auth_status")))


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """Final status-200 responses whose body cannot be decoded into hits, with the reason."""
    decoded = decode_responses(final_responses(responses))
    return (decoded.where(F.col("decode_error").isNotNull())
            .select("request_id", "attempt", F.col("decode_error").alias("reason"), "body"))


def latest_response_attempt(responses: DataFrame) -> DataFrame:
    """Each request's final call with attempt count and first status."""
    return final_responses(responses, with_body=False).select(
        "request_id", "attempt", F.col("n_attempts").cast("int"), "first_status",
        "http_status", "error_kind", "received_ts")


def _omit_nulls(*pairs: tuple[str, Column]) -> Column:
    """A JSON object text of the non-null pairs (values already JSON text)."""
    parts = F.array(*[F.when(v.isNotNull(), F.concat(F.lit(f'"{k}":'), v)) for k, v in pairs])
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def _jstr(c: Column) -> Column:
    """JSON string literal of ``c`` (null stays null)."""
    return F.when(c.isNotNull(), F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2))


def hit_json(h: Column) -> Column:
    """Serialise a flat hit back into the service's wire shape, omitting null fields."""
    def passage(key: str, field: str) -> Column:
        return F.when(h[field].isNotNull(),
                      F.concat(F.lit("[{"), F.lit(f'"{key}":'), _jstr(h[field]), F.lit("}]")))

    derived = _omit_nulls(("title", _jstr(h["derived_title"])), ("link", _jstr(h["derived_link"])),
                          ("extractive_answers", passage("content", "answer")),
                          ("extractive_segments", passage("content", "segment")),
                          ("snippets", passage("snippet", "snippet")))
    struct = _omit_nulls(("title", _jstr(h["struct_title"])), ("link", _jstr(h["struct_link"])),
                         ("url", _jstr(h["struct_url"])), ("html_url", _jstr(h["struct_html_url"])),
                         ("description", _jstr(h["description"])))
    document = _omit_nulls(("id", _jstr(h["doc_id"])), ("name", _jstr(h["name"])),
                           ("derivedStructData", F.when(derived != F.lit("{}"), derived)),
                           ("structData", F.when(struct != F.lit("{}"), struct)))
    return F.concat(F.lit('{"document":'), document, F.lit("}"))


def pack_responses(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Nest flat hits into one ``{"results": [...]}`` body per request.

    Entry i holds the hit with pos i; missing positions hold null and the list
    ends at the highest pos.  Requests without hits get an empty list.  This
    inverts ``explode_responses``.
    """
    per_request = (hits.groupBy("request_id")
                   .agg(F.map_from_entries(F.collect_list(F.struct("pos", hit_json(F.struct(
                       *[F.col(c) for c in HIT_FIELDS]))))).alias("by_pos"),
                        F.max("pos").alias("max_pos")))
    ids = requests.select("request_id").distinct()
    joined = ids.join(per_request, "request_id", "left")
    entries = F.transform(F.sequence(F.lit(1), F.coalesce(F.col("max_pos"), F.lit(0))),
                          lambda p: F.coalesce(F.try_element_at(F.col("by_pos"), p), F.lit("null")))
    body = F.when(F.col("max_pos").isNull(), F.lit('{"results":[]}')).otherwise(
        F.concat(F.lit('{"results":['), F.array_join(entries, ","), F.lit("]}")))
    return joined.select("request_id", body.alias("body"))


# Reference SQL (DuckDB) for the final attempt of each request.
LATEST_RESPONSE_ATTEMPT_SQL = """
WITH r AS (SELECT DISTINCT * FROM search_responses),
x AS (SELECT *, count(*) OVER w AS n_attempts,
             max(CASE WHEN attempt = 1 THEN http_status END) OVER w AS first_status,
             row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) AS rn
      FROM r WINDOW w AS (PARTITION BY request_id))
SELECT request_id, attempt, CAST(n_attempts AS INTEGER) AS n_attempts, first_status, http_status,
       error_kind, received_ts
FROM x WHERE rn = 1
"""
