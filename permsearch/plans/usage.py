"""Reports on how the search service is used: quotas, rephrased queries, access, and a switch-over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permsearch.functions.text import collapse_ws
from permsearch.operators.acl import build_acl_index, filter_by_acl, hit_datastore
from permsearch.operators.corpus import DOC_KEY, current_versions
from permsearch.operators.requests import dedupe_requests, prepare_requests
from permsearch.operators.responses import explode_hits
from permsearch.operators.retrieval import materialised
from permsearch.plans.search import answers, retrieve_indexed, search_context
from permsearch.plans.stored_index import SearchIndex
from permsearch.plans.stored import classified, utc_day

DAY = 86_400_000_000  # microseconds


def quota_usage_by_project(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Service calls per billed project and UTC day, with the busiest minute.

    Calls are first counted per minute, so that a project with most of the
    calls is summed from many small groups.  A request counts on each day that
    it made calls on.  Calls of unknown requests have a null project.
    """
    calls = responses.select("request_id", "attempt", "received_ts", "http_status").dropDuplicates(["request_id", "attempt"])
    first = F.row_number().over(Window.partitionBy("request_id", "day").orderBy("attempt")) == 1
    owned = (calls.join(dedupe_requests(requests).select("request_id", "project_id"), "request_id", "left")
             .withColumns({"day": utc_day("received_ts"), "minute": F.floor(F.unix_micros("received_ts") / 60_000_000)})
             .withColumn("first", first))
    minutes = owned.groupBy("project_id", "day", "minute").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("first").alias("requests"),
        F.count_if(F.col("http_status") == 429).alias("limited"))
    return minutes.groupBy("project_id", "day").agg(
        F.sum("calls").alias("n_calls"), F.sum("requests").alias("n_requests"),
        F.sum("limited").alias("n_rate_limited"), F.max("calls").alias("peak_per_minute"))


def query_reformulations(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Queries that found nothing, with what the same user asked next successfully within 24 hours.

    The next success lies on the failed request's day or the day after.  Each
    success therefore goes to its own day and the one before, and a user's
    requests are ordered day by day, however many there are.
    """
    asked = classified(requests, responses).where((F.col("source") == "session") & F.col("status").isin("NO_MATCH", "OK"))
    day = F.floor(F.unix_micros("ts") / DAY)
    found = F.col("status") == "OK"
    line = asked.select("request_id", "principal", F.unix_micros("ts").alias("at"), found.alias("found"),
                        collapse_ws(F.lower("clean_query")).alias("asked"),
                        F.explode(F.when(found, F.array(day, day - 1)).otherwise(F.array(day))).alias("day"))
    later = Window.partitionBy("principal", "day").orderBy(F.desc("at"), F.desc("request_id")).rowsBetween(Window.unboundedPreceding, -1)
    success = F.last(F.when(F.col("found"), F.struct("at", "asked")), ignorenulls=True).over(later)
    pairs = (line.withColumn("next", success).where(~F.col("found"))
             .where((F.col("next.at") - F.col("at") <= DAY) & (F.col("next.asked") != F.col("asked"))))
    return pairs.groupBy(F.col("asked").alias("failed_query"), F.col("next.asked").alias("next_query")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("principal").alias("n_principals"))


def access_review(principals: DataFrame, docs: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """What each principal may read, against what its answered requests have shown it."""
    readable = build_acl_index(docs).groupBy("principal").agg(F.count(F.lit(1)).alias("n_readable"))
    asked = prepare_requests(requests).groupBy("principal").agg(
        F.count(F.lit(1)).alias("n_requests"), F.max("ts").alias("last_request_ts"))
    hits = explode_hits(classified(requests, responses).where("status = 'OK'"), ["principal"])
    shown = (filter_by_acl(hits.withColumn("datastore_id", hit_datastore("name")),
                           current_versions(docs, ["doc_key", "allowed", "updated_ts"]))
             .select("principal", *DOC_KEY).distinct().groupBy("principal").agg(F.count(F.lit(1)).alias("n_shown")))
    review = principals.select("principal_id", "principal", "disabled")
    for counts in (readable, asked, shown):
        review = review.join(counts, "principal", "left")
    review = review.fillna(0, ["n_readable", "n_requests", "n_shown"])
    return review.select("principal_id", "principal", "disabled", "n_readable", "n_requests", "last_request_ts",
                         "n_shown", (F.col("n_readable") - F.col("n_shown")).alias("n_unused"))


def compare_with_service(requests: DataFrame, responses: DataFrame, index: SearchIndex, datastores: DataFrame,
                         k: int = 3) -> DataFrame:
    """Per request, the documents that the service found against the ``k`` that search cites."""
    prepared, routed = search_context(requests, datastores)
    document = F.struct(*DOC_KEY)
    own = materialised(retrieve_indexed(routed, index, k).groupBy("request_id")
                       .agg(F.array_sort(F.collect_list(F.struct("pos", document.alias("d")))).alias("own"))
                       .select("request_id", F.transform("own", lambda x: x["d"]).alias("own")))
    status = answers(prepared, own.select("request_id", F.size("own").alias("n"), F.lit("").alias("text")))
    served = F.transform("hits", lambda h: F.struct(hit_datastore(h["name"]).alias("datastore_id"), h["doc_id"].alias("doc_id")))
    both = (classified(requests, responses)
            .select("request_id", F.col("status").alias("service_status"), F.when(F.col("status") == "OK", served).alias("served"))
            .join(status.select("request_id", F.col("status").alias("own_status")), "request_id").join(own, "request_id", "left"))
    none = F.array().cast("array<struct<datastore_id:string,doc_id:string>>")
    named = F.array_distinct(F.filter("served", lambda d: d["datastore_id"].isNotNull() & d["doc_id"].isNotNull()))
    both = both.withColumns({"named": F.coalesce(named, none), "own": F.coalesce("own", none)})
    return both.select("request_id", "service_status", "own_status", F.size("named").alias("n_service"),
                       F.size("own").alias("n_own"), F.size(F.array_intersect("named", "own")).alias("n_common"),
                       F.when((F.col("service_status") == "OK") & (F.col("own_status") == "OK"),
                              F.get("served", F.lit(0)) == F.get("own", F.lit(0))).alias("same_top"))
