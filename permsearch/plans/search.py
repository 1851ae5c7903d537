"""The search tool as one lazy plan: requests in, one answer row per request out.

validate query and identity -> route -> BM25 over postings with the ACL applied
-> (optional rerank) -> top k -> passages -> citations.  Requests that fail a
check never reach retrieval; the final left join from the request table keeps
exactly one row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permsearch.functions.arrays import explode_rows
from permsearch.functions.text import distinct_terms
from permsearch.operators.corpus import DOC_KEY, current_versions, map_tickets
from permsearch.operators.passages import choose_passages
from permsearch.operators.render import render_hits, render_renumbered
from permsearch.operators.requests import prepare_requests
from permsearch.operators.rerank import RERANKERS, rank_hits, ranker_snippet, ranker_title, top_k
from permsearch.operators.retrieval import DEPTH, materialised, retrieve_terms
from permsearch.operators.routing import routes_per_request
from permsearch.plans.stored_index import FIELDS, SearchIndex, synced_index
from permsearch.session import fresh_path

CORPUS_FIELDS = ["doc_key", *FIELDS, "allowed", "updated_ts"]


def docs_index(docs: DataFrame, path: str) -> SearchIndex:
    """The stored index in ``path``, brought up to the current versions of ``docs``."""
    return synced_index(current_versions(docs, CORPUS_FIELDS), path)


def described(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """``corpus`` with what a citation shows beside title and body, taken from the current versions of ``docs``."""
    shown = ["name", "link", "url", "html_url", "description"]
    known = current_versions(docs, ["doc_key", "updated_ts", *shown]).select(*DOC_KEY, *shown)
    return corpus.join(known, DOC_KEY, "left").select(*DOC_KEY, *CORPUS_FIELDS)


def tickets_corpus(tickets: DataFrame) -> DataFrame:
    """Tickets as documents to index."""
    none = F.lit(None).cast("string")
    return map_tickets(tickets).select(*DOC_KEY, F.xxhash64("doc_id").alias("doc_key"), "name", "title", "link", none.alias("url"), none.alias("html_url"),
                                       "description", "body", F.col("allowed_principals").alias("allowed"), "updated_ts")


def search_context(requests: DataFrame, datastores: DataFrame, everywhere: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Prepared requests with their routes, and one row per (request, datastore) for those
    with a valid query and an identity.

    Requests that have a route also search the datastores named in ``everywhere``.
    """
    prepared = routes_per_request(prepare_requests(requests), datastores)
    if everywhere:
        routes = F.col("datastore_ids")
        more = F.array_union(routes, F.array(*map(F.lit, everywhere)))
        prepared = prepared.withColumn("datastore_ids", F.when(F.size(routes) > 0, more).otherwise(routes))
    routed = explode_rows(prepared.where(F.col("valid") & F.col("principal").isNotNull()),
                          ["request_id", "principal", "clean_query"], "datastore_ids", "datastore_id")
    return prepared, routed


def retrieve_indexed(routed: DataFrame, index: SearchIndex, depth: int = DEPTH) -> DataFrame:
    """Top ``depth`` readable documents per request by BM25, from a stored index."""
    return retrieve_terms(materialised(routed), index.words(), index.terms, index.datastores, index.documents, index.readers, depth)


def reranked(hits: DataFrame, docs: DataFrame, reranker: str, k: int) -> DataFrame:
    """The ``k`` best of each request's hits by a reranker's score, numbered anew.

    Hits are scored where their documents lie, so that of each candidate only
    its score moves on, and no text.
    """
    h = {"derived_title": F.col("title"), "struct_title": F.lit(None).cast("string"), "snippet": F.col("snippet")}
    texts = choose_passages(hits, docs.select(*DOC_KEY, "title", "body")).select(
        "request_id", "pos", *DOC_KEY, "clean_query", ranker_title(h).alias("title"), ranker_snippet(h).alias("snippet"))
    scored = texts.select("request_id", "pos", *DOC_KEY, RERANKERS[reranker](F.col("clean_query"), F.col("title"), F.col("snippet")).alias("score"))
    return top_k(rank_hits(scored, "score"), k).select("request_id", "pos", *DOC_KEY, "score")


def retrieved_hits(prepared: DataFrame, routed: DataFrame, index: SearchIndex, depth: int, reranker: str | None = None) -> DataFrame:
    """The ``depth`` best documents per request as hit rows carrying display fields and passages.

    With ``reranker`` they are the best of ``DEPTH`` candidates by its score.
    Only the documents on the cut candidate list are read with their bodies;
    their passage units are built once per document and matched to each hit's
    query terms by a join (see ``permsearch.operators.passages``).
    """
    # The cut candidate list and its documents are each read twice below;
    # writing them once to the checkpoint folder keeps retrieval from running
    # twice.  Both hold at most depth rows per request.
    ret = materialised(retrieve_indexed(routed, index, DEPTH if reranker else depth))
    docs = materialised(index.texts().select(*DOC_KEY, *FIELDS).join(ret.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi"))
    q = prepared.select("request_id", "clean_query", distinct_terms(F.col("clean_query")).alias("qterms"))
    if reranker:
        ret = materialised(reranked(ret.drop("score").join(q, "request_id"), docs, reranker, depth))
    h = choose_passages(ret.join(q, "request_id"), docs)
    return h.select(
        "request_id", "pos", "score", "clean_query",
        F.struct(F.col("pos"), F.col("doc_id"), F.col("name"),
                 F.col("title").alias("derived_title"), F.col("link").alias("derived_link"),
                 F.lit(None).cast("string").alias("struct_title"),
                 F.lit(None).cast("string").alias("struct_link"),
                 F.col("url").alias("struct_url"), F.col("html_url").alias("struct_html_url"),
                 F.col("description"), F.col("answer"), F.col("segment"), F.col("snippet")).alias("hit"))


def answers(prepared: DataFrame, rendered: DataFrame) -> DataFrame:
    """One answer row per request from its checks and its rendered hits."""
    j = prepared.join(rendered, "request_id", "left")
    status = (F.when(~F.col("valid"), F.lit("INVALID_QUERY"))
              .when(F.col("auth_status").isNotNull(), F.col("auth_status"))
              .when(F.size("datastore_ids") == 0, F.lit("HTTP_ERROR"))
              .when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit("NO_MATCH"))
              .otherwise(F.lit("OK")))
    ok = status == F.lit("OK")
    return j.select("request_id", status.alias("status"),
                    F.when(ok, F.col("n")).otherwise(F.lit(0)).cast("int").alias("n_hits"),
                    F.when(ok, F.col("text")).alias("text"))


def search(requests: DataFrame, docs: DataFrame | None, datastores: DataFrame, k: int = 3,
           reranker: str | None = None, index: SearchIndex | None = None, everywhere: list[str] | None = None) -> DataFrame:
    """Answer every request with its top ``k`` readable documents as citations.

    With ``reranker`` (a name in ``RERANKERS``) the ``DEPTH`` best BM25
    candidates are reordered by that reranker (title and best snippet) before
    the cut; without it, BM25 order is kept and only ``k`` are retrieved.
    With ``index`` ``docs`` is not read; without it, they are indexed for this
    search alone.  ``everywhere`` names datastores that every routed request
    searches too.
    """
    index = index or docs_index(docs, fresh_path(docs.sparkSession, "search_index"))
    prepared, routed = search_context(requests, datastores, everywhere)
    hits = retrieved_hits(prepared, routed, index, k, reranker)
    grouped = hits.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("pos", "hit"))).alias("hs"))
    top = F.transform("hs", lambda x: x["hit"])
    text = render_renumbered(top) if reranker else render_hits(top)
    rendered = grouped.select("request_id", F.size(top).alias("n"), text.alias("text"))
    return answers(prepared, rendered)
