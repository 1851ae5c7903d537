"""Jobs: each reads the stored tables from ``tables_dir`` and returns a DataFrame.

Jobs whose purpose is to persist a table (a de-duplicated log, a quarantine,
the corpus, the ACL and term indexes, answers, evaluations) write it under the
session's output root (see ``permsearch.session.output_root``) and return the
stored table.  The others return a lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.operators import acl as acl_ops
from permsearch.operators import corpus as corpus_ops
from permsearch.operators import evaluate as eval_ops
from permsearch.operators import render as render_ops
from permsearch.operators import rerank as rerank_ops
from permsearch.operators import responses as resp_ops
from permsearch.operators import retrieval as retr_ops
from permsearch.operators import routing as route_ops
from permsearch.operators.requests import clean_queries as clean_op
from permsearch.operators.requests import dedupe_requests as dedupe_op
from permsearch.operators.requests import prepare_requests, resolve_principals as principals_op
from permsearch.plans import search as search_plan
from permsearch.plans import stored, usage
from permsearch.plans.quality import evaluate_retrieval as evaluate_retrieval_op
from permsearch.plans.stored_index import SearchIndex, open_index, synced_index
from permsearch.session import fresh_path, shared_path
from permsearch.sources.mappings import Mapping, add_source, mapped, read_sources
from permsearch.sources.tables import read_table, table_path, write_and_reload


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _persist(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    return write_and_reload(spark, df, fresh_path(spark, name), partition_by)


# --- requests -------------------------------------------------------------

def dedupe_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log with one row per request_id, written as a table."""
    return _persist(spark, dedupe_op(_t(spark, tables_dir, "search_requests")), "requests_deduped")


def clean_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = dedupe_op(_t(spark, tables_dir, "search_requests"))
    return clean_op(r).select("request_id", "valid", "clean_query")


def resolve_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = dedupe_op(_t(spark, tables_dir, "search_requests"))
    return principals_op(r).select("request_id", "principal", "source",
                                   F.col("auth_status").alias("status"))


def fallback_identity_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.fallback_identity_usage(_t(spark, tables_dir, "search_requests"))


def engine_daily_principals_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.engine_daily_principals_approx(_t(spark, tables_dir, "search_requests"))


# --- routing --------------------------------------------------------------

def _routing_inputs(spark, tables_dir):
    return (dedupe_op(_t(spark, tables_dir, "search_requests")),
            _t(spark, tables_dir, "datastores"))


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_ops.route_requests(*_routing_inputs(spark, tables_dir))


def route_resolution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_ops.route_resolution_report(*_routing_inputs(spark, tables_dir))


def unroutable_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests no datastore can serve, written to a quarantine table."""
    df = route_ops.unroutable_requests(*_routing_inputs(spark, tables_dir))
    return _persist(spark, df, "quarantine_unroutable")


def residency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engines through which one region's requests reach datastores kept in another."""
    return route_ops.residency_audit(prepare_requests(_t(spark, tables_dir, "search_requests")), _t(spark, tables_dir, "datastores"))


# --- stored responses -----------------------------------------------------

def _logs(spark, tables_dir):
    return _t(spark, tables_dir, "search_requests"), _t(spark, tables_dir, "search_responses")


def latest_response_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resp_ops.latest_response_attempt(_t(spark, tables_dir, "search_responses"))


def explode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resp_ops.explode_responses(_t(spark, tables_dir, "search_responses"))


def normalize_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_ops.normalize_hits(explode_responses(spark, tables_dir))


def select_excerpts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_ops.select_excerpts(explode_responses(spark, tables_dir))


def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.classify_outcomes(*_logs(spark, tables_dir))


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final responses that cannot be decoded, written to a quarantine folder."""
    df = resp_ops.quarantine_bad_responses(_t(spark, tables_dir, "search_responses"))
    return _persist(spark, df, "quarantine_bad_responses")


def format_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.format_citations(*_logs(spark, tables_dir))


def render_stored_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per logged request, written as the answers table."""
    return _persist(spark, stored.render_stored_responses(*_logs(spark, tables_dir)), "stored_answers")


def summarize_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.summarize_results(*_logs(spark, tables_dir))


def pack_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = _logs(spark, tables_dir)
    return resp_ops.pack_responses(requests, resp_ops.explode_responses(responses))


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rerank_ops.top_k(explode_responses(spark, tables_dir), 3).select("request_id", "pos", "doc_id")


def rank_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hits re-ranked by snippet length, a stand-in score column."""
    hits = explode_responses(spark, tables_dir)
    score = F.coalesce(F.length("snippet"), F.lit(0)).cast("double")
    return rerank_ops.rank_hits(hits, score).select("request_id", "pos", "orig_pos", "score")


def rerank_with(spark: SparkSession, tables_dir: str, fn=rerank_ops.reverse_order) -> DataFrame:
    requests, responses = _logs(spark, tables_dir)
    prepared = prepare_requests(requests)
    decoded = resp_ops.decode_responses(resp_ops.final_responses(responses))
    return rerank_ops.rerank_with(prepared, decoded, fn)


def rerank_stored_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.rerank_stored_hits(*_logs(spark, tables_dir))


def rerank_top_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.rerank_top_changes(*_logs(spark, tables_dir))


def zero_match_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.zero_match_queries(*_logs(spark, tables_dir))


def status_counts_by_engine_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.status_counts_by_engine_day(*_logs(spark, tables_dir))


def response_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.response_delay_quantiles(*_logs(spark, tables_dir))


def quota_usage_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.quota_usage_by_project(*_logs(spark, tables_dir))


def query_reformulations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.query_reformulations(*_logs(spark, tables_dir))


# --- corpus and permissions -----------------------------------------------

def _docs(spark, tables_dir):
    return _t(spark, tables_dir, "docs")


def _current(spark, tables_dir, fields=None):
    return corpus_ops.current_versions(_docs(spark, tables_dir), fields or search_plan.CORPUS_FIELDS)


def build_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified corpus, written partitioned by datastore_id."""
    df = corpus_ops.build_corpus(_docs(spark, tables_dir), _t(spark, tables_dir, "tickets"))
    return _persist(spark, df, "corpus", "datastore_id")


PEOPLE = Mapping("people", "principals", {"doc_id": "principal_id", "name": "principal", "title": "principal", "description": "kind", "updated_ts": "created_ts"},
                 readers=["principal"], always=[corpus_ops.ALL_STAFF])
WEB = Mapping("web", "pages", {"doc_id": "page_id", "name": "url", "link": "url", "body": "html"}, always=[corpus_ops.ALL_STAFF])


def map_sources(spark: SparkSession, tables_dir: str, mappings: tuple[Mapping, ...] = (PEOPLE, WEB)) -> DataFrame:
    """Add the sources that ``mappings`` describe to a stored corpus, by default people and web pages, and return their rows."""
    path = shared_path(spark, "mapped_corpus", tables_dir)
    for mapping in mappings:
        add_source(mapped(spark.read.parquet(table_path(tables_dir, mapping.table)), mapping), path)
    return read_sources(spark, path, [mapping.name for mapping in mappings])


def corpus_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.corpus_latest_versions(_docs(spark, tables_dir))


def corpus_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.corpus_quality_report(_docs(spark, tables_dir))


def upsert_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the corpus state and store it (tombstones
    included); returns the live documents."""
    state = corpus_ops.merge_changes(corpus_ops.initial_state(_docs(spark, tables_dir)),
                                     _t(spark, tables_dir, "doc_updates"))
    stored_state = _persist(spark, state, "corpus_state")
    return corpus_ops.live_corpus(stored_state)


def quarantine_stale_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = corpus_ops.quarantine_stale_updates(_docs(spark, tables_dir), _t(spark, tables_dir, "doc_updates"))
    return _persist(spark, df, "quarantine_stale_updates")


def acl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_ops.acl_changes(_docs(spark, tables_dir), _t(spark, tables_dir, "doc_updates"))


def build_acl_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants (principal, datastore_id, doc_id), written partitioned by datastore_id."""
    return _persist(spark, acl_ops.build_acl_index(_docs(spark, tables_dir)), "acl_index", "datastore_id")


def build_access_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents by access class; the readers of each class are written once, as the table ``class_readers``."""
    _persist(spark, acl_ops.class_readers(_current(spark, tables_dir, ["doc_key", "allowed", "updated_ts"])), "class_readers")
    return acl_ops.access_classes(_docs(spark, tables_dir))


def visible_docs_per_principal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acl_ops.visible_docs_per_principal(_t(spark, tables_dir, "principals"),
                                              acl_ops.build_acl_index(_docs(spark, tables_dir)))


def access_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused access per principal, so that its owners can withdraw it."""
    return usage.access_review(_t(spark, tables_dir, "principals"), _docs(spark, tables_dir), *_logs(spark, tables_dir))


def acl_entry_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acl_ops.acl_entry_anomalies(_t(spark, tables_dir, "principals"), _docs(spark, tables_dir))


def _stored_hits_with_principal(spark, tables_dir, ok_only: bool) -> DataFrame:
    requests, responses = _logs(spark, tables_dir)
    if ok_only:
        c = stored.classified(requests, responses).where(F.col("status") == F.lit("OK"))
        hits = resp_ops.explode_hits(c, keep=["principal"])
    else:
        decoded = resp_ops.decode_responses(resp_ops.final_responses(responses))
        principals = prepare_requests(requests).select("request_id", "principal")
        hits = resp_ops.explode_hits(decoded).join(principals, "request_id", "left")
    return hits.withColumn("datastore_id", acl_ops.hit_datastore("name"))


def filter_by_acl(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = _stored_hits_with_principal(spark, tables_dir, ok_only=False)
    return acl_ops.filter_by_acl(hits, _current(spark, tables_dir, ["doc_key", "allowed", "updated_ts"]))


def citation_access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = _stored_hits_with_principal(spark, tables_dir, ok_only=True)
    return acl_ops.citation_access_audit(hits, _current(spark, tables_dir, ["doc_key", "allowed", "updated_ts"]))


def revoked_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = _stored_hits_with_principal(spark, tables_dir, ok_only=True)
    kept = acl_ops.filter_by_acl(hits, _current(spark, tables_dir, ["doc_key", "allowed", "updated_ts"]))
    new = corpus_ops.upsert_corpus(_docs(spark, tables_dir), _t(spark, tables_dir, "doc_updates"))
    return acl_ops.revoked_citations(kept, new)


# --- retrieval and search -------------------------------------------------

def build_term_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-datastore postings, written partitioned by datastore_id."""
    cur = _current(spark, tables_dir, ["doc_key", "title", "body", "updated_ts"])
    return _persist(spark, retr_ops.build_term_index(cur), "term_index", "datastore_id")


def _index(spark: SparkSession, tables_dir: str) -> SearchIndex:
    """The index that all searches over these tables share; only documents changed since the last run are indexed."""
    return search_plan.docs_index(_docs(spark, tables_dir), shared_path(spark, "search_index", tables_dir))


def refresh_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a stored index of docs up to date from the change feed and return its term index.

    A first run starts from the index of docs as they are.
    """
    path, docs = shared_path(spark, "refreshed_index", tables_dir), _docs(spark, tables_dir)
    if open_index(spark, path) is None:
        synced_index(search_plan.described(docs, corpus_ops.current_versions(docs, corpus_ops.CORPUS_COLUMNS[:1] + corpus_ops.CORPUS_COLUMNS[3:])), path)
    merged = corpus_ops.upsert_corpus(docs, _t(spark, tables_dir, "doc_updates"))
    return synced_index(search_plan.described(docs, merged), path).term_index()


def _search_inputs(spark, tables_dir):
    return (_t(spark, tables_dir, "search_requests"), None, _t(spark, tables_dir, "datastores"))


def _search_context(spark, tables_dir):
    return search_plan.search_context(_t(spark, tables_dir, "search_requests"), _t(spark, tables_dir, "datastores"))


def retrieve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_plan.retrieve_indexed(_search_context(spark, tables_dir)[1], _index(spark, tables_dir))


def correct_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    index = _index(spark, tables_dir)
    return retr_ops.correct_terms(_search_context(spark, tables_dir)[1], index.current("postings"), index.readers, index.terms)


def _passage_job(spark, tables_dir, field):
    hits = search_plan.retrieved_hits(*_search_context(spark, tables_dir), _index(spark, tables_dir), depth=3)
    return hits.select("request_id", "pos", F.col("hit." + field).alias(field))


def extract_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _passage_job(spark, tables_dir, "snippet")


def extract_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _passage_job(spark, tables_dir, "answer")


def extract_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _passage_job(spark, tables_dir, "segment")


def search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every logged request, written as the answers table."""
    answers = search_plan.search(*_search_inputs(spark, tables_dir), index=_index(spark, tables_dir))
    return _persist(spark, answers, "search_answers")


def search_with_reranker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_plan.search(*_search_inputs(spark, tables_dir), reranker="saturated", index=_index(spark, tables_dir))


def compare_with_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the logged requests and compare each answer with the service's."""
    return usage.compare_with_service(*_logs(spark, tables_dir), _index(spark, tables_dir), _t(spark, tables_dir, "datastores"))


def search_live_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers over tickets and the documents as the change feed leaves them, from a stored index that follows both."""
    docs = _docs(spark, tables_dir)
    merged = search_plan.described(docs, corpus_ops.upsert_corpus(docs, _t(spark, tables_dir, "doc_updates")))
    corpus = merged.unionByName(search_plan.tickets_corpus(_t(spark, tables_dir, "tickets")))
    index = synced_index(corpus, shared_path(spark, "live_index", tables_dir))
    answers = search_plan.search(*_search_inputs(spark, tables_dir), index=index, everywhere=[corpus_ops.TICKETS])
    return _persist(spark, answers, "live_answers")


# --- judgments and evaluation ---------------------------------------------

def _judgments(spark, tables_dir):
    return _t(spark, tables_dir, "judgments")


def read_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.read_judgments(_judgments(spark, tables_dir))


def read_judgment_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.read_judgment_hits(_judgments(spark, tables_dir))


def rerank_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.rerank_judgments(_judgments(spark, tables_dir), "overlap")


def rerank_prefix_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.rerank_judgments(_judgments(spark, tables_dir), "prefix_tf")


def rerank_saturated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.rerank_judgments(_judgments(spark, tables_dir), "saturated")


def verify_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.verify_rankings(_judgments(spark, tables_dir))


def precision_at_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.precision_at_1(_judgments(spark, tables_dir))


def ranker_target_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.ranker_target_positions(_judgments(spark, tables_dir))


def ranker_regressions_by_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.ranker_regressions(_judgments(spark, tables_dir))


def tune_reranker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.tune_saturated(_judgments(spark, tables_dir))


def evaluate_retrieval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate_retrieval_op(_judgments(spark, tables_dir), _docs(spark, tables_dir))


def evaluate_custom_rankers(spark: SparkSession, tables_dir: str, rankers: dict) -> DataFrame:
    """Evaluations of the functions in ``rankers``, by name, written as JSON Lines."""
    return _write_json_evaluations(spark, tables_dir, eval_ops.evaluate_functions(_judgments(spark, tables_dir), rankers), "custom_evaluations")


def evaluate_rankers_by_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eval_ops.evaluate_rankers(_judgments(spark, tables_dir), by_set=True)


def _write_json_evaluations(spark: SparkSession, tables_dir: str, df: DataFrame, name: str) -> DataFrame:
    path = shared_path(spark, name, tables_dir)
    eval_ops.write_evaluations(df, path)
    return eval_ops.read_evaluations(spark, path).select(*df.columns)


def evaluate_rankers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluations of the four rankers, written as JSON Lines."""
    df = eval_ops.evaluate_rankers(_judgments(spark, tables_dir))
    return _write_json_evaluations(spark, tables_dir, df, "evaluations")


def write_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluations plus an unusable ranker's row, written as JSON Lines and read back."""
    j = _judgments(spark, tables_dir)
    df = eval_ops.evaluate_rankers(j).unionByName(eval_ops.unusable_ranker_row(j))
    return _write_json_evaluations(spark, tables_dir, df, "evaluations_with_unusable")
