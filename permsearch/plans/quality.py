"""How well corpus search finds the documents that labelled queries ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permsearch.functions.arrays import explode_rows
from permsearch.functions.text import distinct_terms, strip_ws
from permsearch.operators.corpus import DOC_KEY, current_versions
from permsearch.operators.requests import clean_queries
from permsearch.operators.retrieval import datastore_lengths, document_terms, materialised, retrieve_terms, term_counts

ANYONE = "*"


def evaluate_retrieval(judgments: DataFrame, docs: DataFrame) -> DataFrame:
    """Per judgment set: how often the labelled title is among the 1, 3 and 50 best documents, and the mean reciprocal rank.

    All datastores are searched, whoever may read their documents.  Equal
    queries are searched once.  Blank queries and blank targets find nothing.
    """
    current = current_versions(docs, ["doc_key", "title", "body", "updated_ts"])
    words = materialised(document_terms(current).withColumn("dl", F.size("t")))
    counts, stats = materialised(term_counts(words)), datastore_lengths(words)
    target = strip_ws(F.col("target_top_title"))
    judged = clean_queries(judgments).select("set_name", "clean_query", F.when(target != "", target).alias("title"))
    asked = judged.select("clean_query").where("clean_query is not null").distinct()
    # Only datastores that hold one of a query's terms can answer it.
    routed = (explode_rows(asked, ["clean_query"], distinct_terms(F.col("clean_query")), "term")
              .join(counts.select("term", "datastore_id"), "term").select("clean_query", "datastore_id").distinct()
              .withColumns({"request_id": F.col("clean_query"), "principal": F.lit(ANYONE)}))
    titles = current.select(*DOC_KEY, strip_ws(F.col("title")).alias("title"))
    found = retrieve_terms(materialised(routed), words, counts, stats, words.select(*DOC_KEY, F.lit(ANYONE).alias("class_id")),
                           asked.sparkSession.createDataFrame([(ANYONE, ANYONE)], "class_id string, principal string"))
    places = (found.join(titles, DOC_KEY)
              .groupBy(F.col("request_id").alias("clean_query"), "title").agg(F.min("pos").alias("target_pos")))
    pos = F.col("target_pos")
    return judged.join(places, ["clean_query", "title"], "left").groupBy("set_name").agg(
        F.count(F.lit(1)).alias("n_judgments"), F.count_if(pos <= 1).alias("n_top1"), F.count_if(pos <= 3).alias("n_top3"),
        F.count_if(pos <= 50).alias("n_top50"), F.avg(F.coalesce(1 / pos, F.lit(0.0))).alias("mrr"))
