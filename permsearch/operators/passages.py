"""Query-biased passages of a document body: snippet, answer and segment.

A body has three kinds of passage unit: sentences (answers), lines (segments)
and windows of 30 words starting every 15 words (snippets).  A unit's score for
a hit is the number of distinct query terms among its terms; the best unit of
a kind has the highest positive score, ties by the earliest unit, and a best
score of zero gives null.

The work is split so that whatever depends on the document alone runs once per
distinct candidate document, however many requests retrieved it:

* ``passage_units`` splits the body into words, sentences and lines;
* ``passage_postings`` inverts them: per (datastore_id, doc_id, term), the
  set of units holding the term, for terms that some query has for the document.

A document's postings then lie beside its texts, in one row, and each hit joins
that row on (datastore_id, doc_id).  As a unit's terms and the query's terms are
both distinct, a unit's score is how often it occurs in the postings of the
query's terms.  Hits move once, whatever the number of units that match them,
and no per-hit loop runs over the whole body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permsearch.functions.arrays import explode_rows
from permsearch.functions.text import distinct_terms, paragraphs, sentences, ws_split

SNIPPET_WORDS = 30
DOC_KEY = ["datastore_id", "doc_id"]
UNIT_COLUMNS = ["_words", "_sents", "_paras"]

# Unit kinds, as small codes in the postings.
ANSWER, SEGMENT, SNIPPET = 0, 1, 2


def passage_units(docs: DataFrame, body: str = "body") -> DataFrame:
    """Per document: the body's words, sentences and lines (``UNIT_COLUMNS``)."""
    b = F.col(body)
    return (docs.withColumn("_words", ws_split(b))
            .withColumn("_sents", sentences(b))
            .withColumn("_paras", paragraphs(b)))


def unit_texts(words: int = SNIPPET_WORDS) -> Column:
    """All passage units of a document (``passage_units``) as structs of kind, 0-based unit index and text.

    Snippet window ``k`` holds words ``[k*step, k*step + words)`` with
    ``step = words // 2``; there is a window wherever the body has a word at its start.
    """
    step = max(words // 2, 1)

    def tagged(kind: int, texts: Column) -> Column:
        return F.transform(texts, lambda text, unit: F.struct(F.lit(kind).alias("kind"), unit.alias("unit"), text.alias("text")))

    starts = F.when(F.size("_words") > 0, F.sequence(F.lit(1), F.size("_words"), F.lit(step))).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda start: F.array_join(F.slice("_words", start, words), " "))
    return F.concat(tagged(ANSWER, F.col("_sents")), tagged(SEGMENT, F.col("_paras")), tagged(SNIPPET, windows))


def passage_postings(units: DataFrame, asked: str, words: int = SNIPPET_WORDS) -> DataFrame:
    """(datastore_id, doc_id, term, units): the passage units holding each of the terms in the array ``asked``.

    The ``units`` column is an array of ``struct(kind, unit)``, ``unit`` being
    the 0-based sentence, line or window index.  The group of a (document, term)
    is bounded by the document's length.  Terms that no query has for a
    document are dropped where its text is read, so that they never move.
    """
    texts = explode_rows(units, [*DOC_KEY, asked], unit_texts(words), "_u")
    held = F.array_intersect(distinct_terms(F.col("_u.text")), asked)
    rows = explode_rows(texts, [*DOC_KEY, F.struct("_u.kind", "_u.unit").alias("_unit")], held, "term")
    return rows.groupBy(*DOC_KEY, "term").agg(F.collect_set("_unit").alias("units"))


def units_by_term(postings: DataFrame) -> DataFrame:
    """One row per document: ``_held``, a map from term to the unit indexes that hold it, as one array per kind."""
    by_kind = F.array(*[F.transform(F.filter("units", lambda u: u["kind"] == kind), lambda u: u["unit"]) for kind in (ANSWER, SEGMENT, SNIPPET)])
    return postings.groupBy(*DOC_KEY).agg(F.map_from_entries(F.collect_list(F.struct("term", by_kind))).alias("_held"))


def best_unit(kind: int, qterms: str) -> Column:
    """The unit of ``kind`` that holds the most query terms, the earliest of equals, or null; reads ``_held``."""
    found = F.transform(F.array_intersect(qterms, F.map_keys("_held")), lambda term: F.col("_held")[term][kind])

    def step(best: Column, unit: Column) -> Column:
        # Equal units follow each other.
        n = F.when(unit == best["last"], best["n"] + 1).otherwise(1)
        return F.struct(unit.alias("last"), n.alias("n"), F.greatest(n, best["most"]).alias("most"),
                        F.when(n > best["most"], unit).otherwise(best["unit"]).alias("unit"))

    none = F.lit(None).cast("int")
    start = F.struct(none.alias("last"), F.lit(0).alias("n"), F.lit(0).alias("most"), none.alias("unit"))
    return F.aggregate(F.sort_array(F.flatten(found)), start, step, lambda best: best["unit"])


def choose_passages(hits: DataFrame, docs: DataFrame, qterms: str = "qterms",
                    words: int = SNIPPET_WORDS, body: str = "body") -> DataFrame:
    """Add ``answer`` (best sentence), ``segment`` (best line) and ``snippet``
    (best window of ``words`` words) to every hit.

    ``hits`` carries datastore_id, doc_id and the query's distinct terms in
    ``qterms``; ``docs`` holds the hits' documents, one row per document (any
    other columns it has are kept).  The result has one row per hit, with the
    documents' columns but without ``body``.
    """
    step = max(words // 2, 1)
    asked = explode_rows(hits, DOC_KEY, qterms, "term").groupBy(*DOC_KEY).agg(F.collect_set("term").alias("_asked"))
    # Bodies are split after the join, as they are smaller than their units.
    postings = passage_postings(passage_units(docs.select(*DOC_KEY, body).join(asked, DOC_KEY), body), "_asked", words)
    texts = passage_units(docs, body).drop(body).join(units_by_term(postings), DOC_KEY, "left")
    j = hits.join(texts, DOC_KEY)
    window = F.slice("_words", best_unit(SNIPPET, qterms) * F.lit(step) + F.lit(1), words)
    return (j.withColumns({"answer": F.try_element_at("_sents", best_unit(ANSWER, qterms) + F.lit(1)),
                           "segment": F.try_element_at("_paras", best_unit(SEGMENT, qterms) + F.lit(1)),
                           "snippet": F.array_join(window, " ")})
            .drop("_held", *UNIT_COLUMNS))
