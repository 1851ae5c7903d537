"""Lexical rerankers, stable ranking, top-k and user-supplied rerankers.

The three rerankers score a candidate from its lower-cased title and first
snippet with substring tests (not tokens: 'art' matches 'quarterly').  A
request's or judgment's candidates sit in one array, so scoring and the stable
sort run in-row with higher-order functions; nothing is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permsearch.functions.arrays import posexplode_rows
from permsearch.functions.text import count_occurrences, strip_ws, ws_split

Scorer = Callable[[Column, Column, Column], Column]


def ranker_title(h) -> Column:
    """Lower-cased derived title if non-empty, else struct title, else ''."""
    dt = h["derived_title"]
    return F.lower(F.coalesce(F.when(dt != F.lit(""), dt), h["struct_title"], F.lit("")))


def ranker_snippet(h) -> Column:
    return F.lower(F.coalesce(h["snippet"], F.lit("")))


def score_overlap(query: Column, title: Column, snippet: Column) -> Column:
    """Per distinct term: 1 if in title or snippet, 2 more if in title."""
    ts = F.array_distinct(ws_split(F.lower(query)))

    def step(acc, t):
        in_title = F.contains(title, t)
        in_any = in_title | F.contains(snippet, t)
        return (acc + F.when(in_any, F.lit(1.0)).otherwise(F.lit(0.0))
                + F.when(in_title, F.lit(2.0)).otherwise(F.lit(0.0)))
    return F.aggregate(ts, F.lit(0.0), step)


def score_prefix_tf(query: Column, title: Column, snippet: Column) -> Column:
    """Per term longer than 2 code points (length taken before lower-casing),
    repeats included: 5 if in title, 3 if the title starts with it, and 1.5 per
    non-overlapping occurrence in the snippet."""
    ts = F.transform(F.filter(ws_split(query), lambda t: F.length(t) > 2), lambda t: F.lower(t))

    def step(acc, t):
        return (acc + F.when(F.contains(title, t), F.lit(5.0)).otherwise(F.lit(0.0))
                + F.when(F.startswith(title, t), F.lit(3.0)).otherwise(F.lit(0.0))
                + F.lit(1.5) * count_occurrences(snippet, t))
    return F.aggregate(ts, F.lit(0.0), step)


def saturated_parts(query: Column, title: Column, snippet: Column) -> Column:
    """What ``score_saturated`` weighs: whether the title holds the whole query,
    and per distinct term (in code-point order) ln(1 + count) in title and snippet."""
    ts = F.array_sort(F.array_distinct(ws_split(F.lower(query))))
    return F.struct(F.contains(title, F.lower(strip_ws(query))).alias("phrase"), F.transform(ts, lambda t: F.struct(
        F.log1p(count_occurrences(title, t)).alias("title"), F.log1p(count_occurrences(snippet, t)).alias("snippet"))).alias("terms"))


def weigh(parts: Column, phrase: Column, title: Column, snippet: Column) -> Column:
    """Weighted sum of ``saturated_parts``, rounded to 6 places so that ties are repeatable."""
    base = F.when(parts["phrase"], phrase).otherwise(F.lit(0.0))
    return F.round(F.aggregate(parts["terms"], base, lambda acc, t: acc + title * t["title"] + snippet * t["snippet"]), 6)


def score_saturated(query: Column, title: Column, snippet: Column) -> Column:
    """15 if the whole stripped query is in the title, plus per distinct term
    6·ln(1 + title count) + 2·ln(1 + snippet count)."""
    return weigh(saturated_parts(query, title, snippet), F.lit(15.0), F.lit(6.0), F.lit(2.0))


RERANKERS: dict[str, Scorer] = {
    "overlap": score_overlap,
    "prefix_tf": score_prefix_tf,
    "saturated": score_saturated,
}


def rank_in_row(cands: Column, query: Column, scorer: Scorer, title: Callable[[Column], Column] = ranker_title) -> Column:
    """Sort a candidate array by score descending, ties by ``pos``; ``title`` takes the one to score from a candidate.

    Returns an array of ``struct(score, c)`` in the new order; no candidate is
    dropped.
    """
    # Texts are lower-cased first, once for all terms that are looked for in them.
    texts = F.transform(cands, lambda c: F.struct(title(c).alias("title"), ranker_snippet(c).alias("snippet"), c.alias("c")))
    scored = F.transform(texts, lambda x: F.struct(
        (F.lit(0.0) - scorer(query, x["title"], x["snippet"])).alias("neg"),
        x["c"]["pos"].alias("p"), x["c"].alias("c")))
    return F.transform(F.array_sort(scored), lambda x: F.struct(
        (F.lit(0.0) - x["neg"]).alias("score"), x["c"].alias("c")))


def explode_ranked(df: DataFrame, key: str, ranked: str) -> DataFrame:
    """One row per ranked candidate: ``key``, new ``pos``, ``orig_pos``, ``score``."""
    return (posexplode_rows(df, [key], ranked, "i", "r")
            .select(key, (F.col("i") + 1).cast("int").alias("pos"),
                    F.col("r.c.pos").cast("int").alias("orig_pos"),
                    (F.col("r.score") + F.lit(0.0)).alias("score")))


def rank_hits(hits: DataFrame, score: str | Column, group: str = "request_id",
              order: str = "pos") -> DataFrame:
    """Stable descending re-rank of each group's rows by ``score``.

    The old position is kept as ``orig_pos`` and ``pos`` becomes 1..n; ties
    keep their input order, and no row is dropped.  Hits decoded from stored
    responses are already partitioned by request, so the window adds no shuffle.
    """
    sc = F.col(score) if isinstance(score, str) else score
    w = Window.partitionBy(group).orderBy(sc.desc(), F.col("orig_pos").asc())
    return (hits.withColumnRenamed(order, "orig_pos")
            .withColumn("score", sc.cast("double"))
            .withColumn("pos", F.row_number().over(w).cast("int")))


def top_k(hits: DataFrame, k: int = 3, group: str = "request_id", order: str = "pos") -> DataFrame:
    """The ``k`` rows of each group with the smallest ``order`` value.

    Planned as a window group limit, which trims rows before and after the
    shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(order).asc())
    return hits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def reverse_order(query, hits):
    """A reference ranker that returns the hits in reverse order.

    It refuses (returns None) when there is no query; used to sanity-check
    ``rerank_with`` and as a worst-case baseline.
    """
    if query is None:
        return None
    return list(reversed(hits))


def rerank_with(requests: DataFrame, decoded: DataFrame, fn) -> DataFrame:
    """Apply ``fn(clean_query, hits) -> list`` to each request's ordered hit list.

    ``requests`` carries ``request_id`` and ``clean_query``; ``decoded`` carries
    ``request_id`` and the in-row ``hits`` array.  Hits are passed as a list of
    dicts in pos order.  A call that raises or returns a non-list gives one row
    with an ``error``; other requests are unaffected.  Each request is one row,
    so Arrow batches of rows stream through Python with no regrouping.
    """
    # Ship this package's functions by value, so Python workers need not have
    # the package installed.
    cloudpickle.register_pickle_by_value(sys.modules["permsearch"])
    base = (requests.select("request_id", "clean_query")
            .join(decoded.select("request_id", "hits"), "request_id", "left"))

    def apply(batches):
        for pdf in batches:
            out_id, out_pos, out_src, out_err = [], [], [], []
            for rid, q, hits in zip(pdf["request_id"], pdf["clean_query"], pdf["hits"]):
                items = [dict(h) for h in hits] if hits is not None else []
                q = None if q is None or (isinstance(q, float) and pd.isna(q)) else q
                try:
                    res = fn(q, items)
                    err = None if isinstance(res, list) else f"ranker returned {type(res).__name__}"
                    sources = [] if err else [item.get("pos") if isinstance(item, dict) else None for item in res]
                    if odd := [s for s in sources if s is not None and (isinstance(s, bool) or not isinstance(s, int) or abs(s) >= 2**31)]:
                        err = f"ranker returned {type(odd[0]).__name__} as a position"
                except Exception as exc:  # the user's function failed for this request only
                    res, err = None, f"{type(exc).__name__}: {exc}"
                if err is not None:
                    out_id.append(rid), out_pos.append(None), out_src.append(None), out_err.append(err)
                elif not res:
                    out_id.append(rid), out_pos.append(None), out_src.append(None), out_err.append(None)
                else:
                    for i, src in enumerate(sources, 1):
                        out_id.append(rid), out_pos.append(i), out_src.append(src), out_err.append(None)
            yield pd.DataFrame({"request_id": pd.array(out_id, dtype="Int64"),
                                "pos": pd.array(out_pos, dtype="Int32"),
                                "src_pos": pd.array(out_src, dtype="Int32"),
                                "error": pd.array(out_err, dtype="string")})

    return base.mapInPandas(apply, "request_id long, pos int, src_pos int, error string")
