"""Citation rendering: display title, link and excerpt, blocks and summaries.

Each function works on a hit struct (or a row with the same fields), so the
same rules apply inside ``transform`` over a request's hit array and on flat
hit rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permsearch.functions.text import best_by_score, cut, distinct_terms, sentences, strip_ws, terms

TITLE_CHARS = 150
LINK_CHARS = 250
EXCERPT_CHARS = 500
NO_PREVIEW = "No preview available."


def _first_nonempty(*cols: Column) -> Column:
    return F.coalesce(*[F.when(c != F.lit(""), c) for c in cols])


def display_title(h, pos: Column | None = None) -> Column:
    """Derived title, struct title, name, else ``Record #<pos>``; cut to 150, then stripped."""
    pos = h["pos"] if pos is None else pos
    raw = F.coalesce(_first_nonempty(h["derived_title"], h["struct_title"], h["name"]),
                     F.concat(F.lit("Record #"), pos.cast("string")))
    return strip_ws(cut(raw, TITLE_CHARS))


def display_link(h) -> Column:
    """Derived link, struct link, url, html_url, else '#'; cut to 250, then stripped."""
    raw = F.coalesce(_first_nonempty(h["derived_link"], h["struct_link"], h["struct_url"],
                                     h["struct_html_url"]), F.lit("#"))
    return strip_ws(cut(raw, LINK_CHARS))


def raw_excerpt(h) -> Column:
    """First non-empty of answer, segment, snippet, description, else the placeholder."""
    return F.coalesce(_first_nonempty(h["answer"], h["segment"], h["snippet"], h["description"]),
                      F.lit(NO_PREVIEW))


def excerpt_of(raw: Column, with_mark: bool = True) -> Column:
    """Cut to 500 code points and strip; add '...' when the unstripped text was longer."""
    body = strip_ws(cut(raw, EXCERPT_CHARS))
    if not with_mark:
        return body
    return F.concat(body, F.when(F.length(raw) > EXCERPT_CHARS, F.lit("...")).otherwise(F.lit("")))


def display_excerpt(h) -> Column:
    return excerpt_of(raw_excerpt(h))


def citation_block(h, pos: Column | None = None) -> Column:
    """``[pos] Title: ...\\nLink: ...\\nExcerpt: ...\\n``."""
    pos = h["pos"] if pos is None else pos
    return F.concat(F.lit("["), pos.cast("string"), F.lit("] Title: "), display_title(h, pos),
                    F.lit("\nLink: "), display_link(h), F.lit("\nExcerpt: "), display_excerpt(h),
                    F.lit("\n"))


def render_hits(hits: Column) -> Column:
    """Blocks of an ordered hit array joined with '\\n'."""
    return F.array_join(F.transform(hits, lambda h: citation_block(h)), "\n")


def render_renumbered(hits: Column) -> Column:
    """Blocks numbered 1..n by array order, in both ``[i]`` and ``Record #i``."""
    return F.array_join(F.transform(hits, lambda h, i: citation_block(h, i + 1)), "\n")


def normalize_hits(hits: DataFrame) -> DataFrame:
    """Flat hits with their display ``title`` and ``link``."""
    h = {c: F.col(c) for c in hits.columns}
    return hits.select("request_id", "pos", display_title(h).alias("title"),
                       display_link(h).alias("link"))


def select_excerpts(hits: DataFrame) -> DataFrame:
    """Flat hits with their display ``excerpt``."""
    h = {c: F.col(c) for c in hits.columns}
    return hits.select("request_id", "pos", display_excerpt(h).alias("excerpt"))


def best_sentence(text: Column, qterms: Column) -> Column:
    """The sentence of ``text`` with the most query terms, ties by earliest; null if none."""
    sents = sentences(text)
    best = best_by_score(sents, lambda s: F.size(F.array_intersect(terms(s), qterms)))
    return F.when(best["i"] >= 0, F.try_element_at(sents, best["i"] + 1))


def summarize_hits(hits: Column, clean_query: Column, n: int = 3) -> Column:
    """Extractive summary of the first ``n`` hits: ``[pos] <best sentence>`` joined by spaces.

    Sentences come from each hit's excerpt without the ellipsis mark; a hit
    without any sentence is skipped.
    """
    qterms = distinct_terms(clean_query)
    tagged = F.transform(F.slice(hits, 1, n), lambda h: F.struct(
        h["pos"].alias("pos"), best_sentence(excerpt_of(raw_excerpt(h), with_mark=False), qterms)
        .alias("s")))
    kept = F.filter(tagged, lambda x: x["s"].isNotNull())
    return F.array_join(F.transform(kept, lambda x: F.concat(F.lit("["), x["pos"].cast("string"),
                                                             F.lit("] "), x["s"])), " ")
