"""String expressions with the search tool's text rules.

Whitespace follows Python's ``str.strip``/``str.split``: the 29 characters of
Unicode White_Space plus the four information separators U+001C-U+001F.
Spark's ``trim`` removes only the space and ``\\s`` matches six characters, so
both are replaced here by an explicit character set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace characters, in code-point order: U+0009-U+000D, U+001C-U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class.
WS_CLASS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# A term is a maximal run of Unicode letters and digits.
TERM_RE = r"[\p{L}\p{N}]+"

# A sentence ends at '.', '!' or '?' followed by whitespace (or at the end of text).
SENTENCE_BREAK_RE = r"(?<=[.!?])(?=" + WS_CLASS + ")"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace, as Python's ``str.strip()``."""
    return F.btrim(c, F.lit(WS_CHARS))


def is_blank(c: Column) -> Column:
    """True for null, '' and whitespace-only strings."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def cut(c: Column, n: int) -> Column:
    """The first ``n`` code points."""
    return F.substring(c, 1, n)


def nonempty(c: Column) -> Column:
    """``c`` unless it is ''; mirrors Python truthiness for strings."""
    return F.when(c != F.lit(""), c)


# Code points whose lower case depends on their neighbours (capital sigma) or
# adds a combining mark, which is neither letter nor digit (dotted capital I).
# Text holding one of them is split into terms before it is lower-cased.
CONTEXT_CASED_RE = "[\u0130\u03a3]"


def terms(c: Column) -> Column:
    """Lower-cased runs of letters and digits; null input gives null.

    Each run is lower-cased on its own.  For text without the code points of
    ``CONTEXT_CASED_RE`` that equals extracting the runs from the lower-cased
    text, which stays in generated code; the other rows lower-case run by run.
    """
    per_run = F.transform(F.regexp_extract_all(c, F.lit(TERM_RE), 0), lambda t: F.lower(t))
    whole = F.regexp_extract_all(F.lower(c), F.lit(TERM_RE), 0)
    return F.when(c.rlike(CONTEXT_CASED_RE), per_run).otherwise(whole)


def distinct_terms(c: Column) -> Column:
    """Distinct terms in order of first occurrence."""
    return F.array_distinct(terms(c))


def ws_split(c: Column) -> Column:
    """Whitespace-separated pieces without empty strings, as ``str.split()``."""
    return F.filter(F.split(c, WS_CLASS + "+"), lambda t: t != F.lit(""))


def collapse_ws(c: Column) -> Column:
    """Replace every run of whitespace by one space."""
    return F.regexp_replace(c, WS_CLASS + "+", " ")


def count_occurrences(s: Column, t: Column) -> Column:
    """Non-overlapping occurrences of a non-empty ``t`` in ``s``, as ``str.count``."""
    return ((F.length(s) - F.length(F.replace(s, t, F.lit("")))) / F.length(t)).cast("long")


def sentences(c: Column) -> Column:
    """Sentences: spans ending at '.', '!' or '?' before whitespace or at the end.

    Each is stripped and empty ones are dropped.
    """
    return F.filter(F.transform(F.split(c, SENTENCE_BREAK_RE), strip_ws),
                    lambda s: s != F.lit(""))


def paragraphs(c: Column) -> Column:
    """Lines of ``c``, stripped, without empty ones."""
    return F.filter(F.transform(F.split(c, "\n"), strip_ws), lambda s: s != F.lit(""))


def region_of(location: Column) -> Column:
    """Serving region of a location after lower-casing and stripping.

    us, us-central1, us-east1 and us-west1 give 'us'; eu, europe-west1 and
    europe-west3 give 'eu'; every other value stands for itself.
    """
    loc = F.lower(strip_ws(location))
    return (F.when(loc.isin("us", "us-central1", "us-east1", "us-west1"), F.lit("us"))
            .when(loc.isin("eu", "europe-west1", "europe-west3"), F.lit("eu"))
            .otherwise(loc))


def best_by_score(items: Column, score) -> Column:
    """Index (0-based) and score of the highest-scoring element, ties by earliest.

    ``score`` maps an element Column to an integer Column.  Returns a struct
    ``(idx, score)``; ``idx`` is -1 for an empty array.
    """
    scored = F.transform(items, lambda x, i: F.struct(score(x).alias("s"), i.alias("i")))
    init = F.struct(F.lit(-1).alias("s"), F.lit(-1).alias("i"))
    return F.aggregate(scored, init,
                       lambda acc, x: F.when(x["s"] > acc["s"], x).otherwise(acc))


def _sql_ws() -> str:
    return " || ".join(f"chr({ord(c)})" for c in WS_CHARS)


# The whitespace set as a SQL string expression, for reference queries.
WS_SQL = _sql_ws()


def region_sql(expr: str) -> str:
    """``region_of`` as a SQL CASE expression."""
    loc = f"lower(trim({expr}, {WS_SQL}))"
    return (f"CASE WHEN {loc} IN ('us', 'us-central1', 'us-east1', 'us-west1') THEN 'us' "
            f"WHEN {loc} IN ('eu', 'europe-west1', 'europe-west3') THEN 'eu' ELSE {loc} END")
