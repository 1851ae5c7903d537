"""Corpus maintenance: current versions, source mapping and the change-feed merge.

The corpus state is keyed by (datastore_id, doc_id).  Every step here is an
aggregation or join on that key, so one hash partitioning serves all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permsearch.functions.arrays import explode_rows
from permsearch.functions.text import WS_SQL, is_blank

DOC_KEY = ["datastore_id", "doc_id"]
ALL_STAFF = "grp-all-staff@corp.example"
TICKETS = "tickets"


def current_versions(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current row of each document: greatest updated_ts, ties by greater doc_key.

    A ranking window keyed by (datastore_id, doc_id) rather than an aggregate
    over the whole row: the optimizer prunes every consumer's scan and shuffle
    to the columns that consumer uses (the ACL check never moves bodies), and
    the result stays partitioned by the document key for later joins.
    """
    columns = columns or [c for c in docs.columns if c not in DOC_KEY]
    w = Window.partitionBy(*DOC_KEY).orderBy(F.col("updated_ts").desc(), F.col("doc_key").desc())
    return (docs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select(*DOC_KEY, *columns))


def clean_acl(acl: Column) -> Column:
    """Entries byte-exact, nulls dropped, repeats removed, sorted by code point;
    a null list gives an empty one (which denies everyone)."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(acl, F.array().cast("array<string>")),
                                                  lambda x: x.isNotNull())))


def build_corpus(docs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Map docs and tickets onto one ACL-carrying corpus keyed by (datastore_id, doc_id)."""
    d = current_versions(docs, ["doc_key", "name", "title", "link", "description", "body",
                                "allowed", "updated_ts"])
    from_docs = d.select(*DOC_KEY, "name", "title", "link", "description", "body",
                         clean_acl(F.col("allowed")).alias("allowed_principals"), "updated_ts",
                         F.lit("docs").alias("source"))
    return from_docs.unionByName(map_tickets(tickets))


def map_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets as corpus rows: reporter and watchers may read them, all staff too if they are public."""
    grants = F.concat(F.array(F.col("reporter")),
                      F.coalesce(F.col("watchers"), F.array().cast("array<string>")),
                      F.when(F.col("visibility") == F.lit("public"), F.array(F.lit(ALL_STAFF)))
                      .otherwise(F.array().cast("array<string>")))
    return tickets.select(
        F.lit(TICKETS).alias("datastore_id"), F.col("ticket_key").alias("doc_id"),
        F.col("ticket_key").alias("name"), F.col("summary").alias("title"),
        F.col("web_url").alias("link"), F.lit(None).cast("string").alias("description"),
        F.col("details").alias("body"), clean_acl(grants).alias("allowed_principals"),
        "updated_ts", F.lit(TICKETS).alias("source"))


def corpus_latest_versions(docs: DataFrame) -> DataFrame:
    """Per document: current doc_key, number of versions and their time range."""
    return docs.groupBy(*DOC_KEY).agg(
        F.max_by(F.col("doc_key"), F.struct("updated_ts", "doc_key")).alias("current_doc_key"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min("updated_ts").alias("first_updated_ts"),
        F.max("updated_ts").alias("last_updated_ts"))


def corpus_quality_report(docs: DataFrame) -> DataFrame:
    """Per datastore: current documents whose fields fall back or get cut when cited."""
    cur = current_versions(docs, ["doc_key", "title", "link", "body", "allowed", "updated_ts"])
    open_entries = F.filter(F.coalesce(F.col("allowed"), F.array().cast("array<string>")),
                            lambda x: x.isNotNull())
    return cur.groupBy("datastore_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(is_blank(F.col("title"))).alias("n_no_title"),
        F.count_if(F.coalesce(F.length("title") > 150, F.lit(False))).alias("n_long_title"),
        F.count_if(F.col("link").isNull() | (F.col("link") == F.lit(""))).alias("n_no_link"),
        F.count_if(is_blank(F.col("body"))).alias("n_no_body"),
        F.count_if(F.size(open_entries) == 0).alias("n_closed"))


# ---------------------------------------------------------------------------
# Change-feed merge.  The stored state holds live documents and tombstones of
# deleted ones, each with the version that produced it: (updated_ts,
# version_uid), where version_uid is null for rows taken from docs.

STATE_COLUMNS = ["doc_key", "datastore_id", "doc_id", "title", "body", "allowed", "updated_ts",
                 "version_uid", "base_key", "deleted"]
CORPUS_COLUMNS = ["doc_key", "datastore_id", "doc_id", "title", "body", "allowed", "updated_ts"]


def initial_state(docs: DataFrame) -> DataFrame:
    """Corpus state from the current docs versions (no tombstones yet)."""
    cur = current_versions(docs, ["doc_key", "title", "body", "allowed", "updated_ts"])
    return cur.select("doc_key", *DOC_KEY, "title", "body", "allowed", "updated_ts",
                      F.lit(None).cast("long").alias("version_uid"),
                      F.lit(True).alias("base_key"), F.lit(False).alias("deleted"))


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per document, the change with the greatest updated_ts, ties by greater update_id.

    Redelivered copies are identical, so they collapse in the aggregation.
    """
    payload = F.struct("update_id", "doc_key", "op", "title", "body", "allowed", "updated_ts")
    return (changes.groupBy(*DOC_KEY)
            .agg(F.max_by(payload, F.struct("updated_ts", "update_id")).alias("w"))
            .select(*DOC_KEY, "w.*"))


def applies(s_ts: Column, s_uid: Column, s_exists: Column, w_ts: Column, w_uid: Column) -> Column:
    """A change applies to an absent document, or if it is newer than the state's version."""
    return (~s_exists | (w_ts > s_ts)
            | ((w_ts == s_ts) & s_uid.isNotNull() & (w_uid > s_uid)))


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into the corpus state; returns the full new state.

    Newest change per document wins; it applies only to an absent document or
    one whose stored version is older.  Deletes leave a tombstone, so an older
    upsert arriving later stays ignored.  Merging the same changes again
    changes nothing.
    """
    w = winning_changes(changes).alias("w")
    s = state.alias("s")
    j = s.join(w, DOC_KEY, "full_outer")
    s_exists = F.col("s.doc_key").isNotNull() | F.col("s.deleted").isNotNull()
    w_exists = F.col("w.update_id").isNotNull()
    apply = w_exists & applies(F.col("s.updated_ts"), F.col("s.version_uid"), s_exists,
                                F.col("w.updated_ts"), F.col("w.update_id"))
    is_delete = F.col("w.op") == F.lit("delete")
    new_key = F.when(F.coalesce(F.col("s.base_key"), F.lit(False)), F.col("s.doc_key")) \
        .otherwise(F.col("w.doc_key"))

    def pick(name: str, from_change: Column) -> Column:
        return F.when(apply, from_change).otherwise(F.col("s." + name)).alias(name)

    null_s = F.lit(None).cast("string")
    return j.select(
        pick("doc_key", new_key),
        *DOC_KEY,
        pick("title", F.when(is_delete, null_s).otherwise(F.col("w.title"))),
        pick("body", F.when(is_delete, null_s).otherwise(F.col("w.body"))),
        pick("allowed", F.when(is_delete, F.lit(None).cast("array<string>"))
             .otherwise(F.col("w.allowed"))),
        pick("updated_ts", F.col("w.updated_ts")),
        pick("version_uid", F.col("w.update_id")),
        pick("base_key", F.coalesce(F.col("s.base_key"), F.lit(False))),
        pick("deleted", is_delete),
    )


def live_corpus(state: DataFrame) -> DataFrame:
    """The documents of a corpus state, without tombstones."""
    return state.where(~F.col("deleted")).select(*CORPUS_COLUMNS)


def upsert_corpus(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to the current docs versions (live documents only)."""
    return live_corpus(merge_changes(initial_state(docs), changes))


def quarantine_stale_updates(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes the merge does not apply: 'superseded' by another change to the
    same document, or 'stale' (not newer than the docs version)."""
    cur = current_versions(docs, ["doc_key", "updated_ts"]).select(
        *DOC_KEY, F.col("updated_ts").alias("doc_ts"))
    win = winning_changes(changes).select(*DOC_KEY, F.col("update_id").alias("win_uid"),
                                          F.col("updated_ts").alias("win_ts"))
    win = win.join(cur, DOC_KEY, "left").withColumn(
        "win_applies", F.col("doc_ts").isNull() | (F.col("win_ts") > F.col("doc_ts")))
    per_update = changes.groupBy("update_id").agg(
        F.first("datastore_id").alias("datastore_id"), F.first("doc_id").alias("doc_id"),
        F.first("updated_ts").alias("updated_ts"), F.first("ingested_ts").alias("ingested_ts"),
        F.count(F.lit(1)).cast("int").alias("n_copies"))
    j = per_update.join(win, DOC_KEY, "left")
    reason = (F.when(F.col("update_id") != F.col("win_uid"), F.lit("superseded"))
              .when(~F.col("win_applies"), F.lit("stale")))
    late = (F.unix_micros("ingested_ts") - F.unix_micros("updated_ts")) > F.lit(86_400_000_000)
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("update_id", *DOC_KEY, "reason", "n_copies", late.alias("late")))


def acl_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Per (document, principal): access 'granted' or 'revoked' by the change feed."""
    old = current_versions(docs, ["doc_key", "allowed", "updated_ts"]).select(
        *DOC_KEY, F.array_distinct(F.filter("allowed", lambda x: x.isNotNull())).alias("old"))
    new = upsert_corpus(docs, changes).select(
        *DOC_KEY, F.array_distinct(F.filter("allowed", lambda x: x.isNotNull())).alias("new"))
    empty = F.array().cast("array<string>")
    j = old.join(new, DOC_KEY, "full_outer")
    o, n = F.coalesce(F.col("old"), empty), F.coalesce(F.col("new"), empty)
    changed = F.concat(
        F.transform(F.array_except(n, o), lambda p: F.struct(p.alias("principal"), F.lit("granted").alias("change"))),
        F.transform(F.array_except(o, n), lambda p: F.struct(p.alias("principal"), F.lit("revoked").alias("change"))))
    return (explode_rows(j, DOC_KEY, changed, "c")
            .select(*DOC_KEY, "c.principal", "c.change"))


# Reference SQL (DuckDB) for the corpus jobs.
_CURRENT_DOCS = """
cur AS (SELECT * FROM docs QUALIFY row_number() OVER (
          PARTITION BY datastore_id, doc_id ORDER BY updated_ts DESC, doc_key DESC) = 1)"""

CORPUS_LATEST_VERSIONS_SQL = """
SELECT datastore_id, doc_id, arg_max(doc_key, (updated_ts, doc_key)) AS current_doc_key,
       CAST(count(*) AS INTEGER) AS n_versions, min(updated_ts) AS first_updated_ts,
       max(updated_ts) AS last_updated_ts
FROM docs GROUP BY datastore_id, doc_id
"""

CORPUS_QUALITY_REPORT_SQL = f"""
WITH {_CURRENT_DOCS}
SELECT datastore_id, count(*) AS n_docs,
       count(*) FILTER (WHERE coalesce(trim(title, {WS_SQL}), '') = '') AS n_no_title,
       count(*) FILTER (WHERE length(title) > 150) AS n_long_title,
       count(*) FILTER (WHERE coalesce(link, '') = '') AS n_no_link,
       count(*) FILTER (WHERE coalesce(trim(body, {WS_SQL}), '') = '') AS n_no_body,
       count(*) FILTER (WHERE len(list_filter(coalesce(allowed, []), lambda x: x IS NOT NULL)) = 0) AS n_closed
FROM cur GROUP BY datastore_id
"""

_UPSERT_CTE = f"""
WITH {_CURRENT_DOCS},
w AS (SELECT * FROM doc_updates QUALIFY row_number() OVER (
        PARTITION BY datastore_id, doc_id ORDER BY updated_ts DESC, update_id DESC) = 1),
j AS (SELECT c.datastore_id AS c_ds, c.doc_id AS c_id, c.doc_key AS c_key, c.title AS c_title,
             c.body AS c_body, c.allowed AS c_allowed, c.updated_ts AS c_ts, w.*,
             w.update_id IS NOT NULL AND (c.doc_id IS NULL OR w.updated_ts > c.updated_ts) AS applies
      FROM cur c FULL JOIN w ON c.datastore_id = w.datastore_id AND c.doc_id = w.doc_id),
new AS (
  SELECT CASE WHEN applies THEN coalesce(c_key, doc_key) ELSE c_key END AS doc_key,
         coalesce(c_ds, datastore_id) AS datastore_id, coalesce(c_id, doc_id) AS doc_id,
         CASE WHEN applies THEN title ELSE c_title END AS title,
         CASE WHEN applies THEN body ELSE c_body END AS body,
         CASE WHEN applies THEN allowed ELSE c_allowed END AS allowed,
         CASE WHEN applies THEN updated_ts ELSE c_ts END AS updated_ts
  FROM j WHERE NOT (applies AND op = 'delete'))"""

UPSERT_CORPUS_SQL = _UPSERT_CTE + "\nSELECT * FROM new"

QUARANTINE_STALE_UPDATES_SQL = f"""
WITH {_CURRENT_DOCS},
w AS (SELECT * FROM doc_updates QUALIFY row_number() OVER (
        PARTITION BY datastore_id, doc_id ORDER BY updated_ts DESC, update_id DESC) = 1),
per AS (SELECT update_id, any_value(datastore_id) AS datastore_id, any_value(doc_id) AS doc_id,
               any_value(updated_ts) AS updated_ts, any_value(ingested_ts) AS ingested_ts,
               CAST(count(*) AS INTEGER) AS n_copies
        FROM doc_updates GROUP BY update_id)
SELECT p.update_id, p.datastore_id, p.doc_id,
       CASE WHEN p.update_id <> w.update_id THEN 'superseded' ELSE 'stale' END AS reason,
       p.n_copies, (epoch_us(p.ingested_ts) - epoch_us(p.updated_ts)) > 86400000000 AS late
FROM per p JOIN w ON p.datastore_id = w.datastore_id AND p.doc_id = w.doc_id
LEFT JOIN cur c ON c.datastore_id = p.datastore_id AND c.doc_id = p.doc_id
WHERE p.update_id <> w.update_id OR (c.doc_id IS NOT NULL AND NOT w.updated_ts > c.updated_ts)
"""

ACL_CHANGES_SQL = _UPSERT_CTE + """,
o AS (SELECT DISTINCT datastore_id, doc_id, unnest(allowed) AS principal FROM cur),
n AS (SELECT DISTINCT datastore_id, doc_id, unnest(allowed) AS principal FROM new)
SELECT datastore_id, doc_id, principal, 'granted' AS change
FROM (SELECT * FROM n WHERE principal IS NOT NULL EXCEPT SELECT * FROM o)
UNION ALL
SELECT datastore_id, doc_id, principal, 'revoked' AS change
FROM (SELECT * FROM o WHERE principal IS NOT NULL EXCEPT SELECT * FROM n)
"""

BUILD_CORPUS_SQL = f"""
WITH {_CURRENT_DOCS}
SELECT datastore_id, doc_id, name, title, link, description, body,
       list_sort(list_distinct(list_filter(coalesce(allowed, []), lambda x: x IS NOT NULL))) AS allowed_principals,
       updated_ts, 'docs' AS source
FROM cur
UNION ALL
SELECT 'tickets', ticket_key, ticket_key, summary, web_url, NULL, details,
       list_sort(list_distinct(list_filter(list_concat([reporter], coalesce(watchers, []),
           CASE WHEN visibility = 'public' THEN ['{ALL_STAFF}'] ELSE [] END), lambda x: x IS NOT NULL))),
       updated_ts, 'tickets'
FROM tickets
"""
