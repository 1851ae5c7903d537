"""Document permissions: the ACL index, filtering and audits.

An ACL is a flat allow-list of principal strings compared byte for byte: an
upper-cased or padded copy of an entry grants nothing, and a null or empty
list denies everyone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permsearch.functions.arrays import explode_rows
from permsearch.functions.text import WS_SQL, strip_ws
from permsearch.operators.corpus import DOC_KEY, clean_acl, current_versions


def build_acl_index(docs: DataFrame) -> DataFrame:
    """One row per (principal, datastore_id, doc_id) grant of the current versions.

    Repeats are removed inside each document's list, so no shuffle is needed
    after the version resolution.
    """
    cur = current_versions(docs, ["doc_key", "allowed", "updated_ts"])
    return explode_rows(cur, DOC_KEY, F.array_distinct(F.filter("allowed", lambda x: x.isNotNull())),
                        "principal").select("principal", *DOC_KEY)


def access_class(allowed: Column) -> Column:
    """The id of an access list's readers: equal exactly for lists with the same readers, in any order."""
    return F.md5(F.to_json(clean_acl(allowed)))


def class_readers(docs: DataFrame) -> DataFrame:
    """(class_id, principal): the readers of each access class of ``docs``, once however many documents share it."""
    classes = docs.select(access_class(F.col("allowed")).alias("class_id"), clean_acl(F.col("allowed")).alias("readers")).dropDuplicates(["class_id"])
    return explode_rows(classes, ["class_id"], "readers", "principal")


def access_classes(docs: DataFrame) -> DataFrame:
    """Each current document's access class, with the number of its readers and of its documents over all datastores.

    Documents that nobody may read form a class of their own.
    """
    current = current_versions(docs, ["doc_key", "allowed", "updated_ts"]).select(
        *DOC_KEY, access_class(F.col("allowed")).alias("class_id"), F.size(clean_acl(F.col("allowed"))).alias("n_readers"))
    return (current.join(current.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_docs")), "class_id")
            .select(*DOC_KEY, "class_id", "n_readers", "n_docs"))


def hit_datastore(name: str | Column = "name") -> Column:
    """The path segment after 'dataStores/' in a document resource name."""
    return F.nullif(F.regexp_extract(name, r"dataStores/([^/]+)", 1), F.lit(""))


def with_acl(hits: DataFrame, docs_current: DataFrame) -> DataFrame:
    """Hits (with ``datastore_id``, ``doc_id``, ``principal``) and their document's
    ACL as ``allowed`` plus a ``known`` flag."""
    acl = docs_current.select(*DOC_KEY, "allowed", F.lit(True).alias("known"))
    return (hits.join(acl, DOC_KEY, "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def readable(principal: str = "principal", allowed: str = "allowed"):
    """True only if the principal equals some entry byte for byte."""
    return F.coalesce(F.array_contains(F.col(allowed), F.col(principal)), F.lit(False))


def filter_by_acl(hits: DataFrame, docs_current: DataFrame) -> DataFrame:
    """Keep the hits whose principal may read the document."""
    return (with_acl(hits, docs_current).where(readable())
            .select("request_id", "pos", *DOC_KEY, "principal"))


def citation_access_audit(hits: DataFrame, docs_current: DataFrame) -> DataFrame:
    """Citations the principal may not read, with the first failing check."""
    j = with_acl(hits, docs_current)
    reason = (F.when(F.col("principal").isNull(), F.lit("no_principal"))
              .when(~F.col("known"), F.lit("unknown_document"))
              .when(F.coalesce(F.size("allowed"), F.lit(0)) == 0, F.lit("empty_acl"))
              .when(~readable(), F.lit("not_listed")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("request_id", "pos", *DOC_KEY, "principal", "reason"))


def revoked_citations(kept: DataFrame, new_corpus: DataFrame) -> DataFrame:
    """Citations readable before the change feed that are not readable after it."""
    j = with_acl(kept, new_corpus)
    change = F.when(~F.col("known"), F.lit("deleted")).when(~readable(), F.lit("revoked"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("request_id", "pos", *DOC_KEY, "principal", "change"))


def visible_docs_per_principal(principals: DataFrame, acl_index: DataFrame) -> DataFrame:
    """Per (principal_id, datastore_id): documents the principal may read."""
    p = (principals.select("principal_id", "principal"))
    return (acl_index.join(p, "principal")
            .groupBy("principal_id", "datastore_id").agg(F.count(F.lit(1)).alias("n_docs")))


def acl_entry_anomalies(principals: DataFrame, docs: DataFrame) -> DataFrame:
    """ACL entries matching no known principal ('padded', 'case' or 'unknown'),
    and documents nobody may read ('no_acl')."""
    cur = current_versions(docs, ["doc_key", "allowed", "updated_ts"])
    per_doc = cur.select(*DOC_KEY, "allowed", F.transform(
        F.array_distinct(F.filter("allowed", lambda x: x.isNotNull())),
        lambda e: F.struct(e.alias("entry"), F.size(F.filter("allowed", lambda x: x == e))
                           .cast("int").alias("n_occurrences"))).alias("entries"))
    entries = explode_rows(per_doc, DOC_KEY, "entries", "x").select(*DOC_KEY, "x.*")
    names = principals.select("principal").where(F.col("principal").isNotNull()).distinct()
    exact = (names.select(F.col("principal").alias("entry"), F.lit(True).alias("is_known")))
    padded = (names.select(F.col("principal").alias("stripped"), F.lit(True).alias("is_padded")))
    lowered = (names.select(F.lower("principal").alias("lowered")).distinct()
                                .withColumn("is_case", F.lit(True)))
    e = (entries.join(exact, "entry", "left").where(F.col("is_known").isNull())
         .withColumn("stripped", strip_ws(F.col("entry")))
         .join(padded, "stripped", "left")
         .withColumn("lowered", F.lower("entry"))
         .join(lowered, "lowered", "left"))
    kind = (F.when(F.col("is_padded").isNotNull(), F.lit("padded"))
            .when(F.col("is_case").isNotNull(), F.lit("case")).otherwise(F.lit("unknown")))
    anomalies = e.select(*DOC_KEY, "entry", kind.alias("kind"), "n_occurrences")
    closed = per_doc.where(F.coalesce(F.size("allowed"), F.lit(0)) == 0).select(
        *DOC_KEY, F.lit(None).cast("string").alias("entry"), F.lit("no_acl").alias("kind"),
        F.lit(1).cast("int").alias("n_occurrences"))
    return anomalies.unionByName(closed)


# Reference SQL (DuckDB) for the permission jobs.
_CURRENT = """cur AS (SELECT * FROM docs QUALIFY row_number() OVER (
          PARTITION BY datastore_id, doc_id ORDER BY updated_ts DESC, doc_key DESC) = 1)"""

BUILD_ACL_INDEX_SQL = f"""
WITH {_CURRENT},
g AS (SELECT DISTINCT unnest(allowed) AS principal, datastore_id, doc_id FROM cur)
SELECT principal, datastore_id, doc_id FROM g WHERE principal IS NOT NULL
"""

VISIBLE_DOCS_PER_PRINCIPAL_SQL = f"""
WITH {_CURRENT},
g AS (SELECT DISTINCT unnest(allowed) AS principal, datastore_id, doc_id FROM cur)
SELECT p.principal_id, g.datastore_id, count(*) AS n_docs
FROM g JOIN principals p ON p.principal = g.principal
GROUP BY p.principal_id, g.datastore_id
"""

ACL_ENTRY_ANOMALIES_SQL = f"""
WITH {_CURRENT},
e AS (SELECT datastore_id, doc_id, entry, CAST(count(*) AS INTEGER) AS n_occurrences
      FROM (SELECT datastore_id, doc_id, unnest(allowed) AS entry FROM cur)
      WHERE entry IS NOT NULL GROUP BY ALL)
SELECT datastore_id, doc_id, entry,
       CASE WHEN trim(entry, {WS_SQL}) IN (SELECT principal FROM principals) THEN 'padded'
            WHEN lower(entry) IN (SELECT lower(principal) FROM principals) THEN 'case'
            ELSE 'unknown' END AS kind, n_occurrences
FROM e WHERE entry NOT IN (SELECT principal FROM principals WHERE principal IS NOT NULL)
UNION ALL
SELECT datastore_id, doc_id, NULL, 'no_acl', 1 FROM cur WHERE coalesce(len(allowed), 0) = 0
"""
