"""A search index kept as tables that every run and reader shares, and brought up to date from the corpus.

The folder of an index holds:

* ``parts``: texts, and the terms and postings made from them.  A part is written once,
  for the documents that were new or changed at that time, and never rewritten.
* ``states``: per version of the index, small tables that say which part holds a
  document's current text, what classes of readers there are, and the counts
  that weights need.
* ``log``: one row per version.  A version exists once its row does, which is
  written last, so that a failed or running update leaves readers the version
  before.  One update runs at a time.

Old states and replaced documents stay on disk, for readers that still use them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.operators.acl import access_class, class_readers
from permsearch.operators.corpus import DOC_KEY
from permsearch.operators.retrieval import document_terms, materialised, term_frequencies
from permsearch.sources.published import announce, newest
from permsearch.sources.tables import write_and_reload

LOG = "version long, folder string, parts array<string>, replaced long, layout int"
#: What tables an index consists of.  One with other tables is built anew.
LAYOUT = 2
#: Parts that an index has at most; one more change, and it is built anew in a single part.
MOST_PARTS = 50
#: What a citation shows of a document.
FIELDS = ["name", "title", "link", "url", "html_url", "description", "body"]


@dataclass(frozen=True)
class SearchIndex:
    """One version of a stored index.

    ``documents`` holds each document's part, version mark, access class and
    length; ``readers`` who may read each class; ``terms`` and ``datastores``
    the counts of documents; ``replaced`` the rows of parts that no longer count.
    """

    spark: SparkSession
    path: str
    version: int
    parts: list[str]
    documents: DataFrame
    readers: DataFrame
    terms: DataFrame
    datastores: DataFrame
    replaced: DataFrame | None

    def current(self, table: str) -> DataFrame:
        """The rows of a table of all parts, without those of documents that have changed since."""
        rows = self.spark.read.parquet(*[f"{self.path}/parts/{part}/{table}" for part in self.parts])
        return rows if self.replaced is None else rows.join(self.replaced, [*DOC_KEY, "part"], "left_anti")

    def texts(self) -> DataFrame:
        return self.current("texts")

    def words(self) -> DataFrame:
        """Each document's terms ``t``, in their order, and their number ``dl``."""
        return self.current("words")

    def postings(self) -> DataFrame:
        """Term index rows with their document's access class."""
        return self.current("postings").join(self.terms, ["datastore_id", "term"]).join(self.datastores, "datastore_id")

    def term_index(self) -> DataFrame:
        """The rows that ``build_term_index`` gives for the same corpus."""
        return self.postings().select("datastore_id", "term", "doc_id", "tf", "dl", "df", "n_docs", "avgdl")

    def acl_index(self) -> DataFrame:
        """One row per grant: principal, datastore_id, doc_id."""
        return self.documents.join(self.readers, "class_id").select("principal", *DOC_KEY)


def open_index(spark: SparkSession, path: str) -> SearchIndex | None:
    """The newest version of the index in ``path``, or None where there is none."""
    row = newest(spark, path, LOG)
    if row is None or row.layout != LAYOUT:
        return None
    state = {name: spark.read.parquet(f"{path}/states/{row.folder}/{name}") for name in ("documents", "readers", "terms", "datastores")}
    replaced = spark.read.parquet(f"{path}/states/{row.folder}/replaced") if row.replaced else None
    return SearchIndex(spark, path, row.version, row.parts, **state, replaced=replaced)


def synced_index(corpus: DataFrame, path: str) -> SearchIndex:
    """The index in ``path`` after bringing it up to ``corpus``, one row per document.

    ``corpus`` holds the document key, ``FIELDS``, doc_key, updated_ts and
    allowed.  The last three tell whether a document has changed: only changed
    and new ones are read with their texts and indexed.  If there are none, the
    stored index is returned as it is.
    """
    spark = corpus.sparkSession
    old = open_index(spark, path)
    mark = F.xxhash64("doc_key", "updated_ts", "allowed")
    now = corpus.select(*DOC_KEY, mark.alias("mark"))
    if old:
        known = old.documents.select(*DOC_KEY, F.col("mark").alias("old_mark"), "part")
        touched = materialised(now.join(known, DOC_KEY, "full_outer").where(~F.col("mark").eqNullSafe(F.col("old_mark"))))
        if touched.isEmpty():
            return old
    base = old if old and len(old.parts) < MOST_PARTS else None
    if base:
        corpus = corpus.join(touched.where("mark is not null").select(DOC_KEY), DOC_KEY, "left_semi")

    part, state = uuid.uuid4().hex, uuid.uuid4().hex
    texts = corpus.select(*DOC_KEY, *FIELDS, mark.alias("mark"), access_class(F.col("allowed")).alias("class_id"), "allowed", F.lit(part).alias("part"))
    texts = write_and_reload(spark, texts, f"{path}/parts/{part}/texts")
    words = document_terms(texts, "class_id").select("*", F.size("t").alias("dl"), F.lit(part).alias("part"))
    words = write_and_reload(spark, words, f"{path}/parts/{part}/words")
    documents = texts.select(*DOC_KEY, "part", "mark", "class_id").join(words.select(*DOC_KEY, "dl"), DOC_KEY)
    # Documents move once, whole, to where their terms are counted; sorted postings take less space.
    postings = term_frequencies(words.repartition(*DOC_KEY), "class_id").withColumn("part", F.lit(part)).sortWithinPartitions(*DOC_KEY)
    postings = write_and_reload(spark, postings, f"{path}/parts/{part}/postings")
    readers, counts, replaced = class_readers(texts), postings.groupBy("datastore_id", "term").agg(F.count(F.lit(1)).alias("df")), None
    if base:
        gone = touched.where("part is not null").select(*DOC_KEY, "part")
        lost = base.current("postings").join(gone, [*DOC_KEY, "part"], "left_semi").groupBy("datastore_id", "term").agg((-F.count(F.lit(1))).alias("df"))
        counts = base.terms.union(counts).union(lost).groupBy("datastore_id", "term").agg(F.sum("df").alias("df")).where("df > 0")
        documents = base.documents.join(gone, [*DOC_KEY, "part"], "left_anti").unionByName(documents)
        readers = base.readers.unionByName(readers).distinct()
        replaced = gone.union(base.replaced) if base.replaced is not None else gone

    def keep(name: str, table: DataFrame) -> DataFrame:
        return write_and_reload(spark, table, f"{path}/states/{state}/{name}")

    documents = keep("documents", documents)
    keep("readers", readers)
    keep("terms", counts)
    keep("datastores", documents.groupBy("datastore_id").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl")))
    n_replaced = keep("replaced", replaced).count() if replaced is not None else 0
    last = newest(spark, path, LOG)
    row = (last.version + 1 if last else 1, state, [*(base.parts if base else []), part], n_replaced, LAYOUT)
    announce(spark, path, row, LOG)
    return open_index(spark, path)
