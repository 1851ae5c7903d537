"""Web captures as WARC files, and their records assembled again per capture."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import stored
from permsearch.session import fresh_path

END = "\r\n"
#: Bytes of pages in one file, about, before it is packed.
FILE_BYTES = 256_000_000
#: Repeated rows that a task writes at least before another one helps.
COPIES = 10_000
#: What a revisit record states as its profile: it stands for a payload that was seen before.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, kind string, concurrent_to string, refers_to string, target_uri string, "
           "payload_bytes long, payload_digest string, intact boolean, payload binary, fields map<string,string>")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits make four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(kind: str | Column, record_id: Column, uri: Column, content_type: str, block: Column, *fields: Column) -> Column:
    """One record without the two line ends behind it; null fields are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    fields = (F.lit(f"Content-Type: {content_type}"), *fields)
    head = F.concat_ws(END, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
                       F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
                       F.concat(F.lit("WARC-Target-URI: "), uri), *fields,
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit(END + END), block)


def write_captures(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z",
                   shortest_revisit: int = 0) -> None:
    """Write a request, a response or revisit, and a metadata record per page to gzipped WARC files.

    ``pages`` holds page_id, url and html; other columns are ignored.  Of pages
    with equal html of ``shortest_revisit`` bytes or more, the one with the
    smallest page_id is a response and the others are revisits that refer to
    it.  Rows that are equal throughout are captures of their own.  A null html
    is empty, a null url is empty, and line ends in a url become ``%0D`` and
    ``%0A``.  Without pages there are no records.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    url = F.replace(F.replace(F.coalesce(F.col("url"), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    capture = F.concat(F.lit("urn:capture:"), F.coalesce("page", F.lit("")), F.lit(":"), F.md5(F.concat_ws(" ", "digest", "url")))
    pages = (pages.select(F.col("page_id").cast("string").alias("page"), F.col("page_id"), url.alias("url"), html.alias("html"))
             .withColumn("digest", base32_sha1(F.col("html"))).withColumn("capture", capture))
    known = stored(pages.groupBy("digest", "capture", "page_id").agg(F.count("*").alias("copies"), F.max(F.octet_length("html")).alias("bytes")), "page_digests")
    order = F.struct(F.col("page_id").isNull(), F.col("page_id"), F.col("capture").alias("capture"))
    first = (known.where(F.col("bytes") >= shortest_revisit).groupBy("digest").agg(F.min(order).alias("first"), F.sum("copies").alias("pages"))
             .where("pages > 1").select("digest", F.col("first.capture").alias("first")))

    repeated = known.where("copies > 1").select("capture", "copies")
    each = pages.withColumn("copy", F.lit(0).cast("long"))
    if not repeated.isEmpty():  # of equal rows one is read, and written as often as there are rows
        starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPIES).cast("long")))
        several = pages.join(repeated, "capture").dropDuplicates(["capture"]).withColumn("start", starts)
        copies = F.explode(F.sequence(F.col("start"), F.least(F.col("start") + COPIES, F.col("copies")) - 1))
        each = each.join(repeated, "capture", "left_anti").unionByName(several.repartition("capture", "start").withColumn("copy", copies).drop("start", "copies"))
    mean = known.agg(F.sum(F.col("bytes") * F.col("copies")) / F.sum("copies")).first()[0] or 0

    revisit = F.col("first").isNotNull() & ((F.col("first") != F.col("capture")) | (F.col("copy") > 0))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END + END))
    own = F.concat("capture", F.when(F.col("copy") > 0, F.concat(F.lit(":"), F.col("copy").cast("string"))).otherwise(F.lit("")))
    response_id = F.concat(own, F.lit(":response"))
    uri, date = F.col("url"), F.lit(f"WARC-Date: {captured_at}")
    together = F.concat(F.lit("WARC-Concurrent-To: <"), response_id, F.lit(">"))
    request = F.concat(F.lit("GET "), F.replace(uri, F.lit(" "), F.lit("%20")), F.lit(f" HTTP/1.1{END}{END}"))
    records = F.array(
        record("request", F.concat(own, F.lit(":request")), uri, "application/http;msgtype=request", request, date, together),
        record(F.when(revisit, "revisit").otherwise("response"), response_id, uri, "application/http;msgtype=response",
               F.when(revisit, http).otherwise(F.concat(http, F.col("html"))), date,
               F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
               F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
               F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), F.col("first"), F.lit(":response>")))),
        record("metadata", F.concat(own, F.lit(":metadata")), uri, "application/warc-fields",
               F.concat(F.lit("page-id: "), F.coalesce("page", F.lit("")), F.lit(END)), date, together))
    (each.join(first, "digest", "left")
     .select(F.explode(records).alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * max(1, int(FILE_BYTES // (mean + 1000)))).text(path))


def parse(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and block of each record, read one after the other."""
    while line := file.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while line := file.readline().rstrip(b"\r\n"):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


def bare(identifier: str | None) -> str | None:
    return identifier.strip("<>") if identifier else None


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzipped WARC files in ``path``.

    A revisit's payload is not in its record: its length and digest come from
    the header fields.  ``intact`` tells whether a payload that is there has
    the digest that its record states.  Without ``payloads`` they stay null.
    """
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, found, size = [part.split()[0] for part in RECORDS.split(", ")], [], 0
        for packed in (content for frame in frames for content in frame["content"]):
            for fields, block in parse(gzip.open(io.BytesIO(packed))):
                kind, length, digest, intact, payload, notes = fields["warc-type"], None, None, None, None, {}
                stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                if kind in ("response", "revisit"):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    if kind == "response":
                        length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        intact = stated is None or digest == stated
                    else:
                        given = re.search(rb"(?im)^content-length: *(\d+)", head)
                        length, digest, payload = int(given[1]) if given else None, stated, None
                elif kind == "metadata":
                    notes = {name: value.strip() for name, sep, value in
                             (line.partition(":") for line in block.decode("utf-8", "replace").split(END)) if sep}
                found.append((bare(fields.get("warc-record-id")), kind, bare(fields.get("warc-concurrent-to")),
                              bare(fields.get("warc-refers-to")), fields.get("warc-target-uri"), length, digest, intact,
                              payload if payloads else None, notes))
                size += 500 + len(payload or b"") * payloads
                if size > 50_000_000:
                    yield pd.DataFrame(found, columns=names)
                    found, size = [], 0
        yield pd.DataFrame(found, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInPandas(rows, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with its request and metadata.

    Requests and metadata name their response in ``concurrent_to``; records that
    name none start a capture.  A missing part is null.  A record written twice
    counts once.
    """
    part = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    one = {name: F.max_by(F.when(F.col("kind").isin(*kinds), part), F.when(F.col("kind").isin(*kinds), F.col("record_id")))
           for name, kinds in {"response": ("response", "revisit"), "request": ("request",), "metadata": ("metadata",)}.items()}
    return (records.withColumn("capture", F.coalesce("concurrent_to", "record_id"))
            .groupBy("capture").agg(*[value.alias(name) for name, value in one.items()]))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, and list the captures that the files hold."""
    path = fresh_path(spark, "captures")
    write_captures(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    captures = assemble_captures(read_records(spark, path, payloads=False).drop("payload"))
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        F.split_part("response.refers_to", F.lit(":"), F.lit(3)).cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"), F.col("request.record_id").alias("request_id"),
        F.col("response.intact").alias("intact"))
