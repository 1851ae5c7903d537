"""Strict JSON, rankers that misbehave, empty sets, typed partitions and revoked grants, on made-up rows."""

import json

import pytest

from permsearch import schemas
from permsearch.functions.variants import strict_json
from permsearch.operators.rerank import rerank_with
from permsearch.sources.tables import write_and_reload
from permsearch.streaming import search_stream


def test_only_one_whole_json_value_counts(spark):
    texts = ['{"a":1}', ' {"a":1} \n', '{"a":1} junk', '{"a":1} {"a":2}', '{"a":1},2', '{"a":1}],[2', "", "NaN", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    valid = {r.i for r in rows.where(strict_json(rows.t).isNotNull()).collect()}
    assert valid == {0, 1}


def test_odd_positions_fail_one_request_only(spark):
    requests = spark.createDataFrame([(1, "odd"), (2, "fine")], "request_id long, clean_query string")
    hits = spark.createDataFrame([(k, [(1,), (2,)]) for k in (1, 2)], "request_id long, hits array<struct<pos:int>>")
    got = rerank_with(requests, hits, lambda q, h: [{"pos": "first"}] if q == "odd" else h[::-1]).collect()
    assert [r.error for r in got if r.request_id == 1] == ["ranker returned str as a position"]
    assert sorted((r.pos, r.src_pos) for r in got if r.request_id == 2) == [(1, 2), (2, 1)]


def test_partition_values_keep_their_type(spark, tmp_path):
    rows = spark.createDataFrame([("007", 1)], "datastore_id string, n int")
    assert write_and_reload(spark, rows, str(tmp_path / "a"), "datastore_id").collect() == rows.collect()
    assert write_and_reload(spark, rows.limit(0), str(tmp_path / "b"), "datastore_id").collect() == []


def test_a_revoked_grant_counts_from_the_next_batch(spark, tmp_path, monkeypatch):
    tables, requests = tmp_path / "tables", tmp_path / "requests"

    def write_docs(allowed):
        row = ("ds", "d1", "name", "Budget", None, None, None, None, "budget report", allowed, None)
        spark.createDataFrame([(1, *row)], schemas.DOCS).write.mode("overwrite").parquet(f"{tables}/docs.parquet")

    write_docs(["u"])
    spark.createDataFrame([(1, "p", "global", "default_collection", "datastore", "test_ds", "ds")],
                          schemas.DATASTORES).write.parquet(f"{tables}/datastores.parquet")
    for k in (1, 2):
        spark.createDataFrame([(k, None, "budget", {"enterprise_oauth": "u"}, False, "p", "global", None, "test_ds")],
                              schemas.SEARCH_REQUESTS).coalesce(1).write.mode("append").parquet(str(requests))
    write = search_stream.write_batch

    def write_and_revoke(df, output_dir, batch_id):
        write(df, output_dir, batch_id)
        write_docs(["someone else"])

    monkeypatch.setattr(search_stream, "write_batch", write_and_revoke)
    search_stream.start_search_stream(spark, str(requests), str(tables), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    answers = spark.read.parquet(str(tmp_path / "out")).orderBy("batch_id").collect()
    assert [r.status for r in answers] == ["OK", "NO_MATCH"]
