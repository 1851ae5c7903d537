"""Mapped sources and published tables, on made-up rows."""

import pytest
from permsearch.sources.mappings import Mapping, add_source, mapped, read_sources


def test_a_source_replaces_only_its_own_rows(spark, tmp_path):
    table = spark.createDataFrame([(1, 2.5, "a b"), (2, 1e12, None)], "id long, `x.y` double, owner string")
    first = Mapping("first", "t", {"doc_id": "id", "title": "x.y"}, {"link": "#"}, readers=["owner", "owner"], always=["z"])
    add_source(mapped(table, first), str(tmp_path / "c"))
    add_source(mapped(table, Mapping("second", "t", {"doc_id": "id"})), str(tmp_path / "c"))
    add_source(mapped(table.where("id = 2"), first), str(tmp_path / "c"))
    rows = read_sources(spark, str(tmp_path / "c"), ["first", "second"]).collect()
    assert sorted((r.source, r.doc_id, r.title, r.link, r.allowed_principals) for r in rows) == [
        ("first", "2", "1000000000000", "#", ["z"]), ("second", "1", None, None, []), ("second", "2", None, None, [])]
    for wrong in (Mapping("w", "t", {"doc_id": "missing"}), Mapping("w", "t", {"author": "id"}), Mapping("w", "t", {}, readers=["nobody"])):
        with pytest.raises(ValueError, match="missing columns"):
            mapped(table, wrong)
