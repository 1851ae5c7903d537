"""Further sources brought into the corpus by a declaration of how their columns map."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permsearch.operators.corpus import clean_acl

TEXTS = ["doc_id", "name", "title", "link", "description", "body"]
SCHEMA = "datastore_id string, " + ", ".join(f"{c} string" for c in TEXTS) + ", allowed_principals array<string>, updated_ts timestamp, source string"


@dataclass(frozen=True)
class Mapping:
    """How a table becomes documents of the datastore ``name``.

    ``columns`` gives a source column for each corpus column, ``constants`` a
    fixed value; what neither names is null.  The values of the columns in
    ``readers`` and the principals in ``always`` may read a document.
    """

    name: str
    table: str
    columns: dict[str, str]
    constants: dict[str, str] = field(default_factory=dict)
    readers: Sequence[str] = ()
    always: Sequence[str] = ()


def mapped(source: DataFrame, mapping: Mapping) -> DataFrame:
    """The rows of ``source`` as corpus rows.

    Numbers become decimal text; other values are copied unchanged.  Raises
    ValueError if the mapping names a column that does not exist on either side.
    """
    unknown = sorted({*mapping.columns.values(), *mapping.readers} - set(source.columns))
    unknown += sorted({*mapping.columns, *mapping.constants} - {*TEXTS, "updated_ts"})
    if unknown:
        raise ValueError(f"mapping {mapping.name} names missing columns: {', '.join(unknown)}")

    def text(column: str) -> Column:
        kind = source.schema[column].dataType
        if isinstance(kind, (T.FloatType, T.DoubleType)):  # without an exponent
            return F.regexp_replace(F.col(f"`{column}`").cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
        return F.col(f"`{column}`").cast("string")

    def value(name: str) -> Column:
        if name in mapping.columns:
            return F.col(f"`{mapping.columns[name]}`") if name == "updated_ts" else text(mapping.columns[name])
        return F.lit(mapping.constants.get(name))

    readers = F.array(*map(text, mapping.readers), *map(F.lit, mapping.always)).cast("array<string>")
    return source.select(F.lit(mapping.name).alias("datastore_id"), *[value(c).cast("string").alias(c) for c in TEXTS],
                         clean_acl(readers).alias("allowed_principals"), value("updated_ts").cast("timestamp").alias("updated_ts"),
                         F.lit(mapping.name).alias("source"))


def add_source(rows: DataFrame, path: str) -> None:
    """Put a source's rows into the corpus table in ``path``, in place of its earlier ones; other sources stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(path)


def read_sources(spark: SparkSession, path: str, sources: list[str]) -> DataFrame:
    """The corpus rows of the named sources."""
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    return spark.read.schema(SCHEMA).parquet(path).where(F.col("source").isin(sources)).select(*columns)
