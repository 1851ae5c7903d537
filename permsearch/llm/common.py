"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permsearch.session import fresh_path
from permsearch.sources.tables import write_and_reload


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from files that any executor can read, so that a
    lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    return write_and_reload(spark, df, fresh_path(spark, name))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def slices(frames: Iterator[pd.DataFrame], column: str, characters: int = 8_000_000) -> Iterator[pd.DataFrame]:
    """Cut each frame into runs of rows whose ``column`` holds about ``characters`` at most.

    A single longer text is a run of its own; rows are never split or dropped.
    """
    for frame in frames:
        sizes = frame[column].str.len().fillna(0).cumsum().to_numpy()
        first = 0
        while first < len(frame):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(sizes.searchsorted(before + characters, side="right")))
            yield frame.iloc[first:last]
            first = last


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
