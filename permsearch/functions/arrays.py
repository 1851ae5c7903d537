"""Exploding computed arrays without evaluating them twice.

For ``explode`` the optimizer infers a ``size(array) > 0`` filter and pushes it
below the projections that compute the array, so an expensive array (decoded
hits, ranked lists) would be computed once for the filter and once for the
rows.  ``explode_outer`` infers no filter; the padding row it emits for an
empty or null array is dropped right after the generator instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, keep: list, arr: Column | str, alias: str) -> DataFrame:
    """One row per element of ``arr`` (elements must not be null), with ``keep`` columns."""
    return df.select(*keep, F.explode_outer(arr).alias(alias)).where(F.col(alias).isNotNull())


def posexplode_rows(df: DataFrame, keep: list, arr: Column | str, pos: str, alias: str) -> DataFrame:
    """As ``explode_rows`` with the 0-based element index in ``pos``."""
    return (df.select(*keep, F.posexplode_outer(arr).alias(pos, alias))
            .where(F.col(pos).isNotNull()))
