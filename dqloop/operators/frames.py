"""Small DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(parts: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` of DataFrames with the same columns, matched by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacked(parts: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` of DataFrames with different columns; those that a part lacks are NULL."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def same_hash(a: Column, b: Column) -> Column:
    """A condition to put before the equality of two keys of one type in a join.

    Ids often begin alike, which makes them slow to sort as text; Spark then
    sorts them by a number first.
    """
    return F.xxhash64(a) == F.xxhash64(b)


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row aggregates.

    The frames are stacked (each row fills only its own columns) and folded
    by a global aggregate, so no join is needed to put them side by side.
    """
    cols = []
    for f in frames:
        cols += [c for c in f.columns if c not in cols]
    return stacked(list(frames)).agg(*[F.max(F.col(f"`{c}`")).alias(c) for c in cols])
