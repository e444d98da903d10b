"""Deterministic ids: a hash of the natural key, so re-running the same run
produces the same ids (and no duplicates when appended twice)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*parts: Column) -> Column:
    """Hex SHA-256 of the parts joined by '|' (NULL parts read as '')."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)
