"""Numbers documents, and carries decisions on numbered rows back to them.

Spark numbers rows by how it splits the files, which can differ between two
scans of the same files.  So the numbers are stored with the documents, in a
column whose name no other has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.sources.storage import settled

#: Decisions are broadcast up to so many rows, 16 bytes each, and joined by a shuffle beyond.
BROADCAST_ROWS = 2_000_000


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored, with a number for every row, and the name of its column."""
    row = free_name(docs, "_row")
    return settled(docs.withColumn(row, F.monotonically_increasing_id()), "documents"), row


def row_number(row: str | None) -> Column:
    """The stored number of a row, or else one that holds for this scan alone."""
    return F.col(row) if row else F.monotonically_increasing_id()


def _joined(docs: DataFrame, row: str, decisions: DataFrame, how: str) -> DataFrame:
    decisions = decisions.withColumnRenamed("row", row)
    few = decisions.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(decisions) if few else decisions, row, how)


def without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The documents but for those whose number ``row`` is in ``dropped``, without the numbers."""
    return _joined(docs, row, dropped.select("row"), "left_anti").drop(row)


def repeated(docs: DataFrame, row: str, copies: DataFrame) -> DataFrame:
    """Each document as many times as ``copies`` says for its number ``row``: 0 drops it, no entry keeps it once."""
    times, copy = free_name(docs, "_times"), free_name(docs, "_copy")
    rows = _joined(docs, row, copies.select("row", F.col("copies").cast("int").alias(times)), "left")
    rows = rows.withColumn(copy, F.explode(F.array_repeat(F.lit(True), F.coalesce(times, F.lit(1)))))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns if c != row))
