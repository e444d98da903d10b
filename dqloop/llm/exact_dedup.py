"""Exact deduplication of texts with a separate path for frequent ones.

Each partition summarises its digests with Misra-Gries counters, which find
every digest above a share of all rows.  The exact count and the row to keep
of these few digests are broadcast, so their many rows are resolved where they
lie; only the remaining, small groups are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqloop.llm.rows import row_number
from dqloop.llm.texts import SPACE
from dqloop.sources.storage import materialize, new_work_dir

#: Misra-Gries counters of a partition; digests above 2/(COUNTERS+1) of all rows are found for certain.
COUNTERS = 999


def normalized(text: Column | str) -> Column:
    """White space runs as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def misra_gries(counts: Counter, more: dict, counters: int = COUNTERS) -> Counter:
    """Adds counts to a summary and cuts it back to ``counters`` entries.

    An entry's count is at most its true count, and lower by no more than
    rows / (counters + 1).
    """
    counts.update(more)
    if len(counts) > counters:
        cut = sorted(counts.values(), reverse=True)[counters]
        counts = Counter({k: v - cut for k, v in counts.items() if v > cut})
    return counts


def frequent(rows: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """Values of a column that may exceed 2/(counters+1) of the rows: at most counters+1 values."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, n = Counter(), 0
        for batch in batches:
            n += len(batch)
            counts = misra_gries(counts, batch[column].value_counts().to_dict(), counters)
        yield pd.DataFrame({column: [*counts, None], "seen": [*counts.values(), n]})

    kind = rows.schema[column].dataType.simpleString()
    sums = rows.select(column).mapInPandas(summarise, f"`{column}` {kind}, seen long").groupBy(column).agg(F.sum("seen").alias("seen"))
    least = F.max(F.when(F.col(column).isNull(), F.col("seen"))).over(Window.partitionBy()) / (counters + 1)
    return sums.withColumn("least", least).where(F.col(column).isNotNull() & (F.col("seen") >= F.col("least"))).select(column)


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """Each row's group of equal texts.

    Returns ``id_column``, ``text_sha256``, ``keep_id`` (the smallest id of the
    group), ``group_size`` and ``kept``, one row per input row; exactly one row
    of each group is kept, also where the smallest id is repeated.  Null ids
    come last; null texts count as empty.  ``row`` numbers the
    input's rows, by the column that the argument ``row`` names if there is one.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact-dedup")
    digest = F.sha2(normalized(text), 256).alias("text_sha256")
    rows = materialize(
        spark, docs.select(F.col(id_column).alias("id"), digest, row_number(row).alias("row")), f"{folder}/digests"
    )
    first = F.struct(F.col("id").isNull(), "id", "row")
    heavy = F.broadcast(frequent(rows, "text_sha256"))
    winners = materialize(
        spark,
        rows.join(heavy, "text_sha256").groupBy("text_sha256").agg(F.min(first).alias("first"), F.count("*").alias("group_size")),
        f"{folder}/frequent",
    )
    # At most COUNTERS + 1 rows of a digest and two numbers.
    tagged = rows.join(F.broadcast(winners), "text_sha256", "left")
    of_group = Window.partitionBy("text_sha256")
    rest = tagged.where("group_size IS NULL").select(
        "id", "row", "text_sha256", F.min(first).over(of_group).alias("first"), F.count("*").over(of_group).alias("group_size")
    )
    return tagged.where("group_size IS NOT NULL").select(rest.columns).unionByName(rest).select(
        F.col("id").alias(id_column), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "row",
    )
