"""Which columns share values, as candidates for reference rules.

One index from values to the columns that hold them serves all pairs of
columns.  The columns are bits of a number, so a value's rows collapse before
the shuffle, and values held by the same columns are then counted together:
pairs are formed from a few sets of columns, never from rows or values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqloop.operators.frames import union_all
from dqloop.sources.storage import settled

_BITS = 63


def shared_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of columns of two tables that have a value in common.

    Values are compared exactly, as text; NULLs never match.  Columns:
    ``child_table``, ``child_column``, ``parent_table``, ``parent_column``,
    ``child_values``, ``matched_values`` and ``parent_values`` (distinct
    values), and ``parent_rows`` (rows with a value).
    """
    names = [(table, column) for table, df in tables.items() for column in df.columns]
    number = {name: i for i, name in enumerate(names)}

    def cells(table: str, df: DataFrame) -> DataFrame:
        held = [F.struct(F.lit(number[table, c]).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]
        return df.select(F.inline(F.array(*held))).where("value IS NOT NULL")

    blocks = range(0, len(names), _BITS)
    index = union_all([cells(table, df) for table, df in tables.items()]).groupBy("value").agg(
        F.array(*[F.bit_or(F.when(F.col("column").between(b, b + _BITS - 1), F.expr(f"shiftleft(1L, column - {b})")).otherwise(0)) for b in blocks]).alias("bits")
    )
    sets = index.groupBy("bits").agg(F.count("*").alias("n"))
    has = F.filter(F.sequence(F.lit(0), F.lit(len(names) - 1)), lambda i: F.getbit(F.get("bits", (i / _BITS).cast("int")), i % _BITS) == 1)
    sets = settled(sets.select("n", has.alias("columns")), "column-sets")

    rows = union_all([
        df.agg(F.array(*[F.struct(F.lit(number[table, c]).alias("column"), F.count(f"`{c}`").alias("rows")) for c in df.columns]).alias("c")).select(F.inline("c"))
        for table, df in tables.items()
    ])
    values = sets.select("n", F.explode("columns").alias("column")).groupBy("column").agg(F.sum("n").alias("values"))
    label = tables[names[0][0]].sparkSession.createDataFrame([(i, *name) for i, name in enumerate(names)], "column int, table string, name string")
    columns = settled(label.join(rows, "column").join(values, "column"), "columns")  # one row per column

    def side(prefix: str) -> DataFrame:
        return F.broadcast(columns.select(*[F.col(c).alias(f"{prefix}_{'column' if c == 'name' else c}") for c in ("table", "name", "values", "rows")], F.col("column").alias(f"{prefix}_number")))

    pairs = sets.select("n", "columns", F.explode("columns").alias("child_number")).select("n", "child_number", F.explode("columns").alias("parent_number"))
    pairs = pairs.groupBy("child_number", "parent_number").agg(F.sum("n").alias("matched_values"))
    return pairs.join(side("child"), "child_number").join(side("parent"), "parent_number").where("child_table != parent_table").select(
        "child_table", "child_column", "parent_table", "parent_column", "child_values", "matched_values", "parent_values", "parent_rows"
    )
