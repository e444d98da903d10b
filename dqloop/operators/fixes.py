"""Fixes: value repairs, deduplication and quarantine.

Every fix is a pure transform -- it returns new DataFrames and never changes
its input.  Value repairs of one table collapse into a single projection.

Deduplication keeps, per key, the first row by an order column (ascending,
NULLs last) with ties broken by the remaining columns, so the survivor does
not depend on partitioning.  It is planned without a window over the key, so
that a hot key (for example the NULL group) never has to be sorted in one
task: keys seen twice or more are found with a partially aggregated count, and
the survivor of each such key with a ``min`` over a sort-key struct (also
partially aggregated).  One join to the stored survivors then tags every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.functions.values import as_number, is_negative, is_true
from dqloop.operators.frames import same_hash
from dqloop.operators.rules import Rule, rule_failure
from dqloop.sources.storage import settled

VALUE_FIX_KINDS = ("FILL", "NULLIFY", "REPLACE", "ABSOLUTE", "ZERO")


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# --------------------------------------------------------------------------
# Value repairs
# --------------------------------------------------------------------------

def fixed_value(rule: Rule, as_of: dt.date) -> Column:
    """New value of ``rule.source_column`` after the rule's value fix."""
    c = _c(rule.source_column)
    kind = rule.fix_kind
    if kind == "FILL":
        return F.coalesce(c, F.lit(rule.fix_value))
    if kind == "NULLIFY":
        bad = rule_failure(rule, as_of)
        return F.when(bad, F.lit(None).cast("string")).otherwise(c)
    if kind == "REPLACE":
        return F.when(c.isNull() | ~is_true(c.isin(*(rule.allowed_values or ()))), F.lit(rule.fix_value)).otherwise(c)
    if kind == "ABSOLUTE":
        return F.when(is_negative(c), F.abs(as_number(c)).cast("string")).otherwise(c)
    if kind == "ZERO":
        return F.when(is_negative(c), F.lit(rule.fix_value if rule.fix_value is not None else "0")).otherwise(c)
    raise ValueError(f"{rule.rule_id}: {kind} is not a value fix")


def apply_value_fixes(df: DataFrame, rules: list[Rule], as_of: dt.date, where: Column | None = None) -> DataFrame:
    """Apply the value fixes of ``rules`` (rule order) as one projection, to the rows that ``where`` names."""
    new_cols: dict[str, Column] = {}
    for r in sorted(rules, key=lambda r: r.rule_id):
        if r.fix_kind not in VALUE_FIX_KINDS:
            continue
        if r.source_column in new_cols:
            raise ValueError(f"two value fixes on column {r.source_column}; apply them in separate passes")
        new = fixed_value(r, as_of)
        new_cols[r.source_column] = new if where is None else F.when(where, new).otherwise(_c(r.source_column))
    return df.withColumns(new_cols) if new_cols else df


def value_fix_changes(df: DataFrame, rules: list[Rule], as_of: dt.date) -> DataFrame:
    """One row per (source row, rule) whose value fix changes the value.

    Columns: rule_id, row_key (the table's first column), old_value, new_value.
    """
    key = df.columns[0]
    changes = [
        F.struct(
            F.lit(r.rule_id).alias("rule_id"),
            _c(r.source_column).alias("old_value"),
            fixed_value(r, as_of).alias("new_value"),
        )
        for r in rules
    ]
    exploded = df.select(_c(key).alias("row_key"), F.explode(F.array(*changes)).alias("x"))
    return exploded.where(~F.col("x.old_value").eqNullSafe(F.col("x.new_value"))).select(
        "x.rule_id", "row_key", "x.old_value", "x.new_value"
    )


# --------------------------------------------------------------------------
# Deduplication
# --------------------------------------------------------------------------

def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored, with a number ``__id`` for every row."""
    return settled(df.withColumn("__id", F.monotonically_increasing_id()), "numbered")


def tag_repeats(rows: DataFrame, key: str, order_col: str, among: Column, flag: str) -> DataFrame:
    """``rows`` plus ``flag``, true for all but the first row of a key.

    ``rows`` come from :func:`numbered`; only those for which ``among`` holds
    take part.  All NULL keys form one group.
    """
    part = rows.where(among)
    # Stored, so that Spark knows how few they are before it shuffles whole rows to meet them.
    repeated = settled(part.groupBy(_c(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__key"), "repeated")
    tied = [order_col] + [c for c in rows.columns if c not in (order_col, "__id")]
    sort_key = F.struct(*[x for i, c in enumerate(tied) for x in (_c(c).isNull().alias(f"n{i}"), _c(c).alias(f"v{i}"))], "__id")
    same = same_hash(_c(key), F.col("__key")) & _c(key).eqNullSafe(F.col("__key"))
    first = part.join(repeated, same, "left_semi").groupBy(_c(key).alias("__key")).agg(F.min(sort_key).alias("__s"))
    first = settled(first.select("__key", F.col("__s.__id").alias("__first")), "survivors")
    tagged = rows.join(first, same, "left")
    return tagged.withColumn(flag, is_true(among & (F.col("__first") != F.col("__id")))).drop("__key", "__first")


def dedup_keep_first(df: DataFrame, key: str, order_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, dropped): one survivor per key value.

    ``kept`` plus ``dropped`` is exactly the input.
    """
    tagged = tag_repeats(numbered(df), key, order_col, F.lit(True), "__repeat").drop("__id")
    return tagged.where("NOT __repeat").drop("__repeat"), tagged.where("__repeat").drop("__repeat")


# --------------------------------------------------------------------------
# Quarantine
# --------------------------------------------------------------------------

def quarantine_predicate(rules: list[Rule], as_of: dt.date) -> Column:
    """True when a row fails any of the row-local ``rules`` (unknown = keep)."""
    pred = F.lit(False)
    for r in rules:
        pred = pred | rule_failure(r, as_of)
    return is_true(pred)


def split(df: DataFrame, bad: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, moved) by a NULL-safe predicate; together they are the input."""
    flag = is_true(bad)
    return df.where(~flag), df.where(flag)
