"""What each fix would do if it alone were applied.

All fixes are judged in one pass over the tables, parents first.  A row carries
the set of fixes that would take it away, as bits of a number.  Under a fix a
parent key is lost when every row with that key goes, which is the bitwise AND
over the key's rows, so that hot keys are reduced before any shuffle; rows
that refer to it are then stranded under the same fixes, and their own keys may
be lost in turn.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.functions.values import as_number, is_true
from dqloop.operators import checks, fixes
from dqloop.operators.frames import union_all
from dqloop.operators.rules import Rule, parents_first, rule_failure
from dqloop.sources.storage import settled

MOVING_KINDS = ("QUARANTINE", "QUARANTINE_ORPHAN", "QUARANTINE_MISMATCH")
COUNTS = ("rows_quarantined", "rows_dropped", "values_changed", "rows_stranded")
#: Fixes judged at once: the bits of a non-negative long.
FIXES_AT_ONCE = 63


def _either(sets: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), sets, F.lit(0).cast("long"))


def _counted(rows: DataFrame, rule_ids: list[str], name: str, counts: list[Column]) -> DataFrame:
    """One row per rule from one aggregate over ``rows``."""
    wide = rows.agg(F.array(*[F.struct(F.lit(i).alias("rule_id"), n.cast("bigint").alias(name)) for i, n in zip(rule_ids, counts)]).alias("c"))
    return wide.select(F.inline("c")).select("rule_id", *[F.col(c) if c == name else F.lit(0).cast("bigint").alias(c) for c in COUNTS])


def quarantine_flags(df: DataFrame, rules: list[Rule], tables: dict[str, DataFrame], as_of: dt.date, facts: checks.KeyFacts) -> list[Column]:
    """For each quarantine rule whether a row of ``df`` fails it, once ``facts`` are joined to the rows."""
    flags = []
    for r in rules:
        name = f"__fails_{r.rule_id}"
        if r.fix_kind == "QUARANTINE_ORPHAN":
            facts.add_orphans(df, r.source_column, tables[r.ref_table], r.ref_column, name)
            flags.append(is_true(F.col(name)))
        elif r.fix_kind == "QUARANTINE_MISMATCH":
            facts.add_amounts(r, tables[r.ref_table], name)
            flags.append(is_true(checks.any_mismatch_predicate(as_number(F.col(f"`{r.source_column}`")), name)))
        else:
            flags.append(is_true(rule_failure(r, as_of)))
    return flags


def _moves(tables: dict[str, DataFrame], moving: list[Rule], rules: list[Rule], as_of: dt.date) -> list[DataFrame]:
    """Rows that each of at most 63 fixes moves or strands, per table."""
    bit = {r.rule_id: F.lit(1 << i).cast("long") for i, r in enumerate(moving)}
    references = {(r.source_table, r.source_column, r.ref_table, r.ref_column) for r in rules if r.check_kind == "REFERENCES"}
    lost: dict[tuple[str, str], DataFrame] = {}
    parts = []
    for _, source in parents_first(rules):
        df, facts = tables[source], checks.KeyFacts()
        own = [r for r in moving if r.source_table == source]
        flags = quarantine_flags(df, own, tables, as_of, facts)
        stranded = []
        for i, (_, column, *parent) in enumerate(sorted(r for r in references if r[0] == source)):
            if tuple(parent) in lost:
                facts.by_column.setdefault(column, []).append(lost[tuple(parent)].select(F.col("key").alias("__k"), F.col("gone").alias(f"__stranded{i}")))
                stranded.append(F.coalesce(f"__stranded{i}", F.lit(0).cast("long")))
        moved = _either([F.when(flag, bit[r.rule_id]).otherwise(F.lit(0).cast("long")) for r, flag in zip(own, flags)])
        keys = sorted({ref[3] for ref in references if ref[2] == source})
        rows = facts.join_to(df).select(moved.alias("__moved"), _either(stranded).alias("__lost"), *[f"`{k}`" for k in keys])
        rows = settled(rows, "fix-preview")
        if own:
            parts.append(_counted(rows, [r.rule_id for r in own], "rows_quarantined", [F.count_if(F.col("__moved").bitwiseAND(bit[r.rule_id]) != 0) for r in own]))
        if stranded:
            parts.append(_counted(rows, list(bit), "rows_stranded", [F.count_if(F.col("__lost").bitwiseAND(b) != 0) for b in bit.values()]))
        for key in keys:
            gone = F.bit_and(F.col("__moved").bitwiseOR(F.col("__lost"))).alias("gone")
            lost[source, key] = rows.where(F.col(f"`{key}`").isNotNull()).groupBy(F.col(f"`{key}`").alias("key")).agg(gone).where("gone != 0")
    return parts


def preview_fixes(tables: dict[str, DataFrame], rules: list[Rule], as_of: dt.date) -> DataFrame:
    """Per ``rule_id``: rows its fix would quarantine or drop, values it would
    change, and rows of other tables that it would leave without a parent.

    A reference to a key that has no parent row to begin with is not stranded.
    """
    moving = [r for r in rules if r.fix_kind in MOVING_KINDS]
    parts = []
    for at in range(0, len(moving), FIXES_AT_ONCE):
        parts += _moves(tables, moving[at : at + FIXES_AT_ONCE], rules, as_of)
    for _, source in parents_first(rules):
        df = tables[source]
        mine = [r for r in rules if r.source_table == source]
        values = [r for r in mine if r.fix_kind in fixes.VALUE_FIX_KINDS]
        if values:
            changes = [F.count_if(~F.col(f"`{r.source_column}`").eqNullSafe(fixes.fixed_value(r, as_of))) for r in values]
            parts.append(_counted(df, [r.rule_id for r in values], "values_changed", changes))
        for r in mine:
            if r.fix_kind == "DEDUP":
                sizes = df.groupBy(F.col(f"`{r.source_column}`")).agg(F.count("*").alias("n"))
                parts.append(_counted(sizes, [r.rule_id], "rows_dropped", [F.coalesce(F.sum(F.col("n") - 1), F.lit(0))]))
    return union_all(parts).groupBy("rule_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
