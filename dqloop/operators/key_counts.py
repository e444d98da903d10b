"""Counts per key for the rules that compare rows with each other.

Uniqueness, reference and amount rules need no more than a few figures per key:
how many rows carry it, whether a parent has it, and the parent's least amount.
These merge by sums and minima, so the figures of new rows and stored ones give
what a scan of all rows would, also where a new row changes the state of old
ones: a second row makes the first a duplicate, and a parent ends an orphan.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.functions.values import as_number
from dqloop.operators.checks import key_column
from dqloop.operators.frames import same_hash, union_all
from dqloop.operators.rules import Rule
from dqloop.sources.storage import settled

KEYED_KINDS = ("UNIQUE", "REFERENCES", "RECONCILES")
#: Period of what was there before the first one.
BEFORE = dt.date(1000, 1, 1)
KEY_COUNTS = "source string, key string, amount decimal(38,0), period date, rows bigint, least decimal(38,0)"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def keyed(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.check_kind in KEYED_KINDS]


def children(tables: dict[str, DataFrame], rules: list[Rule], *more: str) -> DataFrame:
    """``rule_id``, ``key``, ``amount`` and columns ``more`` of every row that a keyed rule could fail."""
    parts = []
    for r in keyed(rules):
        df, key, amount = tables[r.source_table], r.source_column, F.lit(None).cast("decimal(38,0)")
        if r.check_kind == "RECONCILES":
            key, amount = key_column(tables[r.ref_table]), F.abs(as_number(_c(r.source_column)))
            df = df.where(amount.isNotNull())
        if r.check_kind != "UNIQUE" or r.ignore_null_keys:
            df = df.where(_c(key).isNotNull())
        parts.append(df.select(F.lit(r.rule_id).alias("rule_id"), _c(key).alias("key"), amount.alias("amount"), *more))
    return union_all(parts)


def parents(tables: dict[str, DataFrame], rules: list[Rule], *more: str) -> DataFrame:
    """``rule_id``, ``key``, ``least`` (the amount) and columns ``more`` of every row that a keyed rule refers to."""
    parts = []
    for r in (r for r in keyed(rules) if r.check_kind != "UNIQUE"):
        df = tables[r.ref_table]
        key = r.ref_column if r.check_kind == "REFERENCES" else key_column(df)
        least = as_number(_c(r.ref_column)) if r.check_kind == "RECONCILES" else F.lit(None).cast("decimal(38,0)")
        parts.append(df.where(_c(key).isNotNull()).select(F.lit(r.rule_id).alias("rule_id"), _c(key).alias("key"), least.alias("least"), *more))
    return union_all(parts)


class Source(NamedTuple):
    """A key column with the amounts that its figures tell apart, or of which they hold the least."""

    table: str
    key: str
    amount: str | None = None
    least: str | None = None

    @property
    def name(self) -> str:
        return " ".join(x or "-" for x in self)


def _sources(tables: dict[str, DataFrame], rules: list[Rule]) -> tuple[dict[str, Source], dict[str, Source]]:
    """Per rule the source of its rows' figures, and that of the rows it refers to.

    Rules that only count rows share the figures that another rule needs of the same column.
    """
    own, refs = {}, {}
    for r in (r for r in keyed(rules) if r.check_kind == "RECONCILES"):
        key = key_column(tables[r.ref_table])
        own[r.rule_id], refs[r.rule_id] = Source(r.source_table, key, amount=r.source_column), Source(r.ref_table, key, least=r.ref_column)
    shared = {(s.table, s.key): s for s in [*own.values(), *refs.values()]}
    for r in (r for r in keyed(rules) if r.check_kind != "RECONCILES"):
        own[r.rule_id] = shared.get((r.source_table, r.source_column), Source(r.source_table, r.source_column))
        if r.check_kind == "REFERENCES":
            refs[r.rule_id] = shared.get((r.ref_table, r.ref_column), Source(r.ref_table, r.ref_column))
    return own, refs


def _counts_nulls(rule: Rule) -> bool:
    return rule.check_kind == "UNIQUE" and not rule.ignore_null_keys


def key_counts(tables: dict[str, DataFrame], rules: list[Rule], period: str) -> DataFrame:
    """The figures of the tables' rows per key and ``period`` (a column of each table), once for all rules on a column."""
    own, refs = _sources(tables, rules)
    with_nulls = {own[r.rule_id] for r in keyed(rules) if _counts_nulls(r)}
    parts = []
    for s in dict.fromkeys([*own.values(), *refs.values()]):
        df = tables[s.table] if s in with_nulls else tables[s.table].where(_c(s.key).isNotNull())
        amount, least = [as_number(_c(c)) if c else F.lit(None).cast("decimal(38,0)") for c in (s.amount, s.least)]
        rows = df.select(_c(s.key).alias("key"), F.abs(amount).alias("amount"), F.col(period).alias("period"), least.alias("least"))
        figures = rows.groupBy("key", "amount", "period").agg(F.count("*").alias("rows"), F.min("least").alias("least"))
        parts.append(figures.select(F.lit(s.name).alias("source"), "*"))
    return union_all(parts)


def _failing(rules: list[Rule], until: Column) -> Column:
    """How many rows of a key fail by the end of a period."""
    kinds = {kind: [r.rule_id for r in rules if r.check_kind == kind] for kind in KEYED_KINDS}
    rows = F.aggregate(F.filter("own", lambda x: x["period"] <= until), F.lit(0).cast("bigint"), lambda n, x: n + x["rows"])
    seen = F.filter("refs", lambda x: x["period"] <= until)
    least = F.array_min(F.transform(seen, lambda x: x["least"]))
    fails = (
        F.when(F.col("rule_id").isin(kinds["UNIQUE"]), rows > 1)
        .when(F.col("rule_id").isin(kinds["REFERENCES"]), F.size(seen) == 0)
        .otherwise(least.isNotNull() & (F.abs(least) != F.col("amount")))
    )
    return F.when(fails, rows).otherwise(0)


def failure_changes(stored: DataFrame, new: DataFrame, tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """By how much the failing rows of each rule change in each period of ``new``: ``rule_id``, ``period``, ``change``.

    Of the ``stored`` figures only those of keys in ``new`` matter.
    """
    touched = new.select(F.col("key").alias("__key")).distinct()
    same = same_hash(F.col("key"), F.col("__key")) & F.col("key").eqNullSafe(F.col("__key"))
    known = settled(stored.join(touched, same, "left_semi").withColumn("period", F.lit(BEFORE)).unionByName(new), "known-keys")

    def per_rule(sources: dict[str, Source], amounts: bool) -> DataFrame:
        """The figures that each rule takes from its source, one per key, amount and period."""
        uses = [(sources[r.rule_id].name, r.rule_id, amounts and r.check_kind == "RECONCILES", amounts and _counts_nulls(r)) for r in keyed(rules) if r.rule_id in sources]
        uses = stored.sparkSession.createDataFrame(uses, "source string, rule_id string, by_amount boolean, nulls boolean")
        taken = known.join(F.broadcast(uses), "source").where("(nulls OR key IS NOT NULL) AND (NOT by_amount OR amount IS NOT NULL)")
        taken = taken.withColumn("amount", F.when(F.col("by_amount"), F.col("amount")))
        # Both this aggregate and the lists below find a key's figures together.
        return taken.repartition("rule_id", "key", *["amount"] * amounts).groupBy("rule_id", "key", "amount", "period").agg(F.sum("rows").alias("rows"), F.min("least").alias("least"))

    own, refs = _sources(tables, rules)
    by_hash = F.xxhash64("key").alias("__hash")  # lists are grouped by sorting, which is slow on text that begins alike
    own = per_rule(own, True).groupBy(by_hash, "rule_id", "key", "amount").agg(F.collect_list(F.struct("period", "rows")).alias("own"))
    refs = per_rule(refs, False).groupBy(by_hash, F.col("rule_id").alias("__rule"), F.col("key").alias("__key")).agg(F.collect_list(F.struct("period", "least")).alias("refs"))
    own, refs = own.drop("__hash"), refs.drop("__hash")
    same = same & (F.col("rule_id") == F.col("__rule"))
    keys = own.join(refs, same, "left").withColumn("refs", F.coalesce("refs", F.array().cast("array<struct<period: date, least: decimal(38,0)>>")))
    periods = F.array_sort(F.array_distinct(F.concat(F.transform("own", lambda x: x["period"]), F.transform("refs", lambda x: x["period"]))))
    states = keys.withColumn("states", F.transform(periods, lambda p: F.struct(p.alias("period"), _failing(rules, p).alias("n"))))
    steps = F.transform("states", lambda s, i: F.struct(s["period"].alias("period"), (s["n"] - F.when(i > 0, F.get("states", i - 1)["n"]).otherwise(0)).alias("change")))
    return states.select("rule_id", F.inline(steps)).where(F.col("period") > F.lit(BEFORE)).groupBy("rule_id", "period").agg(F.sum("change").alias("change"))
