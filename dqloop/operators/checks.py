"""Checks: which rows fail a rule, and how many.

Row-local checks (NOT_NULL, PATTERN, IN_SET, NON_NEGATIVE, NOT_FUTURE) are
projections of one row.  The three others compare rows with each other and are
planned so that no key -- however hot -- lands whole in one task:

* UNIQUE counts rows per key with a partially aggregated ``groupBy`` (a hot
  key collapses map-side), keeps keys seen twice or more, and only then finds
  their rows with a join that adaptive execution broadcasts when the key set
  is small and splits when a key is skewed.
* REFERENCES works on *distinct values*: one aggregate over the values of child
  and parents together tells which ones a parent lacks, without sorting either
  side, and only these are joined back to child rows.
* RECONCILES reduces the parent to one amount per key before joining.

Counts need no rows: one aggregate per key serves all rules on it.

What rows are joined to is stored first.  Spark splits a hot key's rows over
tasks only where both sides of a join come straight from a shuffle, which an
aggregate or another join on the same key does not.

Inputs are expected normalized (see :mod:`dqloop.functions.values`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.functions.values import as_number
from dqloop.operators.frames import same_hash, stacked
from dqloop.operators.rules import Rule, rule_failure
from dqloop.sources.storage import settled


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def key_column(df: DataFrame) -> str:
    """A table's intended key is its first column."""
    return df.columns[0]


# --------------------------------------------------------------------------
# Row-local checks
# --------------------------------------------------------------------------

def local_failures(df: DataFrame, rules: list[Rule], as_of: dt.date) -> DataFrame:
    """One row per (source row, failing row-local rule), from a single scan.

    Columns: rule_id, issue_type, row_key, bad_value, parsed_value.  Every rule
    must read ``df``; repeated source rows repeat.
    """
    key = key_column(df)
    checks = [
        F.when(
            rule_failure(r, as_of),
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.issue_type).alias("issue_type"),
                _c(r.source_column).alias("bad_value"),
                (as_number(_c(r.source_column)) if r.check_kind == "NON_NEGATIVE" else F.lit(None).cast("decimal(38,0)")).alias(
                    "parsed_value"
                ),
            ),
        )
        for r in rules
    ]
    return (
        df.select(_c(key).alias("row_key"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"))
        .select("f.rule_id", "f.issue_type", "row_key", "f.bad_value", "f.parsed_value")
    )


def local_failure_counts(df: DataFrame, rules: list[Rule], as_of: dt.date) -> DataFrame:
    """Row count and failing-row count of every row-local rule, in one pass.

    Returns (rule_id, affected_rows) plus a row with rule_id NULL holding the
    table's total row count.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(rule_failure(r, as_of)).alias(r.rule_id) for r in rules
    ]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            F.struct(F.lit(None).cast("string").alias("rule_id"), F.col("__rows").alias("n")),
            *[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(r.rule_id).alias("n")) for r in rules],
        )
    )
    return wide.select(stacked.alias("s")).select(F.col("s.rule_id").alias("rule_id"), F.col("s.n").alias("affected_rows"))


# --------------------------------------------------------------------------
# Uniqueness
# --------------------------------------------------------------------------

def duplicate_groups(df: DataFrame, keys: list[str], ignore_nulls: bool = False) -> DataFrame:
    """Keys occurring two or more times, with their group size.

    NULL keys form one group unless ``ignore_nulls`` (then any NULL part
    skips the row).  The count is partially aggregated before the shuffle.
    """
    src = df.select(*[_c(k) for k in keys])
    if ignore_nulls:
        src = src.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return src.groupBy(*[_c(k) for k in keys]).agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")


def duplicate_rows(df: DataFrame, keys: list[str], ignore_nulls: bool = False) -> DataFrame:
    """Every row whose key occurs more than once, with ``group_size``.

    Joins rows to the (already reduced) duplicate keys with a NULL-safe
    equality so that the NULL group is matched too.
    """
    groups = duplicate_groups(df, keys, ignore_nulls)
    g = groups.select(*[_c(k).alias(f"__k{i}") for i, k in enumerate(keys)], "group_size")
    cond = None
    for i, k in enumerate(keys):
        term = _c(k).eqNullSafe(F.col(f"__k{i}"))
        cond = term if cond is None else cond & term
    out = df.join(g, cond, "inner")
    return out.drop(*[f"__k{i}" for i in range(len(keys))])


# --------------------------------------------------------------------------
# References
# --------------------------------------------------------------------------

def parent_keys(parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL parent key values (as column ``__pk``)."""
    return parent.select(_c(parent_col).alias("__pk")).where("__pk IS NOT NULL").distinct()


def missing_values(child: DataFrame, col: str, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Distinct child values that at least one parent column lacks, as ``__v``, with their child ``rows``.

    ``parents`` are columns by flag; a flag is true where its column lacks the value, else NULL.
    """
    columns = {"rows": (child, col), **parents}
    values = stacked([df.select(_c(c).alias("__v"), F.lit(1).alias(name)) for name, (df, c) in columns.items()])
    counts = values.where("__v IS NOT NULL").groupBy("__v").agg(*[F.count(_c(name)).alias(name) for name in columns])
    lacks = {flag: _c(flag) == 0 for flag in parents}
    found = counts.where((F.col("rows") > 0) & reduce(Column.__or__, lacks.values()))
    return found.select("__v", "rows", *[F.when(x, True).alias(flag) for flag, x in lacks.items()])


def dangling_values(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct child values absent from the parent, with their child row counts."""
    return missing_values(child, col, {"__lacks": (parent, parent_col)}).select("__v", "rows")


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent key."""
    bad = settled(dangling_values(child, col, parent, parent_col).select("__v"), "dangling")
    return child.join(bad, _c(col) == F.col("__v"), "left_semi")


class KeyFacts:
    """What is known of the values of some columns, to be joined to rows once per column."""

    def __init__(self) -> None:
        self.by_column: dict[str, list[DataFrame]] = {}
        self._orphans: dict[str, list[tuple[DataFrame, DataFrame, str, str]]] = {}
        self._amounts: dict[str, list[tuple[DataFrame, str]]] = {}

    def add_orphans(self, child: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> None:
        """``flag`` is true where ``col`` matches no parent key, else NULL."""
        self.by_column.setdefault(col, [])
        self._orphans.setdefault(col, []).append((child, parent, parent_col, flag))

    def add_amounts(self, rule: Rule, parent: DataFrame, name: str) -> None:
        """Columns that begin with ``name`` hold the parent's amounts (see :func:`parent_amounts`) for a RECONCILES rule."""
        key = key_column(parent)
        amounts = parent_amounts(parent, key, rule.ref_column)
        facts = amounts.select(F.col("__pk").alias("__k"), F.lit(True).alias(f"{name}__known"), *[F.col(c).alias(name + c) for c in ("__min", "__min_abs", "__max_abs")])
        self.by_column.setdefault(key, []).append(facts)
        self._amounts.setdefault(key, []).append((parent, f"{name}__known"))

    def join_to(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus all facts; NULL where nothing is known."""
        for col, frames in self.by_column.items():
            frames, absent = list(frames), {}
            missing: dict[int, tuple[DataFrame, dict]] = {}
            for child, parent, parent_col, flag in self._orphans.get(col, []):
                # A parent whose amounts are joined anyway has every key that it holds among them.
                known = [name for df, name in self._amounts.get(col, []) if df is parent and parent_col == key_column(parent)]
                if known:
                    absent[flag] = F.when(_c(col).isNotNull() & _c(known[0]).isNull(), True)
                else:
                    missing.setdefault(id(child), (child, {}))[1][flag] = (parent, parent_col)
            frames += [missing_values(child, col, parents).drop("rows").withColumnRenamed("__v", "__k") for child, parents in missing.values()]
            facts = stacked(frames)
            if len(frames) > 1:
                facts = facts.groupBy("__k").agg(*[F.max(c).alias(c) for c in facts.columns if c != "__k"])
            same = same_hash(_c(col).cast(facts.schema["__k"].dataType), F.col("__k")) & (_c(col) == F.col("__k"))
            rows = rows.join(settled(facts, "key-facts"), same, "left").drop("__k").withColumns(absent)
        return rows


# --------------------------------------------------------------------------
# Reconciliation
# --------------------------------------------------------------------------

def parent_amounts(parent: DataFrame, key: str, amount_col: str, scale: int = 0) -> DataFrame:
    """Per non-NULL parent key: minimum, and minimum and maximum absolute, amount.

    Values that are not numbers are skipped; a key with none has NULLs.
    """
    amt = as_number(_c(amount_col), scale)
    return (
        parent.where(_c(key).isNotNull())
        .groupBy(_c(key).alias("__pk"))
        .agg(F.min(amt).alias("__min"), F.min(F.abs(amt)).alias("__min_abs"), F.max(F.abs(amt)).alias("__max_abs"))
    )


def reconcile_join(child: DataFrame, rule: Rule, parent: DataFrame, scale: int = 0) -> DataFrame:
    """Child rows joined to their parent's amounts, with the child amount parsed.

    Adds ``__amt`` (child amount), ``__pk``, ``__min``, ``__min_abs`` and
    ``__max_abs``.  The join key is the parent's key column, which the child
    carries under the same name.
    """
    key = key_column(parent)
    amounts = settled(parent_amounts(parent, key, rule.ref_column, scale), "amounts")
    return child.withColumn("__amt", as_number(_c(rule.source_column), scale)).join(
        amounts, _c(key) == F.col("__pk"), "inner"
    )


def mismatch_predicate(amount: Column | None = None, parent: str = "") -> Column:
    """RECONCILES failure: amounts differ in absolute value from the minimum.

    ``parent`` is what the names of the parent's amounts begin with, if anything.
    """
    amount, least = F.col("__amt") if amount is None else amount, F.col(parent + "__min")
    return amount.isNotNull() & least.isNotNull() & (F.abs(amount) != F.abs(least))


def any_mismatch_predicate(amount: Column | None = None, parent: str = "") -> Column:
    """True when *some* parent row's amount differs in absolute value."""
    amount, low, high = F.col("__amt") if amount is None else amount, F.col(parent + "__min_abs"), F.col(parent + "__max_abs")
    return amount.isNotNull() & low.isNotNull() & ((low != F.abs(amount)) | (high != F.abs(amount)))


def mismatch_rows(child: DataFrame, rule: Rule, parent: DataFrame, scale: int = 0) -> DataFrame:
    """Child rows failing a RECONCILES rule, with ``__amt`` and ``__min``."""
    return reconcile_join(child, rule, parent, scale).where(mismatch_predicate())


def mismatch_counts(child: DataFrame, rule: Rule, parent: DataFrame, scale: int = 0) -> DataFrame:
    """Number of child rows failing a RECONCILES rule."""
    tables = {rule.source_table: child, rule.ref_table: parent}
    return key_failure_counts(tables, rule.ref_table, key_column(parent), [rule], scale).select("affected_rows")


# --------------------------------------------------------------------------
# All rules on one key
# --------------------------------------------------------------------------

def key_failure_counts(tables: dict[str, DataFrame], table: str, key: str, rules: list[Rule], scale: int = 0) -> DataFrame:
    """Failing rows of the rules that compare rows by column ``key`` of ``table``.

    These are its UNIQUE rules and the REFERENCES and RECONCILES rules to it.
    One aggregate per key serves them all.  Returns (source_table, rule_id, affected_rows).

    The least and the greatest amount of a key's child rows decide whether they
    all differ from the parent's, or none does.  Only keys where some may
    differ have their child rows looked at one by one.
    """
    parent, reconciled = tables[table], [r for r in rules if r.check_kind == "RECONCILES"]
    frames = [parent.select(_c(key).alias("__v"), F.lit(1).alias("__own"), *[as_number(_c(r.ref_column), scale).alias(f"__min_{r.rule_id}") for r in reconciled])]
    aggs = [F.count("__own").alias("__own"), *[F.min(f"__min_{r.rule_id}").alias(f"__min_{r.rule_id}") for r in reconciled]]
    children: dict[tuple[str, str], list[Column]] = {}
    for r in rules:
        if r.check_kind == "REFERENCES":
            children.setdefault((r.source_table, r.source_column), []).append(F.lit(1).alias(r.rule_id))
            aggs.append(F.count(r.rule_id).alias(r.rule_id))
        elif r.check_kind == "RECONCILES":
            children.setdefault((r.source_table, key), []).append(F.abs(as_number(_c(r.source_column), scale)).alias(r.rule_id))
            aggs += [f(r.rule_id).alias(name + r.rule_id) for name, f in (("", F.count), ("__low_", F.min), ("__high_", F.max))]
    frames += [tables[source].select(_c(col).alias("__v"), *values).where("__v IS NOT NULL") for (source, col), values in children.items()]
    counts = stacked(frames).groupBy("__v").agg(*aggs)

    failing, open_amounts = {}, {}
    for r in rules:
        n = F.col("__own") if r.check_kind == "UNIQUE" else F.col(r.rule_id)
        if r.check_kind == "UNIQUE":
            fails = (n > 1) & (F.col("__v").isNotNull() if r.ignore_null_keys else F.lit(True))
        elif r.check_kind == "REFERENCES":
            fails = F.col("__own") == 0
        else:
            amount, low, high = F.abs(F.col(f"__min_{r.rule_id}")), F.col(f"__low_{r.rule_id}"), F.col(f"__high_{r.rule_id}")
            fails = (amount < low) | (amount > high)
            open_amounts[r.rule_id] = F.when(F.col("__v").isNotNull() & (low < high) & amount.between(low, high), amount)
        failing[r.rule_id] = F.when(fails, n)
    totals = [F.coalesce(F.sum(n), F.lit(0)).alias(rule_id) for rule_id, n in failing.items()]

    def per_rule(df: DataFrame) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(r.source_table).alias("source_table"), F.lit(r.rule_id).alias("rule_id"), _c(r.rule_id).alias("affected_rows")) for r in rules
        ])))

    if not reconciled:
        return per_rule(counts.agg(*totals))
    # Keys whose amounts are decided fall together in one row.
    is_open = reduce(Column.__or__, [x.isNotNull() for x in open_amounts.values()])
    groups = [F.when(is_open, F.col("__v")).alias("__k"), *[x.alias(f"__amount_{i}") for i, x in open_amounts.items()]]
    found = settled(counts.groupBy(*groups).agg(*totals), "key-counts")
    parts = [per_rule(found.agg(*[F.coalesce(F.sum(i), F.lit(0)).alias(i) for i in failing]))]
    for r in reconciled:
        amount = F.col(f"__amount_{r.rule_id}")
        rows = tables[r.source_table].join(found.where(amount.isNotNull()).select("__k", amount), _c(key) == F.col("__k"))
        differ = F.count_if(F.abs(as_number(_c(r.source_column), scale)) != amount)
        parts.append(rows.agg(differ.alias("affected_rows")).select(F.lit(r.source_table).alias("source_table"), F.lit(r.rule_id).alias("rule_id"), "affected_rows"))
    return stacked(parts).groupBy("source_table", "rule_id").agg(F.sum("affected_rows").alias("affected_rows"))
