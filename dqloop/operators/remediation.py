"""Remediation: plan a fix per open issue, gate it, and apply approved fixes.

The plan has one row per failing rule, so it is small; it is collected to
decide *which* transforms to chain, while the data itself is only ever
transformed and written by Spark.  Tables are repaired parents first, each
one written once (kept, quarantined and dropped rows in one job) and read
back, so children compare against the stored repaired parent instead of
recomputing its lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from dqloop.functions.ids import stable_id
from dqloop.functions.values import as_number, is_true
from dqloop.operators import checks, fixes
from dqloop.operators.rules import Rule, parents_first
from dqloop.sources.storage import latest_attempt, write_attempt
from dqloop.operators.frames import union_all

METHOD_ORDER = ("QUARANTINE", "DEDUP", "AUTO_FIX")
ROUTES = ("kept", "quarantined", "dropped")


def describe_fix(rule: Rule) -> str:
    """Reviewer-readable description of what a rule's fix does."""
    col = f"{rule.table_name}.{rule.source_column}"
    kind = rule.fix_kind
    if kind == "FILL":
        return f"Set missing {col} to '{rule.fix_value}'"
    if kind == "NULLIFY":
        return f"Set {col} to NULL where it fails {rule.issue_type}"
    if kind == "REPLACE":
        return f"Replace missing or unknown {col} with '{rule.fix_value}'"
    if kind == "ABSOLUTE":
        return f"Replace negative {col} with its absolute value"
    if kind == "ZERO":
        return f"Set negative {col} to '{rule.fix_value}'"
    if kind == "DEDUP":
        return f"Keep the first row per {col} by {rule.dedup_order_column} (NULLs last); set the rest aside"
    if kind == "QUARANTINE":
        return f"Move rows failing {rule.issue_type} to {rule.source_table}_quarantine"
    if kind == "QUARANTINE_ORPHAN":
        return f"Move rows whose {col} has no row in the repaired {rule.ref_table} to {rule.source_table}_quarantine"
    if kind == "QUARANTINE_MISMATCH":
        return f"Move rows whose {col} differs from any {rule.ref_table}.{rule.ref_column} to {rule.source_table}_quarantine"
    return kind


def policy_frame(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """Fix policy per issue type: method, kind, description, confidence, risk, review."""
    rows = [
        (r.issue_type, r.rule_id, r.fix_method, r.fix_kind, describe_fix(r), r.confidence, r.risk_level, r.requires_approval)
        for r in rules
        if r.fix_kind
    ]
    return spark.createDataFrame(
        rows,
        "issue_type string, rule_id string, fix_method string, fix_kind string, fix_description string, "
        "confidence bigint, risk_level string, requires_approval boolean",
    )


def plan(spark: SparkSession, issues: DataFrame, rules: list[Rule], run_id: str) -> DataFrame:
    """A PENDING plan row per open issue that has a fix."""
    pol = policy_frame(spark, rules)
    return (
        issues.where(F.col("status") == "OPEN")
        .select("issue_type", "table_name", "severity", "affected_rows")
        .join(F.broadcast(pol), "issue_type")
        .select(
            stable_id(F.lit(run_id), F.lit("plan"), F.col("issue_type")).alias("plan_id"),
            "rule_id", "issue_type", "table_name", "severity", "affected_rows",
            "fix_method", "fix_kind", "fix_description", "confidence", "risk_level", "requires_approval",
            F.lit("PENDING").alias("approval_status"),
            F.lit(None).cast("string").alias("decision_id"),
            F.lit(None).cast("string").alias("decided_by"),
            F.lit(False).alias("executed"),
        )
    )


def auto_approve(plan_df: DataFrame) -> DataFrame:
    """Approve PENDING rows that need no review; every other row keeps its status."""
    auto = (F.col("approval_status") == "PENDING") & ~F.col("requires_approval")
    return plan_df.withColumn("approval_status", F.when(auto, "APPROVED").otherwise(F.col("approval_status")))


def valid_decisions(decisions: DataFrame) -> DataFrame:
    """Decisions that are APPROVED or REJECTED after trimming spaces and upper casing, written so."""
    return decisions.withColumn("decision", F.upper(F.btrim(F.col("decision"), F.lit(" ")))).where(F.col("decision").isin("APPROVED", "REJECTED"))


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """The current steward decision per (table_name, issue_type).

    Of the valid decisions the latest ``decided_at`` wins, ties to the greatest
    decision_id.  Planned as an aggregate (max over a struct), not a window.
    """
    win = valid_decisions(decisions).groupBy("table_name", "issue_type").agg(
        F.max(F.struct("decided_at", "decision_id", "decision", "decided_by")).alias("w")
    )
    return win.select(
        "table_name", "issue_type", "w.decision", "w.decision_id", "w.decided_by",
        F.col("w.decided_at").cast("timestamp_ntz").alias("decided_at"),
    )


def apply_decisions(plan_df: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows needing review take their pair's current decision (exact names),
    recording the decision id and who decided.

    Rows without a decision stay as they are; rows that need no review,
    executed rows and REJECTED rows are never changed.
    """
    dec = latest.select(
        F.col("table_name").alias("__t"), F.col("issue_type").alias("__i"),
        F.col("decision").alias("__dec"), F.col("decision_id").alias("__did"), F.col("decided_by").alias("__by"),
    )
    # The plan has one row per rule; the decision side is left to adaptive
    # execution, which broadcasts it only when its measured size is small.
    j = plan_df.join(dec, (F.col("table_name") == F.col("__t")) & (F.col("issue_type") == F.col("__i")), "left")
    takes = F.col("requires_approval") & ~F.col("executed") & (F.col("approval_status") != "REJECTED") & F.col("__dec").isNotNull()
    return j.withColumns(
        {
            "approval_status": F.when(takes, F.col("__dec")).otherwise(F.col("approval_status")),
            "decision_id": F.when(takes, F.col("__did")).otherwise(F.col("decision_id")),
            "decided_by": F.when(takes, F.col("__by")).otherwise(F.col("decided_by")),
        }
    ).drop("__t", "__i", "__dec", "__did", "__by")


def decide(plan_df: DataFrame, where: Column | None, status: str) -> DataFrame:
    """Record a reviewer's decision (APPROVED, REJECTED or PENDING) for the
    unexecuted rows matching ``where`` (all of them when ``where`` is None)."""
    if status not in ("APPROVED", "REJECTED", "PENDING"):
        raise ValueError(f"unknown approval status {status!r}")
    hit = ~F.col("executed") if where is None else (~F.col("executed") & is_true(where))
    return plan_df.withColumn("approval_status", F.when(hit, F.lit(status)).otherwise(F.col("approval_status")))


def approve_all(plan_df: DataFrame) -> DataFrame:
    """Approve every unexecuted row (a reviewer's blanket decision)."""
    return plan_df.withColumn("approval_status", F.when(~F.col("executed"), "APPROVED").otherwise(F.col("approval_status")))


def order_columns(rules: list[Rule], method_order: tuple[str, ...] = METHOD_ORDER) -> tuple[Column, Column]:
    """Sort keys for run order: parents-first table rank, then method rank."""
    tables = [name for name, _ in parents_first(rules)]
    trank = None
    for i, name in enumerate(tables):
        trank = F.when(F.col("table_name") == name, i) if trank is None else trank.when(F.col("table_name") == name, i)
    mrank = None
    for i, m in enumerate(method_order):
        mrank = F.when(F.col("fix_method") == m, i) if mrank is None else mrank.when(F.col("fix_method") == m, i)
    return trank.otherwise(len(tables)), mrank.otherwise(len(method_order))


def runnable(plan_df: DataFrame, rules: list[Rule], method_order: tuple[str, ...] = METHOD_ORDER) -> DataFrame:
    """Approved, unexecuted rows with their run ``step`` (1, 2, ...)."""
    trank, mrank = order_columns(rules, method_order)
    todo = plan_df.where((F.col("approval_status") == "APPROVED") & ~F.col("executed"))
    # The plan holds one row per rule, so a global ordering window is small.
    w = Window.orderBy(trank, mrank, F.col("rule_id"))
    return todo.withColumn("step", F.row_number().over(w).cast("bigint"))


# --------------------------------------------------------------------------
# Applying fixes
# --------------------------------------------------------------------------

@dataclass
class Repair:
    """Where one apply run wrote its outputs (one folder per table, by route)."""

    out_dir: str
    schemas: dict

    def table_path(self, source: str) -> str:
        return os.path.join(self.out_dir, "repaired", source)

    def routed(self, spark: SparkSession, source: str) -> DataFrame:
        schema = StructType(list(self.schemas[source].fields)).add("route", "string")
        return spark.read.schema(schema).parquet(latest_attempt(spark, self.table_path(source)))

    def route(self, spark: SparkSession, source: str, route: str) -> DataFrame:
        return self.routed(spark, source).where(F.col("route") == route).drop("route")

    def kept(self, spark: SparkSession, source: str) -> DataFrame:
        return self.route(spark, source, "kept")


def repair_table(
    df: DataFrame,
    rules: list[Rule],
    parents: dict[str, DataFrame],
    as_of: dt.date,
    method_order: tuple[str, ...] = METHOD_ORDER,
) -> DataFrame:
    """Repair one table by its approved ``rules``; returns rows tagged by ``route``.

    Quarantines run first (row-local, orphan and mismatch checks against the
    repaired parents), then deduplication of the rows that are left, then value
    fixes.  Quarantined and dropped rows keep their values.

    ``method_order`` may put DEDUP before QUARANTINE: duplicates are then
    resolved on the whole table first and quarantine judges only survivors.
    Value fixes always run last.
    """
    cols, kept = df.columns, F.col("route") == "kept"
    dedup = [r for r in rules if r.fix_kind == "DEDUP"]

    def reroute(rows: DataFrame, bad: Column, route: str) -> DataFrame:
        return rows.withColumn("route", F.when(kept & bad, route).otherwise(F.col("route")))

    def quarantine(rows: DataFrame) -> DataFrame:
        bad = fixes.quarantine_predicate([r for r in rules if r.fix_kind == "QUARANTINE" and r.row_local], as_of)
        facts = checks.KeyFacts()
        for i, r in enumerate(rules):
            if r.fix_kind == "QUARANTINE_ORPHAN":
                facts.add_orphans(df, r.source_column, parents[r.ref_table], r.ref_column, f"__f{i}")
                bad = bad | is_true(F.col(f"__f{i}"))
            elif r.fix_kind == "QUARANTINE_MISMATCH":
                facts.add_amounts(r, parents[r.ref_table], f"__f{i}")
                bad = bad | is_true(checks.any_mismatch_predicate(as_number(F.col(f"`{r.source_column}`")), f"__f{i}"))
        rows = reroute(facts.join_to(rows), bad, "quarantined")
        return rows.select(*[F.col(f"`{c}`") for c in rows.columns if not c.startswith("__f")])

    def drop_repeats(rows: DataFrame) -> DataFrame:
        rows = fixes.numbered(rows) if dedup else rows
        for r in dedup:
            rows = reroute(fixes.tag_repeats(rows, r.source_column, r.dedup_order_column, kept, "__repeat"), F.col("__repeat"), "dropped").drop("__repeat")
        return rows

    rows = df.withColumn("route", F.lit("kept"))
    if method_order.index("DEDUP") < method_order.index("QUARANTINE"):
        rows = quarantine(drop_repeats(rows))
    else:
        rows = drop_repeats(quarantine(rows))
    values = [r for r in rules if r.fix_kind in fixes.VALUE_FIX_KINDS]
    return fixes.apply_value_fixes(rows, values, as_of, kept).select(*[F.col(f"`{c}`") for c in cols], "route")


def apply_fixes(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    plan_df: DataFrame,
    rules: list[Rule],
    as_of: dt.date,
    out_dir: str,
    method_order: tuple[str, ...] = METHOD_ORDER,
) -> tuple[Repair, DataFrame]:
    """Apply the plan's approved, unexecuted fixes, parents first.

    Writes every repaired table (partitioned by route) under ``out_dir`` and
    returns it together with the plan with applied rows marked executed.  A
    table already written by an interrupted run with the same approvals is
    reused, so a restart resumes; inputs are never modified.  Applying an executed plan again
    finds nothing to run and keeps every row.
    """
    todo = runnable(plan_df, rules, method_order).select("rule_id").collect()  # one row per rule at most
    approved = {row["rule_id"] for row in todo}
    by_id = {r.rule_id: r for r in rules}
    chosen = hashlib.sha256(",".join(sorted(approved)).encode()).hexdigest()[:16]
    repair = Repair(os.path.join(out_dir, chosen), {src: StructType(list(df.schema.fields)) for src, df in tables.items()})
    parents: dict[str, DataFrame] = {}
    for _, source in parents_first(rules):
        mine = [by_id[i] for i in sorted(approved) if by_id[i].source_table == source]
        path = repair.table_path(source)
        if latest_attempt(spark, path) is None:
            write_attempt(repair_table(tables[source], mine, parents, as_of, method_order), path, ["route"])
        parents[source] = repair.kept(spark, source)
    executed = plan_df.withColumn("executed", F.col("executed") | F.col("rule_id").isin(*sorted(approved)))
    return repair, executed


def repair_counts(spark: SparkSession, repair: Repair, rules: list[Rule]) -> DataFrame:
    """Per table: rows_in, rows_kept, rows_quarantined, rows_dropped."""
    parts = []
    for name, source in parents_first(rules):
        df = repair.routed(spark, source)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(F.col("route") == "kept").alias("rows_kept"),
                F.count_if(F.col("route") == "quarantined").alias("rows_quarantined"),
                F.count_if(F.col("route") == "dropped").alias("rows_dropped"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = union_all(parts)
    return out.select("table_name", *[F.col(c).cast("bigint") for c in ("rows_in", "rows_kept", "rows_quarantined", "rows_dropped")])
