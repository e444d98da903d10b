"""Repair jobs: plan, approval, individual fixes, the parents-first apply,
validation, audit and the views a reviewer reads."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dqloop.functions.severity import impact_level, severity_rank
from dqloop.functions.values import is_true
from dqloop.operators import audit, checks, fixes, remediation
from dqloop.operators.frames import combine_single_rows, union_all
from dqloop.operators.rules import parents_first
from dqloop.plans.context import AS_OF, load_inputs
from dqloop.plans.cycle import start_run
from dqloop.sources.storage import (
    child_folders, is_written, latest_attempt, new_work_dir, read_back, read_slices, write_attempt, write_slice, write_table,
)
from dqloop.sources.tables import read_table


# --------------------------------------------------------------------------
# Plan and approval
# --------------------------------------------------------------------------

def remediation_planning(spark: SparkSession, base_dir: str) -> DataFrame:
    """A PENDING fix per open issue, from the rule's fix policy (written)."""
    return start_run(spark, base_dir, "plan", approval="auto").plan().select(
        "issue_type", "table_name", "severity", "affected_rows", "fix_method", "confidence", "risk_level",
        "requires_approval", "approval_status", "executed",
    )


def auto_approve_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approve the plan rows whose fix needs no review."""
    return start_run(spark, base_dir, "auto-approve", approval="auto").approved_plan().select(
        "issue_type", "requires_approval", "approval_status"
    )


def steward_decision_latest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current decision per (table, issue type), upserted into the
    current-decision table."""
    latest = remediation.latest_decisions(read_table(spark, base_dir, "steward_decisions"))
    table = os.path.join(out_dir or new_work_dir(spark, "decisions"), "current_decisions")
    return upsert_decisions(spark, latest, table)


def upsert_decisions(spark: SparkSession, latest: DataFrame, table: str) -> DataFrame:
    """Merge ``latest`` into the current-decision table at ``table``.

    Each version is written to a new folder (``v<n>-<id>``), so readers of the
    old version are never disturbed and nothing is overwritten; the newest
    complete version is current.
    """
    versions = _versions(spark, table)
    merged = latest
    if versions:
        old = spark.read.parquet(os.path.join(table, versions[-1][1]))
        merged = remediation.latest_decisions(old.unionByName(latest))
    number = (versions[-1][0] + 1) if versions else 1
    path = os.path.join(table, f"v{number:06d}-{uuid.uuid4().hex[:8]}")
    write_table(merged, path)
    return spark.read.parquet(path)


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Complete versions of a versioned table as (number, folder), oldest first."""
    out = []
    for name in child_folders(spark, table):
        number = name[1:].split("-", 1)[0]
        if name.startswith("v") and number.isdigit() and is_written(spark, os.path.join(table, name)):
            out.append((int(number), name))
    return sorted(out)


def approval_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Auto-approve review-free fixes and apply stewards' current decisions."""
    return start_run(spark, base_dir, "approval").approved_plan().select(
        "issue_type", "requires_approval", "approval_status", "decision_id"
    )


def runnable_fix_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved, unexecuted fixes in run order: parents first, then
    quarantine, dedup, value fixes."""
    run = start_run(spark, base_dir, "fix-order")
    return remediation.runnable(run.approved_plan(), run.inp.rules).select(
        "step", "rule_id", "table_name", "issue_type", "fix_method"
    )


# --------------------------------------------------------------------------
# Individual fixes over the raw tables
# --------------------------------------------------------------------------

def _value_fix_job(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    parts = []
    for _, source in parents_first(inp.rules):
        mine = [r for r in inp.rules if r.source_table == source and r.fix_kind == kind]
        if mine:
            parts.append(fixes.value_fix_changes(inp.tables[source], mine, inp.as_of))
    out = union_all(parts)
    return out


def fill_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values filled with the rule's constant (one row per change)."""
    return _value_fix_job(spark, base_dir, "FILL")


def nullify_invalid_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values failing their rule (bad phones, future dates) set to NULL."""
    return _value_fix_job(spark, base_dir, "NULLIFY")


def replace_invalid_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL or out-of-set codes replaced by the rule's default."""
    return _value_fix_job(spark, base_dir, "REPLACE")


def absolute_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative amounts and prices replaced by their absolute integer value."""
    return _value_fix_job(spark, base_dir, "ABSOLUTE")


def clamp_negative_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative stock quantities set to the rule's value (zero)."""
    return _value_fix_job(spark, base_dir, "ZERO")


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """One survivor per key for each uniqueness rule; kept and dropped rows are
    written to folders of their own and the dropped ones listed."""
    inp = load_inputs(spark, base_dir)
    out_dir = new_work_dir(spark, "dedup")
    parts = []
    for r in inp.rules:
        if r.check_kind != "UNIQUE":
            continue
        df = inp.tables[r.source_table]
        tagged = fixes.tag_repeats(fixes.numbered(df), r.source_column, r.dedup_order_column, F.lit(True), "dropped").drop("__id")
        path = os.path.join(out_dir, r.rule_id)
        write_table(tagged, path, ["dropped"])
        parts.append(
            read_back(spark, path, tagged.schema, ["dropped"]).where("dropped").select(
                F.lit(r.rule_id).alias("rule_id"),
                F.col(f"`{checks.key_column(df)}`").alias("row_key"),
                F.col(f"`{r.dedup_order_column}`").alias("order_value"),
            )
        )
    out = union_all(parts)
    return out


def _quarantine_split(inp, source: str):
    rules = [r for r in inp.rules if r.source_table == source and r.fix_kind == "QUARANTINE" and r.row_local]
    return fixes.split(inp.tables[source], fixes.quarantine_predicate(rules, inp.as_of)), bool(rules)


def append_quarantine(df: DataFrame, quarantine_root: str, source: str, run_id: str) -> None:
    """Append rows to ``<source>_quarantine``; a repeated run replaces its own slice."""
    write_slice(df, os.path.join(quarantine_root, f"{source}_quarantine"), "run_id", run_id)


def read_quarantine(spark: SparkSession, quarantine_root: str, source: str, schema, run_id: str) -> DataFrame:
    """This run's rows of ``<source>_quarantine``."""
    table = os.path.join(quarantine_root, f"{source}_quarantine")
    return read_slices(spark, table, schema, "run_id").where(F.col("run_id") == run_id)


def quarantine_failing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move rows failing any row-local quarantine rule of their table into that
    table's quarantine set; report rows in, moved and kept."""
    inp = load_inputs(spark, base_dir)
    root = new_work_dir(spark, "quarantine")
    parts = []
    for name, source in parents_first(inp.rules):
        (kept, moved), has_rule = _quarantine_split(inp, source)
        if not has_rule:
            continue
        append_quarantine(moved, root, source, inp.run_id)
        q = read_quarantine(spark, root, source, inp.tables[source].schema, inp.run_id)
        n_in = inp.tables[source].agg(F.count(F.lit(1)).alias("rows_in"))
        n_q = q.agg(F.count(F.lit(1)).alias("rows_quarantined"))
        parts.append(
            combine_single_rows(n_in, n_q).select(
                F.lit(name).alias("table_name"), "rows_in", "rows_quarantined",
                (F.col("rows_in") - F.col("rows_quarantined")).alias("rows_kept"),
            )
        )
    out = union_all(parts)
    return out.select("table_name", *[F.col(c).cast("bigint") for c in ("rows_in", "rows_quarantined", "rows_kept")])


def quarantine_orphans_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphans of each child against the raw parent and against the parent as
    it stands after its own quarantine (and orphan removal), parents first."""
    inp = load_inputs(spark, base_dir)
    root = new_work_dir(spark, "orphans")
    remaining: dict[str, DataFrame] = {}
    parts = []
    for name, source in parents_first(inp.rules):
        (kept, _), _ = _quarantine_split(inp, source)
        refs = [r for r in inp.rules if r.source_table == source and r.check_kind == "REFERENCES"]
        if not refs:
            remaining[source] = kept
            continue
        facts = checks.KeyFacts()
        for i, r in enumerate(refs):
            facts.add_orphans(kept, r.source_column, inp.tables[r.ref_table], r.ref_column, f"__raw{i}")
            facts.add_orphans(kept, r.source_column, remaining[r.ref_table], r.ref_column, f"__rep{i}")
        flagged = facts.join_to(kept)
        raw_any = F.lit(False)
        rep_any = F.lit(False)
        for i in range(len(refs)):
            raw_any = raw_any | is_true(F.col(f"__raw{i}"))
            rep_any = rep_any | is_true(F.col(f"__rep{i}"))
        flagged = flagged.withColumns({"__raw": raw_any, "__rep": rep_any})
        path = os.path.join(root, "flagged", source)
        write_table(flagged.select(*inp.tables[source].columns, "__raw", "__rep"), path)
        stored = spark.read.parquet(path)
        append_quarantine(stored.where("__rep").drop("__raw", "__rep"), root, source, inp.run_id)
        remaining[source] = stored.where(~F.col("__rep")).drop("__raw", "__rep")
        parts.append(
            stored.agg(
                F.count_if("__raw").alias("orphans_vs_raw_parent"), F.count_if("__rep").alias("orphans_vs_repaired_parent")
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = union_all(parts)
    return out.select(
        "table_name", F.col("orphans_vs_raw_parent").cast("bigint"), F.col("orphans_vs_repaired_parent").cast("bigint")
    )


def quarantine_amount_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose amount differs from that of any row of their order,
    appended to the payments quarantine."""
    inp = load_inputs(spark, base_dir)
    root = new_work_dir(spark, "mismatch")
    parts = []
    for r in inp.rules:
        if r.fix_kind != "QUARANTINE_MISMATCH":
            continue
        child = inp.tables[r.source_table]
        parent = inp.tables[r.ref_table]
        pkey = checks.key_column(parent)
        joined = checks.reconcile_join(child, r, parent).where(checks.any_mismatch_predicate())
        moved = joined.select(*child.columns)
        append_quarantine(moved, root, r.source_table, inp.run_id)
        q = read_quarantine(spark, root, r.source_table, child.schema, inp.run_id)
        parts.append(q.select(F.col(f"`{checks.key_column(child)}`").alias("row_key"), F.col(f"`{pkey}`").alias("order_id")))
    out = union_all(parts)
    return out


# --------------------------------------------------------------------------
# The loop and its views
# --------------------------------------------------------------------------

def apply_approved_fixes(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF, run_id: str | None = None
) -> DataFrame:
    """Apply approved fixes parents first; rows in, kept, quarantined, dropped.

    Quarantined rows are appended to ``<source table>_quarantine`` under
    ``out_dir``.  A run that is called again there repairs nothing anew and its
    rows stay once in quarantine.
    """
    run = start_run(spark, base_dir, "apply", as_of=as_of, out_dir=out_dir, run_id=run_id)
    for source in run.inp.tables:
        append_quarantine(run.repair().route(spark, source, "quarantined"), run.store, source, run.inp.run_id)
    return run.repair_counts()


def remediation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table: rows quarantined by this run and rows remaining."""
    return start_run(spark, base_dir, "counts").repair_counts().select(
        "table_name", F.col("rows_quarantined").alias("quarantined"), F.col("rows_kept").alias("remaining")
    )


def post_fix_validation(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF, run_id: str | None = None
) -> DataFrame:
    """Scan and score the repaired tables again and compare with before.

    The scores are stored by label in ``dq_health_history`` under ``out_dir``,
    in place of those of an earlier call.
    """
    return start_run(spark, base_dir, "validation", as_of=as_of, out_dir=out_dir, run_id=run_id).comparison()


def governance_recording(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF, run_id: str | None = None
) -> DataFrame:
    """The run's audit events (no text model, so no explanation events).

    They go to ``dq_governance_log`` under ``out_dir``, the log that
    :func:`record_event` and the log of steward decisions can share.
    """
    run = start_run(spark, base_dir, "audit", as_of=as_of, out_dir=out_dir, run_id=run_id)
    return run.audit_log().select(*audit.EVENT_COLUMNS)


def record_event(spark: SparkSession, out_dir: str, agent: str, action: str, **facts: str | None) -> None:
    """Add one event to the audit log under ``out_dir``; ``facts`` are its other columns."""
    event = audit.log_event(spark, agent, action, *[facts.get(c) for c in ("table_name", "issue_type", "detail")], facts.get("actor") or "SYSTEM")
    audit.record(event, os.path.join(out_dir, "dq_governance_log"))


def full_quality_cycle(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole loop, every stage written; per table before/after scores,
    repair counts and rules still failing after repair.

    Pass the ``out_dir`` of a run that stopped to resume it: finished stages
    are read back instead of recomputed, and the outputs are the same.
    """
    run = start_run(spark, base_dir, "cycle")
    if out_dir is not None:
        run.out_dir = run.store = out_dir
    return run.run_all()


def plan_review_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The executed plan by method and confidence, with each row's state."""
    p = start_run(spark, base_dir, "plan-review").executed_plan()
    method = F.when(F.col("fix_method") == "QUARANTINE", 0).when(F.col("fix_method") == "DEDUP", 1).otherwise(2)
    state = F.when(F.col("executed"), "executed").when(F.col("approval_status") == "APPROVED", "approved").otherwise("waiting")
    w = Window.orderBy(method, F.col("confidence").desc(), F.col("issue_type"))  # one row per rule
    return p.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "table_name", "issue_type", "fix_method", "confidence", "approval_status", state.alias("state"),
    )


def plan_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned, approved, executed and review-requiring fixes."""
    p = start_run(spark, base_dir, "plan-totals").executed_plan()
    return p.agg(
        F.count(F.lit(1)).cast("bigint").alias("planned"),
        F.count_if(F.col("approval_status") == "APPROVED").cast("bigint").alias("approved"),
        F.count_if("executed").cast("bigint").alias("executed"),
        F.count_if("requires_approval").cast("bigint").alias("needing_review"),
    )


AUDIT_VIEW_AGENTS = ("REMEDIATION", "GOVERNANCE")


def audit_trail_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remediation and governance events, newest first, then by agent."""
    log = start_run(spark, base_dir, "audit-view").audit_log()
    return (
        log.where(F.col("agent").isin(*AUDIT_VIEW_AGENTS))
        .orderBy(F.col("event_time").desc(), "agent")
        .select("agent", "action", "table_name", "issue_type", "detail", "actor")
    )


def audit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, events by a person (actor not SYSTEM) and distinct agents."""
    log = start_run(spark, base_dir, "audit-totals").audit_log()
    return log.agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("actor") != "SYSTEM").cast("bigint").alias("human_events"),
        F.count_distinct("agent").cast("bigint").alias("agents"),
    )


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted choices for the table filter (issue tables) and agent filter."""
    run = start_run(spark, base_dir, "filters")
    tables = run.issues().select(F.lit("table").alias("kind"), F.col("table_name").alias("value")).distinct()
    agents = run.audit_log().select(F.lit("agent").alias("kind"), F.col("agent").alias("value")).distinct()
    w = Window.partitionBy("kind").orderBy("value")  # a few dozen values per kind
    return tables.unionByName(agents).select("kind", F.row_number().over(w).cast("bigint").alias("position"), "value")


# --------------------------------------------------------------------------
# Issue analysis (without a text model)
# --------------------------------------------------------------------------

def seed_analysis(issues: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Analysis rows for open issues; an impact level already present stays."""
    seeded = issues.where(F.col("status") == "OPEN").select(
        "issue_id", "issue_type", "table_name", "severity", "affected_rows",
        impact_level(F.col("severity")).alias("impact_level"),
        F.lit(None).cast("string").alias("root_cause"),
        F.lit(None).cast("string").alias("business_impact"),
    )
    if existing is None:
        return seeded
    old = existing.select(
        "issue_id", F.col("impact_level").alias("__il"), F.col("root_cause").alias("__rc"),
        F.col("business_impact").alias("__bi"),
    )
    return seeded.join(old, "issue_id", "left").select(
        "issue_id", "issue_type", "table_name", "severity", "affected_rows",
        F.coalesce("__il", "impact_level").alias("impact_level"),
        F.coalesce("__rc", "root_cause").alias("root_cause"),
        F.coalesce("__bi", "business_impact").alias("business_impact"),
    )


def analysis_seed(spark: SparkSession, base_dir: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Seed the analysis table from open issues, impact level from severity.

    What the run's analysis under ``out_dir`` already holds stays.
    """
    run = start_run(spark, base_dir, "analysis", out_dir=out_dir, run_id=run_id)
    path = run.path("dq_issue_analysis")
    before = latest_attempt(spark, path)
    write_attempt(seed_analysis(run.issues(), spark.read.parquet(before) if before else None), path)
    return spark.read.parquet(latest_attempt(spark, path)).select(
        "issue_type", "table_name", "severity", "affected_rows", "impact_level", "root_cause", "business_impact"
    )


def investigation_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each issue's cause, impact and impact level, most severe first."""
    run = start_run(spark, base_dir, "investigation")
    a = seed_analysis(run.issues())
    w = Window.orderBy(severity_rank(F.col("severity")), "table_name", "issue_type")  # one row per issue
    return a.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "table_name", "issue_type", "severity", "impact_level", "root_cause", "business_impact",
    )
