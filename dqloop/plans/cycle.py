"""The quality loop: scan, score, plan, approve, repair, validate, audit.

:class:`QualityRun` keeps every stage as a table under one run folder.  A
stage whose table is already complete is read instead of recomputed, so a
run that stopped part way resumes where it stopped and gives the same
outputs; no stage changes its inputs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqloop.operators import audit, detect, remediation, scoring, validation
from dqloop.operators.remediation import Repair
from dqloop.plans.context import AS_OF, Inputs, load_inputs
from dqloop.plans.scan import with_issue_ids
from dqloop.sources.storage import new_work_dir, read_slices, stage, write_slice
from dqloop.sources.tables import read_table


class QualityRun:
    """One run of the loop over ``inp``, writing under ``out_dir``.

    ``approval`` chooses how review-requiring fixes are decided: ``"steward"``
    applies the stewards' current decisions, ``"all"`` approves every fix,
    ``"auto"`` approves only fixes that need no review.

    Tables that outlive a run (score history, quarantine, audit log) lie under
    ``store``, which is the run's own folder unless several runs share one.
    """

    def __init__(self, inp: Inputs, out_dir: str, decisions: DataFrame | None = None, approval: str = "steward", store: str | None = None):
        self.inp = inp
        self.spark = inp.spark
        self.out_dir = out_dir
        self.store = store or out_dir
        self.decisions = decisions
        self.approval = approval
        self._repair: Repair | None = None
        self._executed: DataFrame | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def _stage(self, name: str, compute, partition_by=None) -> DataFrame:
        return stage(self.spark, self.path(name), compute, partition_by)

    # -- scan and score -------------------------------------------------------
    def scan_stats(self) -> DataFrame:
        st = self._stage("scan_stats", lambda: detect.scan_counts(self.inp.tables, self.inp.rules, self.inp.as_of))
        self.inp._stats = st
        return st

    def issues(self) -> DataFrame:
        def compute():
            found = detect.issues(self.scan_stats(), self.inp.meta)
            return with_issue_ids(found, self.inp.run_id, "scan").withColumn("detected_at", F.current_timestamp())
        return self._stage("dq_issues", compute)

    def row_counts(self) -> DataFrame:
        return detect.row_counts(self.scan_stats(), self.inp.meta)

    def scores(self) -> DataFrame:
        return self._stage(
            "dq_health_score",
            lambda: scoring.score_tables(self.spark, self.issues(), self.row_counts(), self.inp.names)
            .withColumn("scored_at", F.current_timestamp()),
        )

    # -- plan and approval ----------------------------------------------------
    def plan(self) -> DataFrame:
        return self._stage(
            "dq_remediation_plan",
            lambda: remediation.plan(self.spark, self.issues(), self.inp.rules, self.inp.run_id),
        )

    def latest_decisions(self) -> DataFrame:
        if self.decisions is None:
            raise ValueError("steward approval needs a decisions table")
        return remediation.latest_decisions(self.decisions)

    def approved_plan(self) -> DataFrame:
        def compute():
            p = remediation.auto_approve(self.plan())
            if self.approval == "steward":
                p = remediation.apply_decisions(p, self.latest_decisions())
            elif self.approval == "all":
                p = remediation.approve_all(p)
            return p
        return self._stage("dq_remediation_plan_approved", compute)

    # -- repair ---------------------------------------------------------------
    def repair(self) -> Repair:
        """Apply approved fixes; the executed plan is written last."""
        if self._repair is None:
            repair, executed = remediation.apply_fixes(
                self.spark, self.inp.tables, self.approved_plan(), self.inp.rules, self.inp.as_of, self.path("apply")
            )
            self._executed = self._stage("dq_remediation_plan_executed", lambda: executed)
            self._repair = repair
        return self._repair

    def executed_plan(self) -> DataFrame:
        self.repair()
        return self._executed

    def repair_counts(self) -> DataFrame:
        return self._stage("repair_counts", lambda: remediation.repair_counts(self.spark, self.repair(), self.inp.rules))

    def repaired_tables(self) -> dict[str, DataFrame]:
        rep = self.repair()
        return {src: rep.kept(self.spark, src) for src in self.inp.tables}

    # -- validation -----------------------------------------------------------
    def after_stats(self) -> DataFrame:
        return self._stage(
            "after_scan_stats", lambda: detect.scan_counts(self.repaired_tables(), self.inp.rules, self.inp.as_of)
        )

    def after_issues(self) -> DataFrame:
        def compute():
            found = detect.issues(self.after_stats(), self.inp.meta)
            return with_issue_ids(found, self.inp.run_id, "validation").withColumn("detected_at", F.current_timestamp())
        return self._stage("dq_issues_after", compute)

    def after_scores(self) -> DataFrame:
        return self._stage(
            "dq_health_score_after",
            lambda: scoring.score_tables(
                self.spark, self.after_issues(), detect.row_counts(self.after_stats(), self.inp.meta), self.inp.names
            ).withColumn("scored_at", F.current_timestamp()),
        )

    def history(self) -> DataFrame:
        """Scores stored under BEFORE/AFTER labels, in place of what a label held before."""
        path = os.path.join(self.store, "dq_health_history")
        for label, scores in ((validation.BEFORE, self.scores), (validation.AFTER, self.after_scores)):
            write_slice(validation.labelled(scores(), label).drop("run_label"), path, "run_label", label)
        schema = validation.labelled(self.scores(), validation.BEFORE).drop("run_label").schema
        return read_slices(self.spark, path, schema, "run_label")

    def comparison(self) -> DataFrame:
        self.history()
        return self._stage("dq_score_comparison", lambda: validation.compare(self.scores(), self.after_scores()))

    # -- audit ----------------------------------------------------------------
    def audit_log(self, analysis: DataFrame | None = None, log_path: str | None = None) -> DataFrame:
        """This run's events, written into the audit log partition of the run."""
        path = log_path or os.path.join(self.store, "dq_governance_log")
        events = audit.run_events(self.issues(), self.executed_plan(), self.scores(), self.after_scores(), analysis)
        stamped = audit.stamp(events, self.inp.run_id, F.current_timestamp()).drop("run_id")
        write_slice(stamped, path, "run_id", self.inp.run_id)
        return audit.read_log(self.spark, path).where(F.col("run_id") == self.inp.run_id)

    def run_all(self) -> DataFrame:
        """Every stage in order; returns the per-table summary."""
        self.comparison()
        self.audit_log()
        return self._stage("cycle_summary", self._summary)

    def _summary(self) -> DataFrame:
        cmp = self.comparison().select("table_name", "before_score", "after_score")
        counts = self.repair_counts()
        open_after = (
            self.after_issues().groupBy("table_name").agg(F.count(F.lit(1)).alias("open_issues_after"))
        )
        per_table = (
            scoring.table_list(self.spark, self.inp.names)
            .join(open_after, "table_name", "left")
            .select("table_name", F.coalesce("open_issues_after", F.lit(0)).cast("bigint").alias("open_issues_after"))
        )
        overall = per_table.agg(F.sum("open_issues_after").cast("bigint").alias("open_issues_after")).select(
            F.lit("OVERALL").alias("table_name"), "open_issues_after"
        )
        return (
            cmp.join(counts, "table_name", "left")
            .join(per_table.unionByName(overall), "table_name", "left")
            .select(
                "table_name", "before_score", "after_score", "rows_in", "rows_kept", "rows_quarantined",
                "rows_dropped", "open_issues_after",
            )
        )


def start_run(spark: SparkSession, base_dir: str, purpose: str, approval: str = "steward",
              as_of: dt.date = AS_OF, tables: dict[str, DataFrame] | None = None,
              out_dir: str | None = None, run_id: str | None = None) -> QualityRun:
    """A run over the tables in ``base_dir``.

    Without ``out_dir`` it is a fresh one under the shared work folder.  With
    it the run's stages lie under ``<out_dir>/runs/<run id>``, so that the same
    run goes on where it stopped, and its lasting tables under ``out_dir``.
    """
    inp = load_inputs(spark, base_dir, as_of, tables, run_id)
    decisions = read_table(spark, base_dir, "steward_decisions") if approval == "steward" else None
    folder = os.path.join(out_dir, "runs", inp.run_id) if out_dir else new_work_dir(spark, purpose)
    return QualityRun(inp, folder, decisions, approval, out_dir)
