"""The whole loop on a small dataset with a known defect layout."""

import os

import pytest
from pyspark.sql import functions as F

from dqloop.operators import audit, remediation
from dqloop.operators.rules import rules_from_frame
from dqloop.plans.context import Inputs
from dqloop.plans.cycle import QualityRun
from tests.helpers import AS_OF, rows
from tests.sample_tables import sample_tables


@pytest.fixture(scope="module")
def pack(spark, data_root):
    rules = rules_from_frame(spark.read.parquet(os.path.join(data_root, "sf0.001", "dq_rules.parquet")))
    return [r for r in rules if r.source_table in ("raw_customers", "raw_orders", "raw_products")]


def new_run(spark, pack, out_dir, approval="all", run_id="run-1"):
    inp = Inputs(spark, "sample", sample_tables(spark), pack, AS_OF, run_id)
    return QualityRun(inp, out_dir, None, approval)


def test_detection_and_scores(spark, pack, scratch):
    run = new_run(spark, pack, scratch)
    issues = run.issues()
    assert issues.count() == 15
    assert issues.where(F.col("severity") == "CRITICAL").count() == 5
    assert issues.agg(F.sum("affected_rows")).collect()[0][0] == 32
    got = {r.table_name: (r.total_penalty, r.health_score, r.business_risk) for r in run.scores().collect()}
    assert got == {
        "CUSTOMERS": (100.8, 0, "CRITICAL"),
        "ORDERS": (99.3, 1, "CRITICAL"),
        "PRODUCTS": (57.7, 42, "CRITICAL"),
        "OVERALL": (257.8, 14, "CRITICAL"),
    }
    from dqloop.operators import scoring

    flat = {r.table_name: r.health_score for r in scoring.score_tables(spark, issues, run.row_counts(), run.inp.names, "flat").collect()}
    assert flat == {"CUSTOMERS": 30, "ORDERS": 36, "PRODUCTS": 63, "OVERALL": 43}


def test_repair_validate_and_audit(spark, pack, scratch):
    run = new_run(spark, pack, scratch)
    plan = run.plan()
    assert plan.count() == 15
    assert plan.where(~F.col("requires_approval")).count() == 4
    counts = rows(run.repair_counts(), "table_name", "rows_in", "rows_kept", "rows_quarantined", "rows_dropped")
    assert counts == [("CUSTOMERS", 16, 9, 6, 1), ("ORDERS", 15, 8, 6, 1), ("PRODUCTS", 15, 14, 0, 1)]
    after = {r.table_name: r.after_score for r in run.comparison().collect()}
    assert after == {"CUSTOMERS": 100, "ORDERS": 100, "PRODUCTS": 100, "OVERALL": 100}
    log = run.audit_log()
    assert log.count() == 64
    assert log.where(F.col("actor") == "DATA_STEWARD").count() == 11
    assert log.select("agent").distinct().count() == 4
    # the surviving duplicate product is the first by flag ('MAYBE' < 'N'), then repaired to 'N'
    kept = run.repair().kept(spark, "raw_products").where(F.col("product_id") == "P07")
    assert rows(kept, "active_flag") == [("N",)]


def test_restart_reuses_stages_and_adds_no_duplicate_events(spark, pack, scratch):
    first = new_run(spark, pack, scratch).run_all().collect()
    again = new_run(spark, pack, scratch)
    assert sorted(again.run_all().collect()) == sorted(first)
    again.audit_log()
    log = audit.read_log(spark, os.path.join(scratch, "dq_governance_log"))
    assert log.count() == log.select("log_id").distinct().count() == 64


def test_second_apply_changes_nothing(spark, pack, scratch):
    run = new_run(spark, pack, scratch)
    executed = run.executed_plan()
    assert executed.where("executed").count() == 15
    repair, replanned = remediation.apply_fixes(
        spark, run.inp.tables, executed, run.inp.rules, AS_OF, os.path.join(scratch, "again")
    )
    counts = rows(remediation.repair_counts(spark, repair, run.inp.rules), "table_name", "rows_kept", "rows_quarantined", "rows_dropped")
    assert counts == [("CUSTOMERS", 16, 0, 0), ("ORDERS", 15, 0, 0), ("PRODUCTS", 15, 0, 0)]


def test_unapproved_fixes_do_nothing_and_rejections_stick(spark, pack, scratch):
    run = new_run(spark, pack, scratch, approval="auto")
    plan = run.plan().withColumn(
        "approval_status", F.when(F.col("issue_type") == "MISSING_STATE", "REJECTED").otherwise(F.col("approval_status"))
    )
    approved = remediation.auto_approve(plan)
    status = {r.issue_type: r.approval_status for r in approved.collect()}
    assert status["MISSING_STATE"] == "REJECTED"
    assert status["INVALID_PHONE"] == "APPROVED"
    assert status["MISSING_EMAIL"] == "PENDING"
    repair, _ = remediation.apply_fixes(spark, run.inp.tables, approved, run.inp.rules, AS_OF, os.path.join(scratch, "auto"))
    kept = repair.kept(spark, "raw_customers")
    assert kept.count() == 16  # no quarantine or dedup was approved
    assert kept.where(F.col("state").isNull()).count() == 3  # fill was rejected
    assert kept.where(F.col("phone").isNull()).count() == 2  # bad phones blanked


def test_orphan_after_parent_quarantine_shows_in_validation(spark, pack, scratch):
    run = new_run(spark, pack, scratch, approval="auto")
    plan = remediation.auto_approve(run.plan())
    only_email = plan.withColumn(
        "approval_status", F.when(F.col("rule_id").isin("R01", "R02"), "APPROVED").otherwise(F.col("approval_status"))
    )
    repair, _ = remediation.apply_fixes(spark, run.inp.tables, only_email, run.inp.rules, AS_OF, os.path.join(scratch, "email"))
    kept = {src: repair.kept(spark, src) for src in run.inp.tables}
    from dqloop.operators import detect

    stats = {r.rule_id: r.affected_rows for r in detect.scan_counts(kept, run.inp.rules, AS_OF).collect()}
    assert stats["R09"] == 5  # three unknown customers plus two whose customer was quarantined


def test_full_cycle_job_resumes_in_a_given_folder(spark, data_root, scratch):
    from dqloop.plans.repair import full_quality_cycle

    base = os.path.join(data_root, "sf0.001")
    first = sorted(tuple(r) for r in full_quality_cycle(spark, base, out_dir=scratch).collect())
    again = sorted(tuple(r) for r in full_quality_cycle(spark, base, out_dir=scratch).collect())
    assert again == first
    log = audit.read_log(spark, os.path.join(scratch, "dq_governance_log"))
    assert log.count() == log.select("log_id").distinct().count()


def test_results_do_not_depend_on_partitioning_and_scores_stay_in_range(spark, pack, scratch):
    outs = []
    for parts in (1, 5):
        tables = {k: v.repartition(parts) for k, v in sample_tables(spark).items()}
        inp = Inputs(spark, "sample", tables, pack, AS_OF, "run-p")
        run = QualityRun(inp, os.path.join(scratch, f"p{parts}"), None, "all")
        counts = rows(run.repair_counts())
        kept = {src: rows(run.repair().kept(spark, src)) for src in tables}
        scores = rows(run.scores(), "table_name", "health_score")
        assert all(0 <= s <= 100 for _, s in scores)
        outs.append((counts, kept, scores))
    assert outs[0] == outs[1]
