"""Reports over stored runs, decisions and explanations; all rows are made up for the tests."""

import os

from helpers import rows

from dqloop.operators import audit
from dqloop.plans import history


def test_copies_leave_and_return_to_quarantine(spark):
    def held(run, day, table, *records):
        return [(run, f"2026-01-0{day}", table, r) for r in records]

    stored = held("r1", 1, "t", ["a", None], ["a", None], ["a", None], ["b", "x"]) + held("r2", 2, "u", ["a", None]) + held("r3", 3, "t", ["a", None], ["c", "y"])
    frame = spark.createDataFrame(stored, "run_id string, captured_at string, source_table string, record array<string>")
    assert rows(history.quarantine_changes(frame), "run_id", "source_table", "quarantined", "released", "held") == [
        ("r1", "t", 4, 0, 4), ("r1", "u", 0, 0, 0), ("r2", "t", 0, 4, 0), ("r2", "u", 1, 0, 1), ("r3", "t", 2, 0, 2), ("r3", "u", 0, 1, 0),
    ]
    assert history.quarantine_changes(frame.limit(0)).count() == 0


def test_every_decision_has_one_outcome(spark):
    decisions = [("T", "a", " approved "), ("T", "a", "REJECTED"), ("T", "a", None), ("T", "auto", "APPROVED"), ("t", "a", "APPROVED"), ("T", "b", "HOLD")]
    plan = spark.createDataFrame([("T", "a", True), ("T", "b", True), ("T", "auto", False)], "table_name string, issue_type string, requires_approval boolean")
    found = history.decision_outcomes(spark.createDataFrame(decisions, "table_name string, issue_type string, decision string"), plan)
    assert rows(found) == [("T", "a", 3, 1, 0, 1, 1), ("T", "auto", 1, 0, 1, 0, 0), ("T", "b", 1, 1, 0, 0, 0), ("t", "a", 1, 0, 1, 0, 0)]


def test_logging_decisions_again_adds_no_event(spark, data_root, scratch):
    folder, log = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "log")
    first = history.log_steward_decisions(spark, folder, log)
    history.log_steward_decisions(spark, folder, log)
    assert rows(audit.read_log(spark, log), "log_id", "action", "actor") == rows(first, "decision_id", "action", "actor")


def test_audit_trail_holds_whole_explanations(spark, data_root):
    found = history.explained_audit_trail(spark, os.path.join(data_root, "sf0.001"), lambda prompts: ["long text " * 50 + p for p in prompts])
    texts = [r for r in found.collect() if r.agent in ("DIAGNOSIS", "IMPACT")]
    assert len(texts) == 2 * found.where("action = 'ISSUE_DETECTED'").count() > 0
    for r in texts:
        assert r.detail.startswith("long text " * 50) and f"table {r.table_name}" in r.detail and r.issue_type in r.detail
