import os

from pyspark.sql import functions as F

from dqloop.operators import audit, remediation
from dqloop.operators.rules import Rule
from dqloop.sources.csv_files import load_raw_csv, read_raw_csv
from tests.helpers import AS_OF, rows


def _rules():
    common = dict(severity="CRITICAL", flat_penalty=20, confidence=90, risk_level="HIGH", requires_approval=True)
    return [
        Rule("R1", "ORDERS", "o", "ORDER_ID", "order_id", "DUP_ORDER", "UNIQUE", fix_method="DEDUP", fix_kind="DEDUP",
             ignore_null_keys=False, dedup_order_column="order_status", **common),
        Rule("R2", "PAYMENTS", "p", "PAYMENT_ID", "payment_id", "DUP_PAYMENT", "UNIQUE", fix_method="DEDUP", fix_kind="DEDUP",
             ignore_null_keys=False, dedup_order_column="payment_status", **common),
        Rule("R3", "PAYMENTS", "p", "ORDER_ID", "order_id", "ORPHAN_PAYMENT", "REFERENCES", fix_method="QUARANTINE",
             fix_kind="QUARANTINE_ORPHAN", ref_table="o", ref_column="order_id", **common),
    ]


def _tables(spark):
    orders = spark.createDataFrame([("O1", "PAID")], "order_id string, order_status string")
    # the first-ranked duplicate ('FAILED' < 'PAID') points to no order
    pays = spark.createDataFrame([("P1", "OX", "FAILED"), ("P1", "O1", "PAID"), ("P2", "O1", "PAID")],
                                 "payment_id string, order_id string, payment_status string")
    return {"o": orders, "p": pays}


def _plan(spark):
    plan = spark.createDataFrame(
        [(r.rule_id, r.issue_type, r.table_name, r.fix_method, r.requires_approval) for r in _rules()],
        "rule_id string, issue_type string, table_name string, fix_method string, requires_approval boolean",
    )
    return plan.withColumns({
        "approval_status": F.lit("PENDING"), "decision_id": F.lit(None).cast("string"),
        "decided_by": F.lit(None).cast("string"), "executed": F.lit(False),
    })


def test_method_order_changes_which_duplicate_survives(spark, scratch):
    plan = remediation.decide(_plan(spark), None, "APPROVED")
    default, _ = remediation.apply_fixes(spark, _tables(spark), plan, _rules(), AS_OF, os.path.join(scratch, "a"))
    assert rows(default.kept(spark, "p"), "payment_id", "order_id") == [("P1", "O1"), ("P2", "O1")]
    dedup_first, _ = remediation.apply_fixes(
        spark, _tables(spark), plan, _rules(), AS_OF, os.path.join(scratch, "b"), method_order=("DEDUP", "QUARANTINE", "AUTO_FIX")
    )
    assert rows(dedup_first.kept(spark, "p"), "payment_id", "order_id") == [("P2", "O1")]


def test_decide_only_touches_matching_unexecuted_rows(spark):
    plan = _plan(spark).withColumn("executed", F.col("rule_id") == "R1")
    out = remediation.decide(plan, F.col("issue_type").startswith("DUP"), "REJECTED")
    assert rows(out, "rule_id", "approval_status") == [("R1", "PENDING"), ("R2", "REJECTED"), ("R3", "PENDING")]


def test_latest_decision_ties_go_to_greatest_id(spark):
    import datetime as dt

    t = dt.datetime(2026, 7, 1, 9, 0)
    # made-up reviewer decisions for the test
    log = spark.createDataFrame(
        [
            ("D1", "ORDERS", "DUP_ORDER", "APPROVED", "a", t, None),
            ("D2", "ORDERS", "DUP_ORDER", " rejected ", "b", t, None),
            ("D3", "ORDERS", "DUP_ORDER", "HOLD", "c", t + dt.timedelta(hours=1), None),
            ("D4", "orders", "DUP_ORDER", "APPROVED", "d", t, None),
            ("D5", "PAYMENTS", "DUP_PAYMENT", None, "e", t, None),
        ],
        "decision_id string, table_name string, issue_type string, decision string, decided_by string, "
        "decided_at timestamp_ntz, note string",
    )
    got = rows(remediation.latest_decisions(log), "table_name", "issue_type", "decision", "decision_id")
    assert got == [("ORDERS", "DUP_ORDER", "REJECTED", "D2"), ("orders", "DUP_ORDER", "APPROVED", "D4")]


def test_log_event_is_shaped_like_run_events(spark):
    ev = audit.log_event(spark, "GOVERNANCE", "NOTE", "ORDERS", None, "checked by hand", "DATA_STEWARD")
    stamped = audit.stamp(ev, "run-1", F.current_timestamp())
    assert stamped.columns == ["log_id", "event_time", *audit.EVENT_COLUMNS, "run_id"]


CSV = (
    "customer_id,customer_name,email\n"
    'C1,"Doe, Jane",jane@example.com\n'  # made-up contact data for the test
    "C2, Bo ,NULL\n"
    "C3,short\n"
    "C4,too,many,fields\n"
    ",Anon,\n"
)


def test_csv_rows_do_not_depend_on_pruned_columns(spark, scratch):
    path = os.path.join(scratch, "in")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write(CSV)
    cols = ("customer_id", "customer_name", "email")
    records, rejected = load_raw_csv(spark, path, cols, os.path.join(scratch, "out"))
    assert rows(records) == [("C1", "Doe, Jane", "jane@example.com"), ("C2", "Bo", None), (None, "Anon", None)]
    assert rejected.count() == 2
    assert records.select("customer_id").count() == records.count() == 3
    assert read_raw_csv(spark, path, cols).count() == 5


def test_decision_table_upserts_into_new_versions(spark, scratch):
    import datetime as dt

    from dqloop.plans.repair import upsert_decisions

    t = dt.datetime(2026, 7, 1, 9, 0)
    # made-up reviewer decisions for the test
    first = spark.createDataFrame(
        [("D1", "ORDERS", "DUP_ORDER", "APPROVED", "a", t, None)],
        "decision_id string, table_name string, issue_type string, decision string, decided_by string, "
        "decided_at timestamp_ntz, note string",
    )
    later = first.withColumns({"decision_id": F.lit("D2"), "decision": F.lit("REJECTED"),
                               "decided_at": F.lit(t + dt.timedelta(days=1)).cast("timestamp_ntz")})
    table = os.path.join(scratch, "current")
    v1 = upsert_decisions(spark, remediation.latest_decisions(first), table)
    v2 = upsert_decisions(spark, remediation.latest_decisions(later), table)
    assert rows(v1, "decision_id", "decision") == [("D1", "APPROVED")]
    assert rows(v2, "decision_id", "decision") == [("D2", "REJECTED")]
    assert len(os.listdir(table)) == 2
