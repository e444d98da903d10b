from pyspark.sql import functions as F

from dqloop.operators import checks, detect
from tests.helpers import AS_OF, ordered, rule, rows


def test_local_failures_single_scan_all_kinds(spark):
    # made-up customer-like rows for the test, including odd values
    df = spark.createDataFrame(
        [
            ("C1", None, "12345", "-0.5", "2026-08-02", "Y"),
            ("C2", "a@b.co", "1234567890", "-0.4", "2031", "MAYBE"),
            (None, "bad email", None, "abc", "2026-08-01", None),
            ("C2", "a@b.co", "1234567890\n", "-12.50", "2026-02-29", "y"),
        ],
        "id string, email string, phone string, amount string, day string, flag string",
    )
    rules = [
        rule("R1", "NOT_NULL", "email"),
        rule("R2", "PATTERN", "email", pattern=r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
        rule("R3", "PATTERN", "phone", pattern="[0-9]{10}"),
        rule("R4", "NON_NEGATIVE", "amount"),
        rule("R5", "NOT_FUTURE", "day"),
        rule("R6", "IN_SET", "flag", allowed_values=("Y", "N")),
    ]
    got = rows(checks.local_failures(df, rules, AS_OF), "rule_id", "row_key", "bad_value")
    assert got == ordered(
        [
            ("R1", "C1", None),
            ("R2", None, "bad email"),
            ("R3", "C1", "12345"),
            ("R3", "C2", "1234567890\n"),
            ("R4", "C1", "-0.5"),
            ("R4", "C2", "-12.50"),
            ("R5", "C1", "2026-08-02"),
            ("R6", "C2", "MAYBE"),
            ("R6", None, None),
            ("R6", "C2", "y"),
        ]
    )
    counts = dict((r[0], r[1]) for r in checks.local_failure_counts(df, rules, AS_OF).collect())
    assert counts == {None: 4, "R1": 1, "R2": 1, "R3": 2, "R4": 2, "R5": 1, "R6": 3}


def test_unique_counts_every_member_and_null_groups(spark):
    df = spark.createDataFrame([("A",), ("A",), (None,), (None,), ("B",)], "k string")
    kept_nulls = checks.duplicate_groups(df, ["k"], ignore_nulls=False).agg(F.sum("group_size")).collect()[0][0]
    skip_nulls = checks.duplicate_groups(df, ["k"], ignore_nulls=True).agg(F.sum("group_size")).collect()[0][0]
    assert (kept_nulls, skip_nulls) == (4, 2)
    assert rows(checks.duplicate_rows(df, ["k"]), "k", "group_size") == ordered([("A", 2), ("A", 2), (None, 2), (None, 2)])


def test_orphans_use_distinct_values_and_skip_nulls(spark):
    child = spark.createDataFrame([("o1", "C1"), ("o2", "CX"), ("o3", "CX"), ("o4", None), ("o5", "c1")], "id string, cust string")
    parent = spark.createDataFrame([("C1",), ("C1",), (None,)], "cust string")
    assert rows(checks.orphan_rows(child, "cust", parent, "cust"), "id") == [("o2",), ("o3",), ("o5",)]
    dv = rows(checks.dangling_values(child, "cust", parent, "cust"), "__v", "rows")
    assert dv == [("CX", 2), ("c1", 1)]


def test_values_missing_from_two_parents_need_no_join(spark):
    child = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), (None,)], "k string")
    first = spark.createDataFrame([("A",), ("B",), (None,)], "k string")
    second = spark.createDataFrame([("B",), ("B",), ("D",)], "k string")
    found = checks.missing_values(child, "k", {"one": (first, "k"), "two": (second, "k")})
    assert rows(found, "__v", "rows", "one", "two") == ordered([("A", 2, None, True), ("C", 1, True, True)])
    for df in (found, checks.dangling_values(child, "k", first, "k")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_rules_on_one_key_share_an_aggregate(spark):
    parents = spark.createDataFrame([("O1", "10"), ("O1", "20"), ("O2", "5"), ("O3", None), (None, "1"), (None, "2")], "id string, amount string")
    # O1 has payments below, at and above its least amount; O2 only others; O3 has no amount; O9 no parent
    pays = [("O1", "7"), ("O1", "-10"), ("O1", "10"), ("O1", "12"), ("O1", "x"), ("O2", "6"), ("O2", "7"), ("O3", "1"), ("O9", "5"), (None, "5")]
    tables = {"o": parents, "p": spark.createDataFrame(pays, "id string, paid string")}
    rules = [
        rule("R1", "UNIQUE", "id", table="o", ignore_null_keys=False),
        rule("R2", "UNIQUE", "id", table="o", ignore_null_keys=True),
        rule("R3", "REFERENCES", "id", table="p", ref_table="o", ref_column="id"),
        rule("R4", "RECONCILES", "paid", table="p", ref_table="o", ref_column="amount"),
    ]
    found = checks.key_failure_counts(tables, "o", "id", rules)
    assert rows(found, "source_table", "rule_id", "affected_rows") == [("o", "R1", 4), ("o", "R2", 2), ("p", "R3", 1), ("p", "R4", 4)]
    plan = checks.key_failure_counts(tables, "o", "id", rules[:3])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_reconcile_minimum_versus_any_row(spark):
    # two order rows of 10 and 20; a payment of 10 passes the minimum check but
    # differs from one of the rows
    orders = spark.createDataFrame([("O1", "10.00"), ("O1", "20"), ("O2", "abc"), ("O3", "-5")], "order_id string, order_amount string")
    pays = spark.createDataFrame(
        [("P1", "O1", "10"), ("P2", "O2", "99"), ("P3", "O3", "5.4"), ("P4", "O3", "6"), ("P5", None, "1")],
        "payment_id string, order_id string, payment_amount string",
    )
    r = rule("R19", "RECONCILES", "payment_amount", table="p", ref_table="o", ref_column="order_amount")
    mism = rows(checks.mismatch_rows(pays, r, orders), "payment_id")
    assert mism == [("P4",)]
    assert checks.mismatch_counts(pays, r, orders).collect()[0][0] == 1
    anyrow = checks.reconcile_join(pays, r, orders).where(checks.any_mismatch_predicate())
    assert rows(anyrow, "payment_id") == [("P1",), ("P4",)]


def test_scan_counts_one_row_per_rule(spark):
    t = spark.createDataFrame([("A", None), ("A", "x"), (None, "y")], "id string, v string")
    rules = [rule("R1", "NOT_NULL", "v"), rule("R2", "UNIQUE", "id", ignore_null_keys=False)]
    got = sorted((r.rule_id or "", r.affected_rows) for r in detect.scan_counts({"t": t}, rules, AS_OF).collect())
    assert got == [("", 3), ("R1", 1), ("R2", 2)]
