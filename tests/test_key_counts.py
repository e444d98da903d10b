"""Scans kept up to date with landed files, against judging all rows anew."""

import datetime as dt
import os
from decimal import Decimal

import plain
from helpers import ordered, rows, rule
from pyspark.sql import functions as F

from dqloop.operators.key_counts import key_counts
from dqloop.plans import incremental_scan
from dqloop.sources.tables import RAW_COLUMNS
from dqloop.streaming.key_checks import key_facts


def by_month(folder):
    tables, pack, landed = plain.raw_tables(folder), plain.table(folder, "dq_rules"), plain.landed_records(folder)
    out = []
    for month in sorted({r["landed_at"].date().replace(day=1) for r in plain.table(folder, "landed_lines")}):
        for target, _, _, at, fields in landed:
            if at.date().replace(day=1) == month:
                tables[target].append(dict(zip(RAW_COLUMNS[target], fields)))
        for r in pack:
            failing = sum(plain.judge(r, tables[r["source_table"]], tables))
            if failing:
                out.append((month, r["rule_id"], r["issue_type"], failing, len(tables[r["source_table"]])))
    return out


def test_scan_by_month_equals_scanning_everything_each_time(spark, data_root, scratch):
    for folder in plain.folders(data_root):
        out = os.path.join(scratch, os.path.basename(folder))
        want = sorted(by_month(folder))
        assert sorted(map(tuple, incremental_scan.incremental_quality_scan(spark, folder, out).collect())) == want
        assert len(os.listdir(out)) == 2
        assert sorted(map(tuple, incremental_scan.incremental_quality_scan(spark, folder, out).collect())) == want
        assert len(os.listdir(out)) == 2  # the same files change nothing


def test_rules_on_one_column_share_its_figures(spark):
    pack = [
        rule("U", "UNIQUE", "order_id", "raw_orders"),
        rule("R", "REFERENCES", "order_id", "raw_payments", ref_table="raw_orders", ref_column="order_id"),
        rule("A", "RECONCILES", "payment_amount", "raw_payments", ref_table="raw_orders", ref_column="order_amount"),
    ]
    tables = {
        "raw_orders": spark.createDataFrame([("O1", "5"), ("O1", "4"), (None, "3")], "order_id string, order_amount string"),
        "raw_payments": spark.createDataFrame([("P1", "O1", "-5"), ("P2", "O1", "5"), ("P3", "O2", "x"), ("P4", None, "5")], "payment_id string, order_id string, payment_amount string"),
    }
    dated = {name: df.withColumn("month", F.lit(dt.date(2026, 1, 1))) for name, df in tables.items()}
    assert rows(key_counts(dated, pack, "month"), "key", "amount", "rows", "least") == ordered(
        [("O1", None, 2, 4), (None, None, 1, 3), ("O1", 5, 2, None), ("O2", None, 1, None)]
    )


def late_checks(folder):
    tables, pack, landed = plain.raw_tables(folder), plain.table(folder, "dq_rules"), plain.landed_records(folder)
    loaded = {t: len(r) for t, r in tables.items()}
    at = {t: [None] * n for t, n in loaded.items()}
    for target, _, _, when, fields in landed:
        tables[target].append(dict(zip(RAW_COLUMNS[target], fields)))
        at[target].append(when)
    out = []
    for r in (r for r in pack if r["check_kind"] in ("UNIQUE", "REFERENCES", "RECONCILES")):
        source = r["source_table"]
        failing, late = plain.judge(r, tables[source], tables)[loaded[source] :], 0
        if r["check_kind"] == "REFERENCES":
            first = {}
            for p, when in zip(tables[r["ref_table"]], at[r["ref_table"]]):
                first[p[r["ref_column"]]] = min(first.get(p[r["ref_column"]], dt.datetime.max), when or dt.datetime.min)
            refs = [(row[r["source_column"]], when) for row, when in zip(tables[source], at[source])][loaded[source] :]
            late = sum(key is not None and key in first and first[key] > when for key, when in refs)
        out.append((r["rule_id"], r["issue_type"], len(failing), sum(failing), late))
    return out


# made-up visits and people, landed in an order that makes children wait for their parents
FILES = [
    ("a", 1, "raw_orders", ["h", "O1,C1,,5,", "O2,C2,,5,"]),
    ("b", 2, "raw_customers", ["h", "C1,,,,,,", "C9,,,,,,"]),
    ("a-again", 3, "raw_orders", ["h", "O1,C1,,5,", "O2,C2,,5,"]),
    ("c", 4, "raw_orders", ["h", "O1,C7,,5,", "O3,C9,,5,", "bad"]),
]


def test_known_keys_are_grouped_after_their_shuffle_only(spark):
    loaded = spark.createDataFrame(
        [("R1", "A", 2, None, None), ("R1", None, 1, None, None), ("R2", "A", 3, None, None), ("R2", "A", None, Decimal(7), True)],
        "rule_id string, key string, rows bigint, least decimal(38,0), loaded boolean",
    )
    landed = spark.createDataFrame(
        [("R1", None, 4, None, None), ("R2", "A", None, Decimal(5), dt.datetime(2026, 3, 1)), ("R2", "B", 1, None, None)],
        "rule_id string, key string, rows bigint, least decimal(38,0), since timestamp_ntz",
    )
    facts = key_facts(loaded, landed)
    assert rows(facts, "__rule", "__key", "rows", "least", "loaded", "since") == ordered(
        [("R1", "A", 2, None, None, None), ("R1", None, 5, None, None, None), ("R2", "A", 3, 5, True, dt.datetime(2026, 3, 1)), ("R2", "B", 1, None, None, None)]
    )
    plan = key_facts(loaded, landed)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange hashpartitioning"):]
    assert "Aggregate" not in before_shuffle and before_shuffle.count("Exchange hashpartitioning") == 1
