"""Inputs at the edge: very long lines, file names without a date, empty tables."""

import datetime as dt

from dqloop.operators.audit import explanation_events

AT = dt.datetime(2026, 7, 1)


def test_audit_events_hold_whole_texts(spark):
    text = "because " * 70
    row = spark.createDataFrame([(1, "T", "I", text, text)], "issue_id long, table_name string, issue_type string, root_cause string, business_impact string")
    assert [text in [str(v) for v in r] for r in explanation_events(row).collect()] == [True, True]
