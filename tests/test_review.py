"""Reports for reviewers against plain Python over the same tables; invented rows are made up for the tests."""

import datetime as dt
import os
from collections import Counter, defaultdict

import plain
import pytest
from helpers import AS_OF, rows, rule

from dqloop.operators.preview import preview_fixes
from dqloop.operators.references import shared_values
from dqloop.plans import review
from dqloop.sources.tables import RAW_COLUMNS


def dry_run(folder):
    """Every fix by itself, with the reference graph walked until nothing changes."""
    tables, rules = plain.raw_tables(folder), plain.table(folder, "dq_rules")
    references = [r for r in rules if r["check_kind"] == "REFERENCES"]
    out = []
    for fix in rules:
        source = fix["source_table"]
        failing = plain.judge(fix, tables[source], tables, any_amount=True)
        if not any(plain.judge(fix, tables[source], tables)):
            continue
        counts = dict.fromkeys(("moved", "dropped", "changed", "stranded"), 0)
        if fix["fix_method"] == "QUARANTINE":
            gone = {t: [False] * len(r) for t, r in tables.items()}
            gone[source] = failing
            counts["moved"] = sum(failing)
            while True:
                before = sum(map(sum, gone.values()))
                for ref in references:
                    left = {p[ref["ref_column"]] for p, g in zip(tables[ref["ref_table"]], gone[ref["ref_table"]]) if not g}
                    had = {p[ref["ref_column"]] for p in tables[ref["ref_table"]]}
                    for i, child in enumerate(tables[ref["source_table"]]):
                        key = child[ref["source_column"]]
                        gone[ref["source_table"]][i] |= key is not None and key in had and key not in left
                if sum(map(sum, gone.values())) == before:
                    break
            counts["stranded"] = sum(sum(g) for t, g in gone.items() if t != source)
        elif fix["fix_method"] == "DEDUP":
            counts["dropped"] = len(tables[source]) - len({r[fix["source_column"]] for r in tables[source]})
        else:
            counts["changed"] = sum(r[fix["source_column"]] != plain.fixed(fix, r) for r in tables[source])
        out.append((fix["issue_type"], fix["table_name"], fix["fix_method"], *counts.values()))
    return sorted(out)


def test_dry_run_equals_applying_each_fix_alone(spark, data_root):
    for folder in plain.folders(data_root):
        found = rows(review.fix_dry_run(spark, folder))
        assert found == dry_run(folder)
        assert any(r[-1] for r in found)


def test_a_row_is_stranded_only_when_every_parent_with_its_key_goes(spark):
    people = [("a", None), ("a", "x"), ("b", None), ("b", None), ("c", None), (None, None)]
    visits = [("1", "a"), ("2", "b"), ("2", "c"), ("3", "b"), ("4", "z"), ("5", None)]
    bills = [("p", "1"), ("q", "2"), ("r", "3"), ("s", "3"), ("t", "4")]
    tables = {
        "people": spark.createDataFrame(people, "person string, name string"),
        "visits": spark.createDataFrame(visits, "visit string, person string"),
        "bills": spark.createDataFrame(bills, "bill string, visit string"),
    }
    pack = [rule("R1", "NOT_NULL", "name", "people", fix_kind="QUARANTINE")]
    pack += [rule(f"R{i}", "REFERENCES", c, t, fix_kind="QUARANTINE_ORPHAN", ref_table=p, ref_column=c) for i, t, c, p in ((2, "visits", "person", "people"), (3, "bills", "visit", "visits"))]
    # b and c lose all their rows; so visits 2 (both), 3 and their bills are left without a parent.
    assert rows(preview_fixes(tables, pack, AS_OF)) == [("R1", 5, 0, 0, 6), ("R2", 1, 0, 0, 1), ("R3", 0, 0, 0, 0)]
    many = pack + [rule(f"S{i:03}", "NOT_NULL", "name", "people", fix_kind="QUARANTINE") for i in range(70)]
    assert {r[1:] for r in rows(preview_fixes(tables, many, AS_OF)) if r[0][0] == "S"} == {(5, 0, 0, 6)}


def test_reference_candidates_equal_comparing_all_pairs(spark, data_root):
    for folder in plain.folders(data_root):
        held = {(t, c): [r[c] for r in data if r[c] is not None] for t, data in plain.raw_tables(folder).items() for c in RAW_COLUMNS[t]}
        sets = {k: set(v) for k, v in held.items()}
        want = [
            (*a, *b, len(sets[a]), len(sets[a] & sets[b]), len(sets[b]), len(held[b])) for a in held for b in held if a[0] != b[0] and sets[a] & sets[b]
        ]
        assert rows(review.reference_candidates(spark, folder)) == sorted(want, key=lambda t: tuple((False, str(x)) for x in t))


def test_more_columns_than_bits_and_empty_tables(spark):
    wide = spark.createDataFrame([tuple(str(i) for i in range(80))], ", ".join(f"c{i} string" for i in range(80)))
    small = spark.createDataFrame([("70",), ("70",), (None,), ("x",)], "key string")
    assert rows(shared_values({"wide": wide, "small": small})) == [("small", "key", "wide", "c70", 2, 1, 1, 1), ("wide", "c70", "small", "key", 1, 1, 2, 3)]
    assert shared_values({"wide": wide.limit(0), "small": small}).count() == 0


def test_release_check_equals_judging_each_record(spark, data_root, scratch):
    for folder in plain.folders(data_root):
        stored, tables, pack = plain.table(folder, "stored_quarantine"), plain.raw_tables(folder), plain.table(folder, "dq_rules")
        latest = max((r["captured_at"], r["run_id"]) for r in stored)
        want, free = [], Counter()
        for source, columns in RAW_COLUMNS.items():
            held = [r for r in stored if (r["captured_at"], r["run_id"]) == latest and r["source_table"] == source]
            fits = [r for r in held if r["record"] is not None and len(r["record"]) == len(columns)]
            want += [(r["entry_id"], source, None, False) for r in held if r not in fits]
            values = [{c: plain.value(v) for c, v in zip(columns, r["record"])} for r in fits]
            mine = [q for q in pack if q["source_table"] == source and q["fix_method"] == "QUARANTINE"]
            for r, *fails in zip(fits, *(plain.judge(q, values, tables, any_amount=True) for q in mine)):
                want.append((r["entry_id"], source, sum(fails), not any(fails)))
                free[source, tuple(r["record"])] += not any(fails)
        out = os.path.join(scratch, os.path.basename(folder))
        found = review.quarantine_release_check(spark, folder, out)
        assert rows(found) == sorted(want, key=lambda t: tuple((x is None, str(x)) for x in t))
        written = Counter((t, tuple(r)) for t in RAW_COLUMNS for r in spark.read.parquet(os.path.join(out, t)).collect())
        assert written == +free and written


def test_records_that_fit_no_table_stay_in_quarantine(spark):
    held = [(1, "t", ["a", "1"]), (2, "t", ["a"]), (3, "t", ["a", "1", "x"]), (4, "t", None), (5, "unknown", ["a", "1"]), (6, None, ["a", "1"]), (7, "t", [" null ", "1"])]
    tables = {"t": spark.createDataFrame([], "key string, n string")}
    pack = [rule("R1", "NOT_NULL", "key", fix_kind="QUARANTINE")]
    found = review.release_verdicts(spark.createDataFrame(held, "entry_id long, source_table string, record array<string>"), tables, pack, AS_OF)
    assert rows(found, "entry_id", "failed_rules", "releasable") == [(1, 0, True), *[(i, None, False) for i in range(2, 7)], (7, 1, False)]


def in_force(folder):
    scores, decisions, pack = (plain.table(folder, t) for t in ("score_history", "steward_decisions", "dq_rules"))
    runs = defaultdict(list)
    for s in scores:
        runs[s["run_id"]].append(s["captured_at"])
    out = []
    for run, times in runs.items():
        for r in (r for r in pack if r["requires_approval"]):
            made = [
                (d["decided_at"], d["decision_id"], d["decision"].strip(" ").upper(), d["decided_by"]) for d in decisions
                if (d["table_name"], d["issue_type"]) == (r["table_name"], r["issue_type"]) and d["decided_at"] <= min(times)
                and (d["decision"] or "").strip(" ").upper() in ("APPROVED", "REJECTED")
            ]
            last = max(made, default=(None, None, "PENDING", None))
            out.append((run, min(times), r["table_name"], r["issue_type"], last[2], last[1], last[3]))
    return out


def test_decisions_at_runs_equal_looking_back_from_each_run(spark, data_root):
    for folder in plain.folders(data_root):
        assert rows(review.decisions_at_runs(spark, folder)) == sorted(in_force(folder), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("day, status, decision", [(1, "PENDING", None), (2, "APPROVED", "D2"), (4, "REJECTED", "D3"), (9, "REJECTED", "D3")])
def test_invalid_decisions_leave_the_one_before_in_force(spark, day, status, decision):
    def at(d):
        return dt.datetime(2026, 1, d)

    decisions = [("D1", at(2), "REJECTED"), ("D2", at(2), " approved"), ("D3", at(4), "REJECTED"), ("D4", at(5), "HOLD"), ("D5", at(6), None)]
    decisions = spark.createDataFrame([("T", "I", *d, "ann") for d in decisions], "table_name string, issue_type string, decision_id string, decided_at timestamp_ntz, decision string, decided_by string")
    scores = spark.createDataFrame([("r", at(day))], "run_id string, captured_at timestamp_ntz")
    pack = [rule("R1", "NOT_NULL", "x", table_name="T", issue_type="I", requires_approval=True)]
    assert rows(review.decisions_in_force(scores, decisions, pack), "approval_status", "decision_id") == [(status, decision)]
