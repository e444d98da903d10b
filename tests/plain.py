"""The quality rules in plain Python, one row at a time, to compare jobs with."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from dqloop.sources.tables import RAW_COLUMNS

AS_OF = dt.date(2026, 8, 1)


def folders(data_root: str) -> list[str]:
    """The smallest tables, and a copy with more NULLs and repeats where there is one."""
    odd = next((f for f in (os.path.join(data_root, "odd"), os.path.join(os.path.dirname(os.path.normpath(data_root)), "odd")) if os.path.isdir(f)), None)
    return [os.path.join(data_root, "sf0.001")] + ([odd] if odd else [])


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def value(v: str | None) -> str | None:
    v = v.strip(" ") if v is not None else None
    return None if v in ("", "NULL", "null") else v


def raw_tables(folder: str) -> dict[str, list[dict]]:
    return {name: [{c: value(r[c]) for c in columns} for r in table(folder, name)] for name, columns in RAW_COLUMNS.items()}


def number(v: str | None) -> int | None:
    if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
        return None
    return int(Decimal(v).to_integral_value(ROUND_HALF_UP))


def date(v: str | None) -> dt.date | None:
    try:
        return dt.date.fromisoformat(v) if v and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) else None
    except ValueError:
        return None


def fails_alone(rule: dict, row: dict) -> bool:
    """Whether a row fails a rule that looks at no other row."""
    v, kind = row[rule["source_column"]], rule["check_kind"]
    if kind == "NOT_NULL":
        return v is None
    if kind == "PATTERN":
        return v is not None and not re.fullmatch(rule["pattern"], v)
    if kind == "IN_SET":
        return v not in rule["allowed_values"]
    if kind == "NON_NEGATIVE":
        return (number(v) or 0) < 0
    return kind == "NOT_FUTURE" and date(v) is not None and date(v) > AS_OF


def judge(rule: dict, rows: list[dict], tables: dict[str, list[dict]], any_amount: bool = False) -> list[bool]:
    """For every row whether it fails the rule.

    With ``any_amount`` an amount fails if it differs from that of any parent
    row, else if it differs from the smallest one.
    """
    column, kind = rule["source_column"], rule["check_kind"]
    if kind == "UNIQUE":
        seen = Counter(r[column] for r in rows)
        return [seen[r[column]] > 1 and not (rule["ignore_null_keys"] and r[column] is None) for r in rows]
    if kind == "REFERENCES":
        keys = {p[rule["ref_column"]] for p in tables[rule["ref_table"]]}
        return [r[column] is not None and r[column] not in keys for r in rows]
    if kind == "RECONCILES":
        key, amounts = RAW_COLUMNS[rule["ref_table"]][0], defaultdict(list)
        for p in tables[rule["ref_table"]]:
            if p[key] is not None and number(p[rule["ref_column"]]) is not None:
                amounts[p[key]].append(number(p[rule["ref_column"]]))

        def differs(row: dict) -> bool:
            own, others = number(row[column]), amounts.get(row[key], [])
            if own is None or not others:
                return False
            return any(abs(own) != abs(o) for o in (others if any_amount else [min(others)]))

        return [differs(r) for r in rows]
    return [fails_alone(rule, r) for r in rows]


def fixed(rule: dict, row: dict) -> str | None:
    """The value after a rule's value fix."""
    v, kind, n = row[rule["source_column"]], rule["fix_kind"], number(row[rule["source_column"]])
    if kind == "FILL":
        return rule["fix_value"] if v is None else v
    if kind == "NULLIFY":
        return None if fails_alone(rule, row) else v
    if kind == "REPLACE":
        return v if v in rule["allowed_values"] else rule["fix_value"]
    if n is None or n >= 0:
        return v
    return str(-n) if kind == "ABSOLUTE" else rule["fix_value"] or "0"


def landed_records(folder: str) -> list[tuple[str, str, int, dt.datetime, list]]:
    """Target, file, line number, landing time and fields of well-formed records, but for files that repeat an earlier one."""
    files = defaultdict(dict)
    for r in table(folder, "landed_lines"):
        files[r["target_table"], r["file_name"], r["landed_at"]][r["line_number"]] = r["line"]
    first = {}
    for (target, _, landed), lines in files.items():
        content = target, tuple(sorted(lines.items()))
        first[content] = min(landed, first.get(content, landed))
    out = []
    for (target, name, landed), lines in files.items():
        if first[target, tuple(sorted(lines.items()))] < landed:
            continue
        for n, line in lines.items():
            if n == 1 or line is None or line.count('"') % 2:
                continue
            line = line.translate({10: "\ue000", 13: "\ue001"})  # a line break is no end of a record here
            fields = [value(v) for v in next(csv.reader([line], skipinitialspace=True), [])]
            if len(fields) == len(RAW_COLUMNS[target]):
                out.append((target, name, n, landed, [v and v.translate({0xE000: "\n", 0xE001: "\r"}) for v in fields]))
    return out
