"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from dqloop.operators.rules import Rule

AS_OF = dt.date(2026, 8, 1)


def rule(rule_id: str, kind: str, column: str, table: str = "t", **kw) -> Rule:
    base = dict(
        rule_id=rule_id, table_name=table.upper(), source_table=table, column_name=column.upper(),
        source_column=column, issue_type=f"{kind}_{column}".upper(), check_kind=kind, severity="MEDIUM",
        flat_penalty=7, fix_method="AUTO_FIX", fix_kind="FILL", confidence=90, risk_level="LOW",
        requires_approval=False,
    )
    base.update(kw)
    return Rule(**base)


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def ordered(items):
    """Sort tuples that may hold NULLs."""
    return sorted((tuple(t) for t in items), key=_key)


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return ordered(tuple(r) for r in picked.collect())
