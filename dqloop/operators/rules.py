"""Rule objects.

A rule is one immutable description -- table, column, check, severity, fix
and approval policy -- that detection, repair and validation all read, so a
predicate is written once.  The rule pack is a small table (one row per rule);
it is metadata, so it is collected to the driver and turned into Column
expressions that Catalyst plans as ordinary projections and aggregates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.functions.values import full_match, is_after, is_negative, is_true

ROW_LOCAL_KINDS = ("NOT_NULL", "PATTERN", "IN_SET", "NON_NEGATIVE", "NOT_FUTURE")
CHECK_KINDS = ROW_LOCAL_KINDS + ("UNIQUE", "REFERENCES", "RECONCILES")


@dataclass(frozen=True)
class Rule:
    rule_id: str
    table_name: str
    source_table: str
    column_name: str
    source_column: str
    issue_type: str
    check_kind: str
    severity: str
    flat_penalty: int
    fix_method: str
    fix_kind: str
    confidence: int
    risk_level: str
    requires_approval: bool
    pattern: str | None = None
    allowed_values: tuple[str, ...] | None = None
    ignore_null_keys: bool | None = None
    ref_table: str | None = None
    ref_column: str | None = None
    fix_value: str | None = None
    dedup_order_column: str | None = None

    @property
    def row_local(self) -> bool:
        return self.check_kind in ROW_LOCAL_KINDS


def rules_from_frame(rules_df: DataFrame) -> list[Rule]:
    """Collect the rule pack (a bounded metadata table) into Rule objects."""
    out = []
    for r in rules_df.orderBy("rule_id").collect():
        d = r.asDict()
        out.append(
            Rule(
                rule_id=d["rule_id"],
                table_name=d["table_name"],
                source_table=d["source_table"],
                column_name=d["column_name"],
                source_column=d["source_column"],
                issue_type=d["issue_type"],
                check_kind=d["check_kind"],
                severity=d["severity"],
                flat_penalty=int(d["flat_penalty"]),
                fix_method=d["fix_method"],
                fix_kind=d["fix_kind"],
                confidence=int(d["confidence"]),
                risk_level=d["risk_level"],
                requires_approval=bool(d["requires_approval"]),
                pattern=d.get("pattern"),
                allowed_values=tuple(d["allowed_values"]) if d.get("allowed_values") is not None else None,
                ignore_null_keys=d.get("ignore_null_keys"),
                ref_table=d.get("ref_table"),
                ref_column=d.get("ref_column"),
                fix_value=d.get("fix_value"),
                dedup_order_column=d.get("dedup_order_column"),
            )
        )
    return out


# Row-local checks on one column.  Each returns a predicate that is true when
# the row fails, never NULL (unknown reads as pass).

def fails_not_null(c: Column) -> Column:
    """Fails when the value is NULL."""
    return c.isNull()


def fails_pattern(c: Column, pattern: str) -> Column:
    """Fails when the value is not NULL and the whole value does not match."""
    return is_true(c.isNotNull() & ~full_match(c, pattern))


def fails_in_set(c: Column, values: tuple[str, ...]) -> Column:
    """Fails when the value is NULL or not exactly one of ``values``."""
    return c.isNull() | ~is_true(c.isin(*values))


def fails_non_negative(c: Column, scale: int = 0) -> Column:
    """Fails when the value is a number that rounds (to ``scale``) below zero."""
    return is_negative(c, scale)


def fails_not_future(c: Column, as_of: dt.date) -> Column:
    """Fails when the value is a valid date strictly after ``as_of``."""
    return is_after(c, as_of)


def rule_failure(rule: Rule, as_of: dt.date) -> Column:
    """Row-local failure predicate of a rule (true = the row fails)."""
    c = F.col(f"`{rule.source_column}`")
    kind = rule.check_kind
    if kind == "NOT_NULL":
        return fails_not_null(c)
    if kind == "PATTERN":
        return fails_pattern(c, rule.pattern)
    if kind == "IN_SET":
        return fails_in_set(c, rule.allowed_values or ())
    if kind == "NON_NEGATIVE":
        return fails_non_negative(c)
    if kind == "NOT_FUTURE":
        return fails_not_future(c, as_of)
    raise ValueError(f"{rule.rule_id}: {kind} is not a row-local check")


def tables_in_rule_order(rules: list[Rule]) -> list[tuple[str, str]]:
    """(reported name, source table) of every monitored table, first rule first."""
    seen: dict[str, str] = {}
    for r in sorted(rules, key=lambda r: r.rule_id):
        seen.setdefault(r.source_table, r.table_name)
    return [(name, src) for src, name in seen.items()]


def parents_first(rules: list[Rule]) -> list[tuple[str, str]]:
    """Tables ordered so each comes after its parents, walking each chain down.

    A table's parents are the ``ref_table`` of its REFERENCES and RECONCILES
    rules.  Roots come in rule order; after a table, its children follow
    (depth first) as soon as all their parents are done.
    """
    tables = tables_in_rule_order(rules)
    name_of = {src: name for name, src in tables}
    parents: dict[str, set[str]] = {src: set() for _, src in tables}
    for r in rules:
        if r.check_kind in ("REFERENCES", "RECONCILES") and r.ref_table in parents and r.ref_table != r.source_table:
            parents[r.source_table].add(r.ref_table)
    order: list[str] = []

    def visit(src: str) -> None:
        if src in order or not parents[src] <= set(order):
            return
        order.append(src)
        for _, child in tables:
            if src in parents[child]:
                visit(child)

    for _, src in tables:
        if not parents[src]:
            visit(src)
    for _, src in tables:  # cycles, if any, keep rule order
        if src not in order:
            order.append(src)
    return [(name_of[s], s) for s in order]
