"""Detection: run a rule pack over tables and record one issue per failing rule.

Row-local rules of one table are fused into a single aggregate over a single
scan (together with the table's row count); cross-row rules use the reduced
plans of :mod:`dqloop.operators.checks`.  The result has one row per rule, so
it is tiny whatever the data size.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from dqloop.operators import checks
from dqloop.operators.rules import Rule
from dqloop.operators.frames import union_all

RULE_META_SCHEMA = StructType(
    [
        StructField("rule_id", StringType()),
        StructField("table_name", StringType()),
        StructField("source_table", StringType()),
        StructField("column_name", StringType()),
        StructField("issue_type", StringType()),
        StructField("check_kind", StringType()),
        StructField("severity", StringType()),
        StructField("penalty", LongType()),
        StructField("fix_method", StringType()),
        StructField("fix_kind", StringType()),
        StructField("fix_value", StringType()),
        StructField("confidence", LongType()),
        StructField("risk_level", StringType()),
        StructField("requires_approval", BooleanType()),
    ]
)


def rules_frame(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """Rule metadata as a small DataFrame (one row per rule)."""
    rows = [
        (r.rule_id, r.table_name, r.source_table, r.column_name, r.issue_type, r.check_kind, r.severity,
         r.flat_penalty, r.fix_method, r.fix_kind, r.fix_value, r.confidence, r.risk_level, r.requires_approval)
        for r in rules
    ]
    return spark.createDataFrame(rows, RULE_META_SCHEMA)


def _by_table(rules: list[Rule]) -> dict[str, list[Rule]]:
    out: dict[str, list[Rule]] = defaultdict(list)
    for r in sorted(rules, key=lambda r: r.rule_id):
        out[r.source_table].append(r)
    return out


def scan_counts(tables: dict[str, DataFrame], rules: list[Rule], as_of: dt.date) -> DataFrame:
    """(source_table, rule_id, affected_rows) for every rule, plus row counts.

    Row counts appear with ``rule_id`` NULL.  Rules with no failing row have
    affected_rows 0.
    """
    parts = []
    by_key: dict[tuple[str, str], list[Rule]] = defaultdict(list)
    for source, trules in _by_table(rules).items():
        df = tables[source]
        local = [r for r in trules if r.row_local]
        parts.append(checks.local_failure_counts(df, local, as_of).withColumn("source_table", F.lit(source)))
        for r in trules:
            if r.check_kind == "UNIQUE":
                by_key[source, r.source_column].append(r)
            elif r.check_kind == "REFERENCES":
                by_key[r.ref_table, r.ref_column].append(r)
            elif r.check_kind == "RECONCILES":
                by_key[r.ref_table, checks.key_column(tables[r.ref_table])].append(r)
    parts += [checks.key_failure_counts(tables, *key, found) for key, found in by_key.items()]
    out = union_all(parts)
    return out.select("source_table", "rule_id", F.col("affected_rows").cast("bigint").alias("affected_rows"))


def row_counts(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """(table_name, total_rows) from :func:`scan_counts` output."""
    names = meta.select("table_name", "source_table").distinct()
    return (
        stats.where(F.col("rule_id").isNull())
        .join(F.broadcast(names), "source_table")
        .select("table_name", F.col("affected_rows").alias("total_rows"))
    )


def issues(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """One OPEN issue per rule with at least one failing row."""
    return (
        stats.where(F.col("rule_id").isNotNull() & (F.col("affected_rows") > 0))
        .drop("source_table")
        .join(F.broadcast(meta), "rule_id")
        .select(
            "rule_id", "table_name", "column_name", "issue_type", "severity", "penalty",
            "affected_rows", F.lit("OPEN").alias("status"),
        )
    )


def failing_rows(
    tables: dict[str, DataFrame], rules: list[Rule], as_of: dt.date, kinds: tuple[str, ...] | None = None
) -> DataFrame:
    """Every (source row, failing rule) pair for the rules of ``kinds``.

    Columns: rule_id, issue_type, table_name, row_key, bad_value,
    parsed_value, group_size, order_id, payment_amount, order_amount (the
    last ones only where the rule kind has them).
    """
    chosen = [r for r in rules if kinds is None or r.check_kind in kinds]
    empty_cols = {
        "bad_value": "string", "parsed_value": "decimal(38,0)", "group_size": "bigint",
        "order_id": "string", "payment_amount": "decimal(38,0)", "order_amount": "decimal(38,0)",
    }

    def shape(df: DataFrame, r_table: str, **have) -> DataFrame:
        cols = [F.col("rule_id"), F.col("issue_type"), F.lit(r_table).alias("table_name"), F.col("row_key")]
        for c, t in empty_cols.items():
            cols.append((have[c] if c in have else F.lit(None)).cast(t).alias(c))
        return df.select(*cols)

    parts = []
    for source, trules in _by_table(chosen).items():
        df = tables[source]
        key = checks.key_column(df)
        name = trules[0].table_name
        local = [r for r in trules if r.row_local]
        if local:
            lf = checks.local_failures(df, local, as_of)
            parts.append(shape(lf, name, bad_value=F.col("bad_value"), parsed_value=F.col("parsed_value")))
        for r in trules:
            tag = [F.lit(r.rule_id).alias("rule_id"), F.lit(r.issue_type).alias("issue_type")]
            if r.check_kind == "UNIQUE":
                d = checks.duplicate_rows(df, [r.source_column], bool(r.ignore_null_keys))
                d = d.select(*tag, F.col(f"`{key}`").alias("row_key"), F.col("group_size"))
                parts.append(shape(d, name, group_size=F.col("group_size")))
            elif r.check_kind == "REFERENCES":
                o = checks.orphan_rows(df, r.source_column, tables[r.ref_table], r.ref_column)
                o = o.select(*tag, F.col(f"`{key}`").alias("row_key"), F.col(f"`{r.source_column}`").alias("bad"))
                parts.append(shape(o, name, bad_value=F.col("bad")))
            elif r.check_kind == "RECONCILES":
                parent = tables[r.ref_table]
                m = checks.mismatch_rows(df, r, parent)
                m = m.select(
                    *tag, F.col(f"`{key}`").alias("row_key"),
                    F.col(f"`{checks.key_column(parent)}`").alias("oid"), "__amt", "__min",
                )
                parts.append(shape(m, name, order_id=F.col("oid"), payment_amount=F.col("__amt"), order_amount=F.col("__min")))
    if not parts:
        raise ValueError("no rule of the requested kinds")
    out = union_all(parts)
    return out
