"""Scan and score jobs: row counts, failing rows per check kind, the issue
table, and both scoring models."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqloop.functions.ids import stable_id
from dqloop.functions.severity import severity_rank
from dqloop.functions.values import NULL_TOKENS, normalize
from dqloop.operators import detect, scoring
from dqloop.operators.frames import combine_single_rows, union_all
from dqloop.plans.context import AS_OF, Inputs, load_inputs
from dqloop.sources.storage import latest_attempt, new_work_dir, read_back, read_slices, write_attempt, write_slice, write_table
from dqloop.sources.tables import RAW_COLUMNS, REPORTED_NAME, read_raw_table


# --------------------------------------------------------------------------
# Building blocks over Inputs (shared with the repair cycle)
# --------------------------------------------------------------------------

def row_counts_of(inp: Inputs) -> DataFrame:
    return detect.row_counts(inp.stats(), inp.meta)


def issues_of(inp: Inputs) -> DataFrame:
    return detect.issues(inp.stats(), inp.meta)


def volume_scores_of(inp: Inputs) -> DataFrame:
    return scoring.score_tables(inp.spark, issues_of(inp), row_counts_of(inp), inp.names, "volume")


def with_issue_ids(issues: DataFrame, run_id: str, stage: str) -> DataFrame:
    """Issue ids that stay the same when the same run is repeated."""
    return issues.withColumn("issue_id", stable_id(F.lit(run_id), F.lit(stage), F.col("rule_id")))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every monitored raw table -- the load check and the denominator
    of volume scoring.  Repeated rows and NULL keys all count."""
    parts = [
        read_raw_table(spark, base_dir, src, normalized=False).agg(F.count(F.lit(1)).alias("total_rows"))
        .select(F.lit(REPORTED_NAME[src]).alias("table_name"), "total_rows")
        for src in RAW_COLUMNS
    ]
    out = union_all(parts)
    return out


def normalize_null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trim every raw value and turn null tokens into NULL; count the changes
    per column, and write the normalized tables (same schemas) to a new folder."""
    out_dir = new_work_dir(spark, "normalized")
    parts = []
    for src, cols in RAW_COLUMNS.items():
        raw = read_raw_table(spark, base_dir, src, normalized=False)
        write_table(raw.select(*[normalize(F.col(f"`{c}`")).alias(c) for c in cols]), os.path.join(out_dir, src))
        aggs = []
        for c in cols:
            v = F.col(f"`{c}`")
            t = F.btrim(v, F.lit(" "))
            aggs += [
                F.count_if(v.isNotNull() & (t != v)).alias(f"{c}__trimmed"),
                F.count_if(v.isNotNull() & t.isin(*NULL_TOKENS)).alias(f"{c}__nulled"),
                F.count_if(normalize(v).isNull()).alias(f"{c}__nulls"),
            ]
        wide = raw.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__trimmed").alias("trimmed"),
                        F.col(f"{c}__nulled").alias("tokens_nulled"),
                        F.col(f"{c}__nulls").alias("nulls_after"),
                    )
                    for c in cols
                ]
            )
        )
        parts.append(
            wide.select(F.lit(src).alias("table_name"), F.col("__rows").alias("rows"), stacked.alias("s")).select(
                "table_name", "s.column_name", "rows", "s.trimmed", "s.tokens_nulled", "s.nulls_after"
            )
        )
    out = union_all(parts)
    return out.select(
        "table_name", "column_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "trimmed", "tokens_nulled", "nulls_after")],
    )


def _rows_of_kinds(spark: SparkSession, base_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return detect.failing_rows(inp.tables, inp.rules, inp.as_of, kinds)


def rows_missing_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing each not-null rule."""
    return _rows_of_kinds(spark, base_dir, ("NOT_NULL",)).select("rule_id", "issue_type", "row_key")


def rows_pattern_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose non-NULL value does not match its rule's whole-value pattern."""
    return _rows_of_kinds(spark, base_dir, ("PATTERN",)).select("rule_id", "issue_type", "row_key", "bad_value")


def rows_outside_allowed_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose code is NULL or outside the rule's allowed values."""
    return _rows_of_kinds(spark, base_dir, ("IN_SET",)).select("rule_id", "issue_type", "row_key", "bad_value")


def rows_negative_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose value parses as a number that rounds below zero."""
    return _rows_of_kinds(spark, base_dir, ("NON_NEGATIVE",)).select(
        "rule_id", "issue_type", "row_key", "bad_value", "parsed_value"
    )


def rows_future_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose valid yyyy-MM-dd date lies after the as-of date."""
    return _rows_of_kinds(spark, base_dir, ("NOT_FUTURE",)).select("rule_id", "issue_type", "row_key", "bad_value")


def duplicate_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row whose key occurs more than once, per uniqueness rule."""
    return _rows_of_kinds(spark, base_dir, ("UNIQUE",)).select("rule_id", "issue_type", "row_key", "group_size")


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose reference matches no parent row."""
    return _rows_of_kinds(spark, base_dir, ("REFERENCES",)).select("rule_id", "issue_type", "row_key", "bad_value")


def amount_mismatch_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose amount differs from the (minimum) amount of their order."""
    return _rows_of_kinds(spark, base_dir, ("RECONCILES",)).select(
        "rule_id", "row_key", "order_id", "payment_amount", "order_amount"
    )


def row_level_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (row, failing rule) pair across the whole rule pack, written
    partitioned by table for drill-down from an issue to its rows."""
    rows = _rows_of_kinds(spark, base_dir, None).select("rule_id", "table_name", "row_key")
    path = os.path.join(new_work_dir(spark, "violations"), "row_level_violations")
    write_table(rows, path, ["table_name"])
    return read_back(spark, path, rows.schema, ["table_name"])


def quality_scan(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF, run_id: str | None = None
) -> DataFrame:
    """Run the whole rule pack; one OPEN issue per failing rule, written to an
    issues table with ids that are stable for the same run.

    In an ``out_dir`` that several scans share, a scan replaces the earlier one
    of the same run.
    """
    inp = load_inputs(spark, base_dir, as_of, run_id=run_id)
    found = with_issue_ids(issues_of(inp), inp.run_id, "scan").withColumn("detected_at", F.current_timestamp())
    path = os.path.join(out_dir or new_work_dir(spark, "scan"), "dq_issues")
    write_slice(found, path, "run_id", inp.run_id)
    return read_slices(spark, path, found.schema, "run_id").where(F.col("run_id") == inp.run_id).select(
        "rule_id", "table_name", "column_name", "issue_type", "severity", "penalty", "affected_rows", "status"
    )


def health_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Volume-aware score of every table plus OVERALL, stored in place of the scores before it."""
    inp = load_inputs(spark, base_dir, as_of)
    path = os.path.join(out_dir or new_work_dir(spark, "scores"), "dq_health_score")
    write_attempt(volume_scores_of(inp).withColumn("scored_at", F.current_timestamp()), path)
    return spark.read.parquet(latest_attempt(spark, path)).select("table_name", "total_penalty", "health_score", "business_risk")


def issue_penalties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each open issue's share of affected rows and volume-aware penalty."""
    inp = load_inputs(spark, base_dir)
    return scoring.issue_penalties(issues_of(inp), row_counts_of(inp)).select(
        "issue_type", "table_name", "severity", "affected_rows",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("pct").cast("double").alias("pct"),
        F.col("issue_penalty").cast("double").alias("issue_penalty"),
    )


def flat_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat model: 100 minus a fixed penalty per open issue, plus OVERALL."""
    inp = load_inputs(spark, base_dir)
    return scoring.score_tables(spark, issues_of(inp), row_counts_of(inp), inp.names, "flat")


# --------------------------------------------------------------------------
# Dashboard views over the scan
# --------------------------------------------------------------------------

def scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores by table name with OVERALL last."""
    s = volume_scores_of(load_inputs(spark, base_dir))
    return _positioned(s, [(F.col("table_name") == "OVERALL").asc(), F.col("table_name").asc()]).select(
        "position", "table_name", "health_score", "business_risk", "total_penalty"
    )


def headline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall score and risk, open issues and critical issues."""
    inp = load_inputs(spark, base_dir)
    overall = volume_scores_of(inp).where(F.col("table_name") == "OVERALL").select(
        F.col("health_score").alias("overall_score"), F.col("business_risk").alias("overall_risk")
    )
    counts = issues_of(inp).agg(
        F.count(F.lit(1)).alias("open_issues"), F.count_if(F.col("severity") == "CRITICAL").alias("critical_issues")
    )
    return combine_single_rows(overall, counts).select(
        "overall_score", "overall_risk", F.col("open_issues").cast("bigint"), F.col("critical_issues").cast("bigint")
    )


FINDING_TABLES = ("CUSTOMERS", "PAYMENTS")
FINDING_SEVERITIES = ("CRITICAL", "HIGH")


def findings(issues: DataFrame, tables: tuple[str, ...], severities: tuple[str, ...]) -> DataFrame:
    """Issues of the chosen tables and severities, most severe first."""
    chosen = issues.where(F.col("table_name").isin(*tables) & F.col("severity").isin(*severities))
    return _positioned(chosen, [severity_rank(F.col("severity")), F.col("table_name"), F.col("issue_type")])


def findings_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues of CUSTOMERS and PAYMENTS with severity CRITICAL or HIGH."""
    f = findings(issues_of(load_inputs(spark, base_dir)), FINDING_TABLES, FINDING_SEVERITIES)
    return f.select("position", "table_name", "issue_type", "severity", "penalty", "affected_rows")


def findings_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue count, affected rows (0 when none) and critical count of the findings."""
    f = findings(issues_of(load_inputs(spark, base_dir)), FINDING_TABLES, FINDING_SEVERITIES)
    return f.agg(
        F.count(F.lit(1)).cast("bigint").alias("issues"),
        F.coalesce(F.sum("affected_rows"), F.lit(0)).cast("bigint").alias("affected_rows"),
        F.count_if(F.col("severity") == "CRITICAL").cast("bigint").alias("critical"),
    )


def _positioned(df: DataFrame, order: list) -> DataFrame:
    """Number rows 1, 2, ... in ``order``.  Only for small report tables
    (one row per issue or table): the window has no partition key."""
    from pyspark.sql.window import Window

    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
