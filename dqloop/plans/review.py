"""Reports that help reviewers decide: what fixes would do, which reference
rules are missing, what quarantine could release, and which decision was in
force when."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dqloop.functions.values import normalize
from dqloop.operators import checks, preview, remediation
from dqloop.operators.frames import union_all
from dqloop.operators.references import shared_values
from dqloop.operators.rules import Rule, rules_from_frame
from dqloop.plans.context import load_inputs
from dqloop.plans.cycle import start_run
from dqloop.sources.storage import new_work_dir, settled, write_table
from dqloop.sources.tables import RAW_COLUMNS, read_raw_tables, read_table


def fix_dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each planned fix, applied alone, would move, drop, change or leave without a parent.

    Nothing is changed: neither the raw tables nor the plan.
    """
    run = start_run(spark, base_dir, "dry-run", approval="auto")
    found = preview.preview_fixes(run.inp.tables, run.inp.rules, run.inp.as_of)
    return run.plan().join(found, "rule_id").select("issue_type", "table_name", "fix_method", *preview.COUNTS)


def reference_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of columns of the raw tables that share values, to write reference rules from."""
    return shared_values(read_raw_tables(spark, base_dir))


def latest_held(stored: DataFrame) -> DataFrame:
    """The rows held in quarantine at the latest run."""
    latest = stored.agg(F.max(F.struct("captured_at", "run_id")).alias("latest"))  # one row
    return stored.join(F.broadcast(latest), F.struct("captured_at", "run_id") == F.col("latest"), "left_semi")


def release_verdicts(held: DataFrame, tables: dict[str, DataFrame], rules: list[Rule], as_of: dt.date) -> DataFrame:
    """``held`` plus ``failed_rules`` and ``releasable``.

    Every held ``record`` is tested by the quarantine rules of its
    ``source_table``, against ``tables``.  A record that is NULL, has another
    number of values than its table has columns, or belongs to none of
    ``tables`` has ``failed_rules`` NULL and stays.
    """
    parts = []
    for source, df in tables.items():
        fits = (F.col("source_table") == source) & (F.size("record") == len(df.columns))
        rows = held.where(fits).select(*[normalize(F.get("record", F.lit(i))).alias(c) for i, c in enumerate(df.columns)], F.struct("*").alias("__held"))
        mine = [r for r in rules if r.source_table == source and r.fix_kind in preview.MOVING_KINDS]
        facts = checks.KeyFacts()
        flags = preview.quarantine_flags(rows, mine, tables, as_of, facts)
        failed = sum((flag.cast("bigint") for flag in flags), F.lit(0).cast("bigint"))
        parts.append(facts.join_to(rows).select("__held.*", failed.alias("failed_rules")))
    sizes = F.create_map(*[F.lit(x) for source, df in tables.items() for x in (source, len(df.columns))])
    misfit = ~F.coalesce(F.size("record") == F.try_element_at(sizes, F.col("source_table")), F.lit(False))
    parts.append(held.where(misfit).withColumn("failed_rules", F.lit(None).cast("bigint")))
    return union_all(parts).withColumn("releasable", F.coalesce(F.col("failed_rules") == 0, F.lit(False)))


def quarantine_release_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test the rows in quarantine again by today's rules and tables.

    Those that may go back are written, as stored, to ``<out_dir>/<source table>``.
    """
    inp = load_inputs(spark, base_dir)
    held = latest_held(read_table(spark, base_dir, "stored_quarantine"))
    found = settled(release_verdicts(held, inp.tables, inp.rules, inp.as_of), "release-check")
    out_dir = out_dir or new_work_dir(spark, "releasable")
    for source, columns in RAW_COLUMNS.items():
        free = found.where(F.col("releasable") & (F.col("source_table") == source))
        write_table(free.select(*[F.get("record", F.lit(i)).alias(c) for i, c in enumerate(columns)]), os.path.join(out_dir, source))
    return found.select("entry_id", "source_table", "failed_rules", "releasable")


def decision_intervals(decisions: DataFrame) -> DataFrame:
    """From when until when each valid decision was in force, per table and issue type.

    ``until`` is NULL for the current one.  Of decisions at the same time the
    greatest id counts.  The window holds what people decided on one issue type.
    """
    valid = remediation.valid_decisions(decisions)
    later = Window.partitionBy("table_name", "issue_type").orderBy("decided_at", "decision_id")
    spans = valid.withColumn("until", F.lead("decided_at").over(later))
    return spans.where("until IS NULL OR until > decided_at").withColumnRenamed("decided_at", "since")


def decisions_in_force(scores: DataFrame, decisions: DataFrame, rules: list[Rule]) -> DataFrame:
    """For every stored run and rule that needs approval, the decision in force when the run began.

    Intervals of one issue type do not overlap, so that each run meets one at most.
    """
    runs = scores.groupBy("run_id").agg(F.min("captured_at").alias("run_at"))
    reviewed = [F.struct(F.lit(r.table_name).alias("table_name"), F.lit(r.issue_type).alias("issue_type")) for r in rules if r.requires_approval]
    rows = runs.select("run_id", "run_at", F.inline(F.array(*reviewed)))
    spans = decision_intervals(decisions).withColumnsRenamed({"table_name": "__table", "issue_type": "__issue"})
    same = (F.col("table_name") == F.col("__table")) & (F.col("issue_type") == F.col("__issue"))
    then = (F.col("since") <= F.col("run_at")) & (F.col("until").isNull() | (F.col("until") > F.col("run_at")))
    return rows.join(spans, same & then, "left").select(
        "run_id", F.col("run_at").cast("timestamp_ntz").alias("run_at"), "table_name", "issue_type",
        F.coalesce("decision", F.lit("PENDING")).alias("approval_status"), "decision_id", "decided_by",
    )


def decisions_at_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which steward decision was in force at every stored run, per rule that needs approval."""
    rules = rules_from_frame(read_table(spark, base_dir, "dq_rules"))
    return decisions_in_force(read_table(spark, base_dir, "score_history"), read_table(spark, base_dir, "steward_decisions"), rules)
