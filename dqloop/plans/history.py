"""Reports over what runs and reviewers left behind: stored scores, quarantine
and steward decisions, and the audit trail with explanations."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dqloop.operators import audit, enrich
from dqloop.plans.cycle import start_run
from dqloop.plans.repair import seed_analysis
from dqloop.sources.storage import new_work_dir, settled, write_slice, write_table
from dqloop.sources.tables import read_table

#: Slice of the audit log that holds the stewards' decisions.
DECISIONS_SLICE = "steward-decisions"


def trend(scores: DataFrame) -> DataFrame:
    """Each stored score with the one before it of the same label and table.

    Of scores that a run stored twice the latest counts.  The window holds one
    row per run for a label and table.
    """
    stored = scores.groupBy("run_id", "run_label", "table_name").agg(
        F.max(F.struct("captured_at", "score_id", "health_score", "business_risk")).alias("s")
    ).select("run_id", "run_label", "table_name", "s.captured_at", "s.health_score", "s.business_risk")
    before = F.lag("health_score").over(Window.partitionBy("run_label", "table_name").orderBy("captured_at", "run_id"))
    return stored.withColumn("previous_score", before).withColumn("change", F.col("health_score") - F.col("previous_score"))


def score_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health scores per run label and table over all stored runs, with the change since the run before."""
    return trend(read_table(spark, base_dir, "score_history"))


def quarantine_changes(stored: DataFrame) -> DataFrame:
    """Rows that entered and left quarantine in each run, per table.

    ``stored`` lists for every run all rows held at that time.  A record's
    copies are counted per run, and every count also serves the run after it as
    the count before, so that neither a window nor a join meets a record's rows.
    """
    runs = stored.groupBy("run_id").agg(F.min("captured_at").alias("captured_at"), F.collect_set("source_table").alias("tables"))
    runs = runs.agg(
        F.array_sort(F.collect_list(F.struct("captured_at", "run_id"))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_list("tables"))).alias("tables"),
    )
    runs = settled(runs.select("tables", F.posexplode("runs").alias("number", "run")).select("number", "run.*", F.explode("tables").alias("source_table")), "quarantine-runs")
    copies = stored.groupBy("source_table", "record", "run_id").agg(F.count("*").alias("n")).join(runs, ["run_id", "source_table"])
    nothing = F.lit(0).cast("bigint")
    seen = F.array(
        F.struct("number", F.col("n").alias("now"), nothing.alias("before")),
        F.struct((F.col("number") + 1).alias("number"), nothing.alias("now"), F.col("n").alias("before")),
    )
    records = copies.select("source_table", "record", F.explode(seen).alias("s")).groupBy("source_table", "record", "s.number").agg(
        F.sum("s.now").alias("now"), F.sum("s.before").alias("before")
    )
    totals = records.groupBy("source_table", "number").agg(
        F.sum(F.greatest(F.col("now") - F.col("before"), nothing)).alias("quarantined"),
        F.sum(F.greatest(F.col("before") - F.col("now"), nothing)).alias("released"),
        F.sum("now").alias("held"),
    )
    return runs.join(totals, ["source_table", "number"], "left").select(
        "run_id", "source_table", "captured_at", *[F.coalesce(F.col(c), nothing).alias(c) for c in ("quarantined", "released", "held")]
    )


def quarantine_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and table, how many rows entered quarantine, were released and remain held."""
    return quarantine_changes(read_table(spark, base_dir, "stored_quarantine"))


def _decision() -> Column:
    return F.upper(F.btrim("decision", F.lit(" ")))


def decision_outcomes(decisions: DataFrame, plan: DataFrame) -> DataFrame:
    """Per table and issue type, how many decisions were ignored as invalid,
    matched no plan row that needs review, were superseded, or are in force."""
    counts = decisions.groupBy("table_name", "issue_type").agg(
        F.count("*").alias("decisions"), F.count_if(F.coalesce(_decision().isin("APPROVED", "REJECTED"), F.lit(False))).alias("valid")
    )
    reviewed = plan.where("requires_approval").select("table_name", "issue_type").distinct().withColumn("reviewed", F.lit(True))
    matched, valid = F.col("reviewed").isNotNull(), F.col("valid")
    in_force = F.when(matched, F.least(valid, F.lit(1))).otherwise(0).cast("bigint")
    return counts.join(reviewed, ["table_name", "issue_type"], "left").select(
        "table_name",
        "issue_type",
        "decisions",
        (F.col("decisions") - valid).alias("ignored"),
        F.when(matched, 0).otherwise(valid).cast("bigint").alias("unmatched"),
        (F.when(matched, valid).otherwise(0) - in_force).cast("bigint").alias("superseded"),
        in_force.alias("in_force"),
    )


def decision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every steward decision, per table and issue type."""
    plan = start_run(spark, base_dir, "decision-audit", approval="auto").plan()
    return decision_outcomes(read_table(spark, base_dir, "steward_decisions"), plan)


def decision_events(decisions: DataFrame) -> DataFrame:
    """One audit event per decision, under the reviewer's own name."""
    action = F.when(_decision() == "APPROVED", "FIX_APPROVED").when(_decision() == "REJECTED", "FIX_REJECTED").otherwise("FIX_PENDING_APPROVAL")
    return decisions.select(
        "decision_id", F.col("decided_at").alias("event_time"), F.lit("GOVERNANCE").alias("agent"), action.alias("action"),
        "table_name", "issue_type", F.col("note").alias("detail"), F.col("decided_by").alias("actor"),
    )


def log_steward_decisions(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Log every steward decision as an audit event.

    The events replace those that an earlier call wrote to the same log, so
    logging the decisions again adds none.
    """
    events = decision_events(read_table(spark, base_dir, "steward_decisions"))
    logged = events.select(F.col("decision_id").alias("log_id"), F.col("event_time").cast("timestamp").alias("event_time"), *audit.EVENT_COLUMNS)
    write_slice(logged, log_path or os.path.join(new_work_dir(spark, "decision-log"), "dq_governance_log"), "run_id", DECISIONS_SLICE)
    return events


def _forty_times(prompts: list[str]) -> list[str]:
    return [" ".join([p] * 40) for p in prompts]


def explained_audit_trail(spark: SparkSession, base_dir: str, completer=None) -> DataFrame:
    """The run's audit events, with every root cause and business impact in full length.

    Without a ``completer`` the issue type and the table name, each written 40
    times, stand in for the texts.
    """
    prompts = (enrich.root_cause_prompt(), enrich.business_impact_prompt()) if completer else (F.col("issue_type"), F.col("table_name"))
    run = start_run(spark, base_dir, "explained-audit")
    texts = seed_analysis(run.issues())
    for column, prompt in zip(("root_cause", "business_impact"), prompts):
        texts = enrich.complete_missing(texts, column, prompt, completer or _forty_times)
    path = run.path("dq_issue_analysis")
    write_table(texts, path)
    return run.audit_log(spark.read.schema(texts.schema).parquet(path)).select(*audit.EVENT_COLUMNS)
