"""Jobs that add text to issues, plan rows and the executive summary.

Each job takes an optional ``completer`` (see :mod:`dqloop.operators.enrich`);
without one the offline stand-in is used.  Calls that name the same folder for
``answers`` ask the model each prompt once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqloop.operators import enrich
from dqloop.plans.cycle import start_run
from dqloop.plans.repair import seed_analysis
from dqloop.sources.storage import is_written, write_table


def _analysis(spark: SparkSession, base_dir: str, completer, purpose: str, with_impact: bool, answers: str | None):
    completer = completer or enrich.facts_completer
    run = start_run(spark, base_dir, purpose)
    a = enrich.complete_missing(seed_analysis(run.issues()), "root_cause", enrich.root_cause_prompt(), completer, answers)
    if with_impact:
        a = enrich.complete_missing(a, "business_impact", enrich.business_impact_prompt(), completer, answers)
    path = run.path("dq_issue_analysis")
    write_table(a.withColumn("analyzed_at", F.current_timestamp()), path)
    return run, spark.read.parquet(path)


def complete_missing_text(spark: SparkSession, base_dir: str, completer=None) -> DataFrame:
    """Fill root causes only where missing: run twice, the second run calls
    the model for no row and keeps the first run's text."""
    completer = completer or enrich.facts_completer
    run = start_run(spark, base_dir, "complete-text")
    first = enrich.complete_missing(seed_analysis(run.issues()), "root_cause", enrich.root_cause_prompt(), completer)
    path = run.path("first")
    write_table(first, path)
    stored = spark.read.parquet(path)
    again = enrich.complete_missing(stored, "root_cause", enrich.root_cause_prompt(), _never)
    return again.select("issue_type", "table_name", "root_cause")


def _never(prompts):
    raise AssertionError("the model was called for a row that already has text")


def root_cause_text(spark: SparkSession, base_dir: str, completer=None, answers: str | None = None) -> DataFrame:
    """A likely root cause for each open issue."""
    _, a = _analysis(spark, base_dir, completer, "root-cause", with_impact=False, answers=answers)
    return a.select("issue_type", "table_name", "severity", "affected_rows", "root_cause")


def business_impact_text(spark: SparkSession, base_dir: str, completer=None, answers: str | None = None) -> DataFrame:
    """The business impact of each open issue, given its root cause."""
    _, a = _analysis(spark, base_dir, completer, "impact", with_impact=True, answers=answers)
    return a.select("issue_type", "table_name", "severity", "root_cause", "business_impact")


def issue_explanation(spark: SparkSession, base_dir: str, completer=None, answers: str | None = None) -> DataFrame:
    """Root cause and business impact for every open issue, written to the
    analysis table."""
    _, a = _analysis(spark, base_dir, completer, "explanation", with_impact=True, answers=answers)
    return a.select("issue_type", "table_name", "severity", "affected_rows", "impact_level", "root_cause", "business_impact")


def recommended_action_text(spark: SparkSession, base_dir: str, completer=None, answers: str | None = None) -> DataFrame:
    """A recommended action for each plan row."""
    completer = completer or enrich.facts_completer
    run = start_run(spark, base_dir, "recommend")
    plan = run.plan().withColumn("recommended_action", F.lit(None).cast("string"))
    done = enrich.complete_missing(plan, "recommended_action", enrich.recommendation_prompt(), completer, answers)
    path = run.path("dq_remediation_plan_text")
    write_table(done, path)
    return spark.read.parquet(path).select("issue_type", "table_name", "fix_method", "risk_level", "recommended_action")


def executive_summary_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall score, open and critical issues, and tables ranked by score."""
    run = start_run(spark, base_dir, "summary-facts")
    return enrich.summary_facts(run.scores(), run.issues())


def write_summary(run, completer, path: str) -> None:
    """Generate the executive summary and append it to those at ``path``."""
    facts = enrich.summary_facts(run.scores(), run.issues()).withColumn("summary_text", F.lit(None).cast("string"))
    done = enrich.complete_missing(facts, "summary_text", enrich.summary_prompt(), completer)
    done.select("summary_text", F.current_timestamp().alias("generated_at")).write.mode("append").parquet(path)


def executive_summary_text(spark: SparkSession, base_dir: str, completer=None, summaries: str | None = None) -> DataFrame:
    """A three-sentence briefing from the summary facts, stored with its time.

    Returns all summaries stored in the folder ``summaries``.
    """
    run = start_run(spark, base_dir, "summary")
    path = summaries or run.path("dq_exec_summary")
    write_summary(run, completer or enrich.facts_completer, path)
    return spark.read.parquet(path)


def latest_summary(spark: SparkSession, base_dir: str, completer=None, summaries: str | None = None) -> DataFrame:
    """The most recent summary stored in the folder ``summaries``; one is written first where there is none."""
    stored = summaries if summaries and is_written(spark, summaries) else None
    texts = spark.read.parquet(stored) if stored else executive_summary_text(spark, base_dir, completer, summaries)
    return texts.orderBy(F.col("generated_at").desc()).limit(1)
