"""Audit trail: one event per detection, recommendation, decision, execution
and validated score of a run.

Event ids hash (run, agent, action, table, issue type), and the log is
stored partitioned by run, so writing the same run twice replaces that run's
events instead of duplicating them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dqloop.functions.ids import stable_id
from dqloop.sources.storage import read_slices, write_slice

EVENT_COLUMNS = ("agent", "action", "table_name", "issue_type", "detail", "actor")


def _event(df: DataFrame, agent: str, action: Column | str, detail: Column, actor: Column | str = "SYSTEM",
           issue_type: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(agent).alias("agent"),
        (F.lit(action) if isinstance(action, str) else action).alias("action"),
        F.col("table_name"),
        (F.col("issue_type") if issue_type is None else issue_type).cast("string").alias("issue_type"),
        detail.cast("string").alias("detail"),
        (F.lit(actor) if isinstance(actor, str) else actor).alias("actor"),
    )


def detection_events(issues: DataFrame) -> DataFrame:
    return _event(
        issues, "OBSERVER", "ISSUE_DETECTED",
        F.concat(F.col("affected_rows").cast("string"), F.lit(" row(s) flagged as "), F.col("severity")),
    )


def explanation_events(analysis: DataFrame) -> DataFrame:
    """Root-cause and impact texts, where present."""
    rc = _event(analysis.where(F.col("root_cause").isNotNull()), "DIAGNOSIS", "ROOT_CAUSE_GENERATED",
                F.col("root_cause"))
    bi = _event(analysis.where(F.col("business_impact").isNotNull()), "IMPACT", "BUSINESS_IMPACT_ASSESSED",
                F.col("business_impact"))
    return rc.unionByName(bi)


def plan_events(plan_df: DataFrame) -> DataFrame:
    rec = _event(
        plan_df, "REMEDIATION", "FIX_RECOMMENDED",
        F.concat(F.lit("Method="), F.col("fix_method"), F.lit(", confidence="), F.col("confidence").cast("string"),
                 F.lit("%, risk="), F.col("risk_level")),
    )
    status = F.col("approval_status")
    action = (
        F.when(status == "APPROVED", "FIX_APPROVED").when(status == "REJECTED", "FIX_REJECTED").otherwise("FIX_PENDING_APPROVAL")
    )
    gov = _event(
        plan_df, "GOVERNANCE", action,
        F.concat(F.lit("Approval status: "), status,
                 F.when(F.col("requires_approval"), F.lit(" (human review required)")).otherwise(F.lit(" (auto, low risk)"))),
        F.when(F.col("requires_approval"), F.lit("DATA_STEWARD")).otherwise(F.lit("SYSTEM")),
    )
    done = _event(plan_df.where(F.col("executed")), "REMEDIATION", "FIX_EXECUTED",
                  F.concat(F.lit("Executed "), F.col("fix_method"), F.lit(" fix")))
    return rec.unionByName(gov).unionByName(done)


def validation_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """One event per after-score row; NULL detail when there is no before row."""
    b = before.select("table_name", F.col("health_score").alias("b"), F.col("business_risk").alias("br"))
    a = after.select("table_name", F.col("health_score").alias("a"), F.col("business_risk").alias("ar"))
    j = a.join(b, "table_name", "left")
    detail = F.concat(
        F.lit("Health score "), F.col("b").cast("string"), F.lit(" -> "), F.col("a").cast("string"),
        F.lit(" ("), F.col("br"), F.lit(" -> "), F.col("ar"), F.lit(")"),
    )
    return _event(j, "VALIDATION", "SCORE_VALIDATED", detail, issue_type=F.lit(None))


def run_events(issues: DataFrame, plan_df: DataFrame, before: DataFrame, after: DataFrame,
               analysis: DataFrame | None = None) -> DataFrame:
    ev = detection_events(issues)
    if analysis is not None:
        ev = ev.unionByName(explanation_events(analysis))
    return ev.unionByName(plan_events(plan_df)).unionByName(validation_events(before, after))


def log_event(spark, agent: str, action: str, table_name: str | None, issue_type: str | None,
              detail: str | None, actor: str = "SYSTEM") -> DataFrame:
    """One caller-supplied event, shaped like the run's events (stamp it and
    write it with the run's events or on its own)."""
    return spark.createDataFrame(
        [(agent, action, table_name, issue_type, detail, actor)],
        "agent string, action string, table_name string, issue_type string, detail string, actor string",
    )


def record(event: DataFrame, path: str) -> None:
    """Append a caller's own event (see :func:`log_event`) to the log at ``path``; the same event again adds none."""
    name = event.select(stable_id(*[F.col(c) for c in EVENT_COLUMNS])).first()[0]
    write_slice(stamp(event, name, F.current_timestamp()).drop("run_id"), path, "run_id", f"event-{name}")


LOG_SCHEMA = (
    "log_id string, event_time timestamp, agent string, action string, table_name string, "
    "issue_type string, detail string, actor string"
)


def read_log(spark, path: str) -> DataFrame:
    """The audit log: every run's events, one slice per run id."""
    return read_slices(spark, path, StructType.fromDDL(LOG_SCHEMA), "run_id")


def stamp(events: DataFrame, run_id: str, event_time: Column) -> DataFrame:
    """Add log_id, run_id and one event time for the whole run."""
    return events.select(
        stable_id(F.lit(run_id), F.col("agent"), F.col("action"), F.col("table_name"), F.col("issue_type")).alias("log_id"),
        event_time.alias("event_time"),
        *EVENT_COLUMNS,
        F.lit(run_id).alias("run_id"),
    )
