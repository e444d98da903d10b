"""Health scores: per table 0-100, plus an OVERALL row.

Two models:

* volume-aware (default): each open issue costs ``presence + cost * pct`` where
  ``pct`` is the share of the table's rows it affects;
* flat: each open issue costs a fixed penalty by severity.

Inputs are the issue table (one row per failing rule) and row counts (one row
per table) -- both tiny -- so scoring is a handful of small aggregates.
Arithmetic is decimal so that rounding at .5 and band edges is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqloop.functions.severity import pct_cost, presence_cost, risk_band


def table_list(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "table_name string, table_order int")


def issue_penalties(issues: DataFrame, counts: DataFrame) -> DataFrame:
    """Per open issue: total_rows, pct and its volume-aware penalty (decimal)."""
    total = F.col("total_rows").cast("decimal(20,0)")
    pct = F.when(total > 0, F.col("affected_rows").cast("decimal(20,0)") * F.lit(100) / total)
    return (
        issues.where(F.col("status") == "OPEN")
        .join(F.broadcast(counts), "table_name", "left")
        .withColumn("pct", pct)
        .withColumn("issue_penalty", presence_cost(F.col("severity")) + pct_cost(F.col("severity")) * F.col("pct"))
    )


def volume_scores(spark: SparkSession, issues: DataFrame, counts: DataFrame, names: list[str]) -> DataFrame:
    """Volume-aware score of every monitored table (clean tables score 100)."""
    per_table = (
        issue_penalties(issues, counts)
        .groupBy("table_name")
        .agg(F.round(F.sum("issue_penalty"), 6).alias("p"))
    )
    p = F.coalesce(F.col("p"), F.lit(0).cast("decimal(38,6)"))
    floor0 = F.greatest(F.lit(0).cast("decimal(38,6)"), F.lit(100) - p)
    return (
        table_list(spark, names)
        .join(per_table, "table_name", "left")
        .select(
            "table_name",
            "table_order",
            F.round(p, 1).alias("total_penalty_dec"),
            F.round(floor0, 0).cast("bigint").alias("health_score"),
            risk_band(floor0).alias("business_risk"),
        )
    )


def flat_scores(spark: SparkSession, issues: DataFrame, names: list[str]) -> DataFrame:
    """Flat score of every monitored table: 100 minus fixed penalties."""
    per_table = issues.where(F.col("status") == "OPEN").groupBy("table_name").agg(F.sum("penalty").alias("p"))
    p = F.coalesce(F.col("p"), F.lit(0)).cast("bigint")
    score = F.greatest(F.lit(0).cast("bigint"), F.lit(100) - p)
    return (
        table_list(spark, names)
        .join(per_table, "table_name", "left")
        .select("table_name", "table_order", p.alias("total_penalty_dec"), score.alias("health_score"), risk_band(score).alias("business_risk"))
    )


def with_overall(scores: DataFrame, overall_name: str = "OVERALL") -> DataFrame:
    """Add OVERALL: summed penalty and the rounded mean of the table scores."""
    overall = scores.agg(
        F.sum("total_penalty_dec").alias("total_penalty_dec"),
        F.round(F.avg(F.col("health_score").cast("decimal(20,0)")), 0).cast("bigint").alias("health_score"),
    ).select(
        F.lit(overall_name).alias("table_name"),
        F.lit(1 << 30).alias("table_order"),
        "total_penalty_dec",
        "health_score",
        risk_band(F.col("health_score")).alias("business_risk"),
    )
    return scores.unionByName(overall)


def finish_volume(scores: DataFrame) -> DataFrame:
    """Published shape of volume scores (total_penalty as double)."""
    return scores.select(
        "table_name", F.col("total_penalty_dec").cast("double").alias("total_penalty"), "health_score", "business_risk"
    )


def finish_flat(scores: DataFrame) -> DataFrame:
    return scores.select(
        "table_name", F.col("total_penalty_dec").cast("bigint").alias("total_penalty"), "health_score", "business_risk"
    )


def score_tables(
    spark: SparkSession, issues: DataFrame, counts: DataFrame, names: list[str], model: str = "volume"
) -> DataFrame:
    """Scores of every monitored table plus OVERALL, by ``model``."""
    if model == "volume":
        return finish_volume(with_overall(volume_scores(spark, issues, counts, names)))
    if model == "flat":
        return finish_flat(with_overall(flat_scores(spark, issues, names)))
    raise ValueError(f"unknown scoring model {model!r}")
