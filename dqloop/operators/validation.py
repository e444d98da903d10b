"""Validation: snapshot scores under a label and compare before with after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEFORE = "BEFORE_REMEDIATION"
AFTER = "AFTER_REMEDIATION"


def labelled(scores: DataFrame, label: str) -> DataFrame:
    """Score rows tagged with a history label."""
    return scores.select(
        F.lit(label).alias("run_label"), "table_name", "health_score", "business_risk", "total_penalty",
    )


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per table of either side: both scores, improvement and both risk bands.

    A side without a row gives NULL there and in ``improvement``.
    """
    b = before.select("table_name", F.col("health_score").alias("before_score"), F.col("business_risk").alias("before_risk"))
    a = after.select("table_name", F.col("health_score").alias("after_score"), F.col("business_risk").alias("after_risk"))
    return b.join(a, "table_name", "full").select(
        "table_name",
        F.col("before_score").cast("bigint").alias("before_score"),
        F.col("after_score").cast("bigint").alias("after_score"),
        (F.col("after_score") - F.col("before_score")).cast("bigint").alias("improvement"),
        "before_risk",
        "after_risk",
    )
