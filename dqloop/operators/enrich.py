"""Text enrichment: fill a text column from a per-row prompt with a text model.

The model is any Python callable that takes a list of prompts and returns one
text (or None) per prompt.  :func:`complete_missing` runs it inside
``mapInPandas``, one call per Arrow batch, on the distinct prompts of rows whose
target is still NULL.  Rows themselves stay out of Python.  Model calls are slow
and may differ between attempts, so answers are stored before they are used.

No model is bundled.  :func:`facts_completer` is a deterministic offline
stand-in that restates a prompt's facts; it lets every job run (and be
tested) without a model service.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.operators.frames import combine_single_rows
from dqloop.sources.storage import is_written, new_work_dir

Completer = Callable[[list[str]], list]


def facts_completer(prompts: list[str]) -> list[str]:
    """Offline stand-in for a text model: the prompt's facts, restated."""
    out = []
    for p in prompts:
        facts = p.split("Facts:", 1)[-1].strip()
        out.append(f"Automated note (no text model configured). {facts}")
    return out


ANSWERS = "prompt_hash string, answer string"


def complete_missing(df: DataFrame, target: str, prompt: Column, completer: Completer, answers: str | None = None) -> DataFrame:
    """``df`` with ``target`` filled from ``completer(prompt)`` where it is NULL.

    Each distinct prompt is asked once.  Answers are stored by the prompt's
    hash before they are joined to their rows, so that a task lost later asks
    nothing again; with a folder for ``answers`` later calls use them too.  A
    prompt for which the model returns nothing is asked again next time.
    """
    spark = df.sparkSession
    folder = answers or os.path.join(new_work_dir(spark, "answers"), "answers")
    key = F.when(F.col(f"`{target}`").isNull(), F.sha2(prompt, 256))
    open_prompts = df.select(key.alias("prompt_hash"), prompt.alias("prompt")).where("prompt_hash IS NOT NULL").dropDuplicates(["prompt_hash"])
    if is_written(spark, folder):
        open_prompts = open_prompts.join(spark.read.schema(ANSWERS).parquet(folder), "prompt_hash", "left_anti")

    def ask(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"prompt_hash": pdf["prompt_hash"], "answer": pd.Series(list(completer(pdf["prompt"].tolist())), index=pdf.index, dtype="object")})

    open_prompts.mapInPandas(ask, ANSWERS).where("answer IS NOT NULL").write.mode("append").parquet(folder)
    # Two calls at the same time can both have asked.
    known = spark.read.schema(ANSWERS).parquet(folder).groupBy(F.col("prompt_hash").alias("__hash")).agg(F.min("answer").alias("__answer"))
    filled = df.withColumn("__prompt", key).join(known, F.col("__prompt") == F.col("__hash"), "left")
    return filled.withColumn(target, F.coalesce(F.col(f"`{target}`"), F.col("__answer"))).drop("__prompt", "__hash", "__answer")


def root_cause_prompt() -> Column:
    return F.concat(
        F.lit("You are a data-quality analyst. In one or two sentences, state the most likely root cause "
              "of this issue. Facts: table "), F.col("table_name"),
        F.lit(", issue "), F.col("issue_type"), F.lit(", severity "), F.col("severity"),
        F.lit(", affected rows "), F.col("affected_rows").cast("string"), F.lit("."),
    )


def business_impact_prompt() -> Column:
    return F.concat(
        F.lit("You are a business analyst. In one or two sentences, describe the business impact of this "
              "data-quality issue. Facts: table "), F.col("table_name"),
        F.lit(", issue "), F.col("issue_type"), F.lit(", severity "), F.col("severity"),
        F.lit(", affected rows "), F.col("affected_rows").cast("string"),
        F.lit(", likely root cause: "), F.coalesce(F.col("root_cause"), F.lit("n/a")), F.lit("."),
    )


def recommendation_prompt() -> Column:
    return F.concat(
        F.lit("You are a data steward. In one sentence, recommend how to handle this fix. Facts: issue "),
        F.col("issue_type"), F.lit(" in "), F.col("table_name"), F.lit(", method "), F.col("fix_method"),
        F.lit(", affected rows "), F.col("affected_rows").cast("string"), F.lit(", risk "), F.col("risk_level"), F.lit("."),
    )


def summary_prompt() -> Column:
    return F.concat(
        F.lit("Write a three-sentence executive briefing on data health for business leaders. Facts: overall "
              "health score "), F.col("overall_score").cast("string"),
        F.lit(" of 100; "), F.col("open_issues").cast("string"), F.lit(" open issues, "),
        F.col("critical_issues").cast("string"), F.lit(" critical; tables by score: "), F.col("table_scores"), F.lit("."),
    )


def summary_facts(scores: DataFrame, issues: DataFrame) -> DataFrame:
    """One row: overall score, open and critical issue counts, and every
    table as '<TABLE> (<score>)' by score ascending, then name.

    ``scores`` has one row per monitored table, so the ordered list is small.
    """
    overall = scores.where(F.col("table_name") == "OVERALL").select(F.col("health_score").alias("overall_score"))
    counts = issues.where(F.col("status") == "OPEN").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_issues"),
        F.count_if(F.col("severity") == "CRITICAL").cast("bigint").alias("critical_issues"),
    )
    ranked = scores.where(F.col("table_name") != "OVERALL").agg(
        F.array_sort(F.collect_list(F.struct("health_score", "table_name"))).alias("t")
    )
    listing = ranked.select(
        F.array_join(
            F.transform("t", lambda x: F.concat(x["table_name"], F.lit(" ("), x["health_score"].cast("string"), F.lit(")"))), ", "
        ).alias("table_scores")
    )
    return combine_single_rows(overall, counts, listing).select(
        "overall_score", "open_issues", "critical_issues", "table_scores"
    )
