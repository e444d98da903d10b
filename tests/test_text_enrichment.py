"""Texts written by a model; ``list`` stands for a model that returns its prompts."""

import os
import uuid

import pytest
from helpers import rows
from pyspark.sql import functions as F

from dqloop.operators.enrich import complete_missing
from dqloop.plans import enrich


def test_each_open_prompt_is_asked_once_and_answers_are_kept(spark, scratch):
    asked, answers = os.path.join(scratch, "asked"), os.path.join(scratch, "answers")
    os.mkdir(asked)

    def model(prompts):
        for p in prompts:
            with open(os.path.join(asked, uuid.uuid4().hex), "w") as f:
                f.write(p)
        return [None if p == "silence" else p.upper() for p in prompts]

    def questions():
        return sorted(open(os.path.join(asked, f)).read() for f in os.listdir(asked))

    data = [(1, "a", None), (2, "a", None), (3, "b", "kept"), (4, None, None), (5, "silence", None), (6, "c", None)]
    df = spark.createDataFrame(data, "id long, q string, text string").repartition(4)
    want = [(1, "A"), (2, "A"), (3, "kept"), (4, None), (5, None), (6, "C")]
    found = complete_missing(df, "text", F.col("q"), model, answers)
    assert found.columns == df.columns and rows(found, "id", "text") == want == rows(found, "id", "text")
    assert questions() == ["a", "c", "silence"]
    assert rows(complete_missing(df, "text", F.col("q"), model, answers), "id", "text") == want
    assert questions() == ["a", "c", "silence", "silence"]
    assert complete_missing(df.limit(0), "text", F.col("q"), model).count() == 0


@pytest.mark.parametrize(
    "job, text, facts",
    [
        (enrich.root_cause_text, "root_cause", ("table_name", "issue_type", "severity", "affected_rows")),
        (enrich.business_impact_text, "business_impact", ("table_name", "issue_type", "severity", "root_cause")),
        (enrich.recommended_action_text, "recommended_action", ("table_name", "issue_type", "fix_method", "risk_level")),
    ],
)
def test_each_row_gets_the_text_about_its_own_facts(spark, data_root, job, text, facts):
    found = job(spark, os.path.join(data_root, "sf0.001"), list).collect()
    assert found and len({r[text] for r in found}) == len(found)
    for r in found:
        assert all(str(r[f]) in r[text] for f in facts)


def test_summary_states_its_facts_and_the_newest_is_returned(spark, data_root, scratch):
    base, folder = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "summaries")
    facts = enrich.executive_summary_facts(spark, base).first()
    first = enrich.latest_summary(spark, base, list, folder).first()
    assert all(str(f) in first.summary_text for f in facts)
    assert enrich.latest_summary(spark, base, None, folder).first() == first
    enrich.executive_summary_text(spark, base, lambda prompts: ["newer"] * len(prompts), folder)
    assert enrich.latest_summary(spark, base, list, folder).first().summary_text == "newer"
    assert spark.read.parquet(folder).count() == 2
