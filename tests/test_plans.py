"""Plan shape: one scan per table for row-local rules, no window over a
(possibly hot) key for deduplication, bounded top-k, no Python in scans, and
exact results when one key holds a third of the rows."""

import os
import re

import pytest
from pyspark.sql import functions as F

from dqloop.operators import checks, detect, fixes
from tests.helpers import AS_OF, rule


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_local_rules_read_the_table_once(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([("a", "x", "1", "Y")], "id string, email string, amt string, flag string").write.parquet(path)
    df = spark.read.parquet(path)
    rules = [
        rule("R1", "NOT_NULL", "email"), rule("R2", "PATTERN", "email", pattern="[a-z]+"),
        rule("R3", "NON_NEGATIVE", "amt"), rule("R4", "IN_SET", "flag", allowed_values=("Y",)),
        rule("R5", "NOT_FUTURE", "amt"),
    ]
    plan = _plan(checks.local_failure_counts(df, rules, AS_OF))
    assert plan.count("FileScan") == 1
    listing = _plan(checks.local_failures(df, rules, AS_OF))
    assert listing.count("FileScan") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_dedup_has_no_window_over_the_key(spark):
    df = spark.createDataFrame([("k", "a", "1"), ("k", "b", "2")], "k string, o string, v string")
    kept, dropped = fixes.dedup_keep_first(df, "k", "o")
    for d in (kept, dropped):
        plan = _plan(d)
        assert "Window" not in plan


@pytest.fixture
def split_settings(spark):
    """No broadcasts, and a low bar for a partition to count as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "16", "spark.sql.files.maxPartitionBytes": "50k", "spark.sql.files.openCostInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _joins_split(df):
    """Joins of the finished plan, and how many of them split a hot key."""
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    joins = re.findall(r"(?:SortMergeJoin|ShuffledHashJoin)(\(skew=true\))?", plan)
    return len(joins), sum(map(bool, joins))


def test_hot_key_dedup_and_counts_match_brute_force(spark):
    # a third of the rows share one key (and the NULL key holds many more)
    n = 30000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(
            (F.col("id") % 997).cast("string")
        ).alias("k"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") % 13).cast("string")).alias("o"),
        (F.col("id") % 5).cast("string").alias("v"),
    ).repartition(12)
    kept, dropped = fixes.dedup_keep_first(base, "k", "o")
    pdf = base.toPandas()
    pdf["_n"] = pdf["o"].isna()
    pdf["_nv"] = pdf["v"].isna()
    pdf["_k"] = pdf["k"].fillna("\u0000null")
    best = pdf.sort_values(["_k", "_n", "o", "_nv", "v"], na_position="last").groupby("_k", sort=False).head(1)
    expect_kept = sorted(map(tuple, best[["k", "o", "v"]].astype(object).where(best[["k", "o", "v"]].notna(), None).values.tolist()), key=str)
    got_kept = sorted((tuple(r) for r in kept.collect()), key=str)
    assert got_kept == expect_kept
    assert kept.count() + dropped.count() == n
    groups = checks.duplicate_groups(base, ["k"]).collect()
    by_key = pdf.groupby("_k").size()
    assert {("\u0000null" if r.k is None else r.k): r.group_size for r in groups} == {k: v for k, v in by_key.items() if v > 1}


def test_scan_counts_are_one_row_per_rule_on_real_tables(spark, data_root):
    from dqloop.plans.context import load_inputs

    inp = load_inputs(spark, os.path.join(data_root, "sf0.001"))
    stats = detect.scan_counts(inp.tables, inp.rules, inp.as_of)
    got = stats.where(F.col("rule_id").isNotNull()).groupBy("rule_id").count().where("count > 1").count()
    assert got == 0
    assert stats.where(F.col("rule_id").isNotNull()).count() == len(inp.rules)
