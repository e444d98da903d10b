from pyspark.sql import functions as F

from dqloop.operators import checks, fixes
from tests.helpers import AS_OF, ordered, rule, rows


def test_value_fixes_and_change_rows(spark):
    df = spark.createDataFrame(
        [("a", None, "12345", "-12.50", "Q", "-3"), ("b", "KA", "1234567890", "-0.4", "Y", "abc"), ("c", None, None, "-0.5", None, "-0")],
        "id string, state string, phone string, amt string, flag string, qty string",
    )
    rules = [
        rule("R1", "NOT_NULL", "state", fix_kind="FILL", fix_value="UNKNOWN"),
        rule("R2", "PATTERN", "phone", pattern="[0-9]{10}", fix_kind="NULLIFY"),
        rule("R3", "NON_NEGATIVE", "amt", fix_kind="ABSOLUTE"),
        rule("R4", "IN_SET", "flag", allowed_values=("Y", "N"), fix_kind="REPLACE", fix_value="N"),
        rule("R5", "NON_NEGATIVE", "qty", fix_kind="ZERO", fix_value="0"),
    ]
    fixed = rows(fixes.apply_value_fixes(df, rules, AS_OF))
    assert fixed == [
        ("a", "UNKNOWN", None, "13", "N", "0"),
        ("b", "KA", "1234567890", "-0.4", "Y", "abc"),
        ("c", "UNKNOWN", None, "1", "N", "-0"),
    ]
    changes = rows(fixes.value_fix_changes(df, rules, AS_OF))
    assert changes == ordered(
        [
            ("R1", "a", None, "UNKNOWN"), ("R1", "c", None, "UNKNOWN"), ("R2", "a", "12345", None),
            ("R3", "a", "-12.50", "13"), ("R3", "c", "-0.5", "1"), ("R4", "a", "Q", "N"), ("R4", "c", None, "N"),
            ("R5", "a", "-3", "0"),
        ]
    )


def test_dedup_keeps_first_nulls_last_and_conserves_rows(spark):
    df = spark.createDataFrame(
        [
            ("K1", None, "x"), ("K1", "A", "z"), ("K1", "A", "y"),  # NULL order value loses; tie broken by next column
            ("K2", "B", "q"), ("K2", "B", "q"),  # identical rows: one kept, one dropped
            (None, "C", "n1"), (None, None, "n2"),  # NULL keys form one group
            ("K3", "Z", "solo"),
        ],
        "k string, o string, other string",
    )
    kept, dropped = fixes.dedup_keep_first(df, "k", "o")
    assert rows(kept) == ordered([("K1", "A", "y"), ("K2", "B", "q"), (None, "C", "n1"), ("K3", "Z", "solo")])
    assert rows(dropped) == ordered([("K1", None, "x"), ("K1", "A", "z"), ("K2", "B", "q"), (None, None, "n2")])
    assert kept.count() + dropped.count() == df.count()


def test_dedup_survivors_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 2000).select(
        (F.col("id") % 37).cast("string").alias("k"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise((F.col("id") % 11).cast("string")).alias("o"),
        (F.col("id") % 3).cast("string").alias("other"),
    )
    results = []
    for parts in (1, 7, 16):
        kept, dropped = fixes.dedup_keep_first(base.repartition(parts), "k", "o")
        results.append((rows(kept), rows(dropped)))
    assert results[0] == results[1] == results[2]


def test_quarantine_keeps_rows_whose_predicate_is_unknown(spark):
    df = spark.createDataFrame([("a", None), ("b", "x"), ("c", "ok")], "id string, v string")
    kept, moved = fixes.split(df, F.col("v") == F.lit("x"))
    assert rows(kept, "id") == [("a",), ("c",)]
    assert rows(moved, "id") == [("b",)]


def test_all_but_one_of_a_large_group_of_identical_copies_are_dropped(spark):
    copies = spark.range(1000).select(F.lit("K").alias("k"), F.lit("a").alias("o"), F.lit("same").alias("v"))
    others = spark.createDataFrame([("K", "b", "x"), ("K", None, "y"), ("J", "a", "z")], "k string, o string, v string")
    df = copies.unionByName(others).repartition(9)
    kept, dropped = fixes.dedup_keep_first(df, "k", "o")
    assert rows(kept) == [("J", "a", "z"), ("K", "a", "same")]
    assert dropped.count() == 1001
    assert rows(dropped.where(F.col("v") != "same")) == ordered([("K", "b", "x"), ("K", None, "y")])
    assert dropped.where(F.col("v") == "same").count() == 999


def test_large_joins_sort_by_a_number_before_the_text_of_keys(spark):
    limits = {c: spark.conf.get(c, None) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for c in limits:
            spark.conf.set(c, "-1")
        df = spark.createDataFrame([("K1", "B"), ("K1", "A"), (None, "C"), (None, "D"), ("K2", "E")], "k string, o string")
        tagged = fixes.tag_repeats(fixes.numbered(df), "k", "o", F.lit(True), "repeat")
        facts = checks.KeyFacts()
        facts.add_orphans(df, "k", spark.createDataFrame([(2,), (3,)], "n int").select(F.concat(F.lit("K"), "n").alias("k")), "k", "orphan")
        flagged = facts.join_to(df)
        for found in (tagged, flagged):
            assert "Sort [xxhash64(" in found._jdf.queryExecution().executedPlan().toString()
        assert rows(tagged, "k", "o", "repeat") == ordered([("K1", "B", True), ("K1", "A", False), (None, "C", False), (None, "D", True), ("K2", "E", False)])
        assert rows(flagged, "k", "o", "orphan") == ordered([("K1", "B", True), ("K1", "A", True), (None, "C", None), (None, "D", None), ("K2", "E", None)])
    finally:
        for c, value in limits.items():
            spark.conf.unset(c) if value is None else spark.conf.set(c, value)
