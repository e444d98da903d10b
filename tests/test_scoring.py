from dqloop.operators import scoring


def _issues(spark, data):
    return spark.createDataFrame(
        [(t, s, p, n, "OPEN") for t, s, p, n in data],
        "table_name string, severity string, penalty bigint, affected_rows bigint, status string",
    )


def test_band_uses_unrounded_score_and_clean_and_empty_tables_score_100(spark):
    # HIGH issue on 100 rows with 6.4 % affected: penalty 4 + 6.4 = 10.4 -> score 89.6 -> 90, band MEDIUM
    issues = _issues(spark, [("T1", "HIGH", 10, 64)])
    counts = spark.createDataFrame([("T1", 1000), ("T2", 50), ("T3", 0)], "table_name string, total_rows bigint")
    got = {r.table_name: (r.total_penalty, r.health_score, r.business_risk)
           for r in scoring.score_tables(spark, issues, counts, ["T1", "T2", "T3"]).collect()}
    assert got["T1"] == (10.4, 90, "MEDIUM")
    assert got["T2"] == (0.0, 100, "LOW")
    assert got["T3"] == (0.0, 100, "LOW")
    # OVERALL averages the rounded scores (90, 100, 100) and bands that value
    assert got["OVERALL"] == (10.4, 97, "LOW")


def test_flat_model_floors_at_zero(spark):
    issues = _issues(spark, [("T1", "CRITICAL", 20, 1)] * 6 + [("T2", "LOW", 3, 1)])
    counts = spark.createDataFrame([("T1", 10), ("T2", 10)], "table_name string, total_rows bigint")
    got = {r.table_name: (r.total_penalty, r.health_score, r.business_risk)
           for r in scoring.score_tables(spark, issues, counts, ["T1", "T2"], "flat").collect()}
    assert got == {"T1": (120, 0, "CRITICAL"), "T2": (3, 97, "LOW"), "OVERALL": (123, 49, "CRITICAL")}


def test_pct_is_null_for_an_empty_table(spark):
    issues = _issues(spark, [("T1", "LOW", 3, 1)])
    counts = spark.createDataFrame([("T1", 0)], "table_name string, total_rows bigint")
    r = scoring.issue_penalties(issues, counts).select("pct", "issue_penalty").collect()[0]
    assert r.pct is None and r.issue_penalty is None
