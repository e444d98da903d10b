from collections import Counter

from corpora import docs, odd_rows, prose

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    good = [(i, prose(150, i), "en", "ab"[i % 2], None) for i in range(60)]
    copies = [(100 + i, good[i][1].replace(" ", " \t", 3), "en", "a", None) for i in range(10)]
    near = [(200 + i, good[i][1] + " end", "en", "b", None) for i in range(20, 30)]
    bad = [(300 + i, "again and again " * 40, "en", "a", None) for i in range(5)]
    rows = good + copies + near + bad + [r for r in odd_rows() if (r[0] or 0) not in (6, 7)]
    frame, seen = docs(spark, rows, scratch), []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, frame, scratch)
        if name != "byte pairs":
            assert out.columns == frame.columns
        out.write.parquet(f"{scratch}/{i}")
        frame = spark.read.parquet(f"{scratch}/{i}")
        seen.append(Counter(r.doc_id for r in frame.select("doc_id").collect()))
    kept = Counter(r[0] for r in good)
    assert seen[0] == Counter(r[0] for r in good + copies + near)
    assert seen[1] == Counter(r[0] for r in good + near)
    assert seen[2] == kept
    assert seen[3].keys() <= kept.keys() and max(seen[3].values()) == 2 and abs(sum(seen[3].values()) - 90) <= 2
    assert seen[4] == seen[3] and all(len(r.ids) == r.n_tokens > 0 for r in frame.collect())


def test_decisions_hold_when_files_are_split_anew(spark, scratch):
    texts = [prose(80, i) for i in range(40)]
    frame = docs(spark, [(i, t, "en", "a", None) for i, t in enumerate(texts + texts[:20])], scratch)
    outs = [stage(spark, frame, scratch) for stage in (corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup)]
    packed = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = frame.rdd.getNumPartitions()
    try:
        for k, v in packed.items():
            spark.conf.set(k, v)
        assert spark.read.parquet(f"{scratch}/docs").rdd.getNumPartitions() < before
        for out in outs:
            assert sorted(r.doc_id for r in out.collect()) == list(range(40))
    finally:
        for k in packed:
            spark.conf.unset(k)
