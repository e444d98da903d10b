"""Operators keep their own numbers, whatever columns the documents have."""

from corpora import docs, prose
from pyspark.sql import functions as F

import corpus_pipeline
from dqloop.llm.exact_dedup import duplicate_groups
from dqloop.llm.near_dedup import near_duplicate_groups
from dqloop.llm.rows import free_name
from dqloop.llm.sharding import build_directory, hash_bits, look_up, write_shards
from dqloop.sources.storage import settled

COLUMNS = ("_row", "_quality", "_copies", "_copy", "_times", "_Row", "shard", "bits")


def test_documents_own_row_numbers_are_not_trusted(spark, scratch):
    rows = [(i, prose(60, i % 3), "en", "x", 1) for i in range(9)]
    frame = docs(spark, rows, scratch).withColumns({c: F.lit(1) for c in COLUMNS if c != "_Row"})
    assert free_name(frame, "_ROW") == "__ROW"
    assert duplicate_groups(frame).where("kept").count() == near_duplicate_groups(frame).where("kept").count() == 3
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup, corpus_pipeline.source_mix):
        out = stage(spark, frame, scratch)
        assert out.columns == frame.columns and out.select("_row", "_copy").distinct().collect() == [(1, 1)]
    assert out.count() > 9
    write_shards(frame, f"{scratch}/shards", limit=500)
    assert spark.read.parquet(f"{scratch}/shards").select(*frame.columns).where("shard = 1 AND bits = 1").count() == 9


def test_stages_pass_empty_tables_on(spark, scratch):
    frame = docs(spark, [(1, "x", "en", "x", 1)], scratch).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        frame = settled(stage(spark, frame, scratch), "empty")
        assert frame.count() == 0


def test_rows_of_one_key_find_their_shards_when_files_are_split_anew(spark, scratch):
    frame = docs(spark, [(7, prose(20, i), "en", "x", 1) for i in range(400)], scratch)
    rows = settled(frame.select("doc_id", F.octet_length("text").alias("bytes"), hash_bits("doc_id").alias("bits")), "bits")
    directory = build_directory(rows, 2_000)
    packed = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = rows.rdd.getNumPartitions()
    try:
        for k, v in packed.items():
            spark.conf.set(k, v)
        again = rows.select("*")
        found = look_up(again, directory)
        assert again.rdd.getNumPartitions() < before or before == 1
        assert found.where("shard IS NULL").count() == 0 and found.count() == 400
    finally:
        for k in packed:
            spark.conf.unset(k)
