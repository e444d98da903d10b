from collections import Counter, defaultdict

from corpora import docs, odd_rows, prose
from pyspark.sql import functions as F

from dqloop.llm.sharding import build_directory, hash_bits, look_up, write_shards
from dqloop.sources.storage import settled


def sharded(frame, limit):
    frame = frame.select("doc_id", F.octet_length("text").alias("bytes"), hash_bits("doc_id").alias("bits"))
    frame = settled(frame, "bits")
    return look_up(frame, build_directory(frame, limit)).collect()


def check(found, limit):
    sizes, rows = Counter(), Counter()
    for r in found:
        sizes[r.shard] += r.bytes or 0
        rows[r.shard] += 1
        assert f"{r.bits & (1 << 64) - 1:064b}".startswith(r.shard)
    for shard, size in sizes.items():
        assert size <= limit or rows[shard] == 1
        assert not any(other != shard and other.startswith(shard) for other in sizes)
        if shard:  # its bucket was split because it was too large
            above = [s for s in sizes if s.startswith(shard[:-1])]
            assert sum(sizes[s] for s in above) > limit
    assert {(r.shard_bytes, r.shard_rows) for r in found} == {(sizes[s], rows[s]) for s in sizes}


def test_every_shard_fits_and_only_large_buckets_split(spark, scratch):
    rows = odd_rows() + [(i, prose(i % 90, i), None, None, None) for i in range(400)]
    rows += [(77, "the same row again", None, None, None)] * 300  # one key with a third of the rows
    frame = docs(spark, rows, scratch)
    for limit in (60, 3_000, 10**9):
        found = sharded(frame, limit)
        assert len(found) == len(rows)
        check(found, limit)
    assert sharded(frame.limit(0), 10) == []


def test_written_shards_hold_all_documents(spark, scratch):
    rows = odd_rows() + [(i, prose(50, i), "en", "x", i) for i in range(100)]
    write_shards(docs(spark, rows, scratch), f"{scratch}/shards", limit=5_000)
    back = spark.read.parquet(f"{scratch}/shards").withColumn("file", F.input_file_name())
    files = defaultdict(set)
    for r in back.select("shard", "file").collect():
        files[r.shard].add(r.file)
    assert len(files) > 10 and all(len(f) == 1 for f in files.values())
    assert Counter(map(tuple, back.drop("shard", "file").collect())) == Counter(rows)
