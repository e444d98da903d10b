"""Splits rows into shards of bounded size by extendible hashing.

A row's hash is read bit by bit.  A bucket holds the rows that share a prefix;
only a bucket over the size limit splits on the next bit.  The directory maps
prefixes to buckets; it is built from sums by prefix, eight bits a pass, and
only oversized buckets go on to the next pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.llm.rows import free_name
from dqloop.sources.storage import materialize, new_work_dir, settled

LIMIT_BYTES = 128 << 20
BITS_A_PASS = 8


@dataclass
class Directory:
    """For each pass, its prefix length and a table from prefix (``cell``) to
    ``depth``, ``bucket``, ``shard_bytes`` and ``shard_rows``."""

    levels: list[tuple[int, DataFrame]]


def hash_bits(key: Column | str) -> Column:
    """32 bits of the key's hash, then 32 of the row's place, which part rows of one large key.

    Places depend on how Spark splits the files: store the bits before use.
    """
    place = F.xxhash64(F.monotonically_increasing_id())
    return F.shiftleft(F.xxhash64(key), 32).bitwiseOR(F.shiftrightunsigned(place, 32))


def _prefix(bits: str, depth: int) -> Column:
    return F.shiftrightunsigned(bits, 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(rows: DataFrame, limit: int = LIMIT_BYTES) -> Directory:
    """The buckets for rows of stored ``bits`` and of ``bytes``; a null size counts as 0.

    Every bucket is within the limit, unless it is a single row above it.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "sharding")
    rows = rows.select("bits", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    sums = (F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    fits = (F.col("bytes") <= limit) | (F.col("n") == 1)
    levels, depth, open_ = [], 0, None
    while depth <= 64:
        top = 0 if open_ is None else depth - BITS_A_PASS + 1  # the first pass looks at the undivided whole
        inside = rows if open_ is None else rows.join(open_, _prefix("bits", depth - BITS_A_PASS) == F.col("cell"), "left_semi")
        cells = materialize(spark, inside.groupBy(_prefix("bits", depth).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")), f"{folder}/cells-{depth}")
        above = cells.select("*", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("depth")).withColumn(
            "bucket", F.expr(f"shiftrightunsigned(cell, {depth} - depth)")
        )
        nodes = above.groupBy("depth", "bucket").agg(*sums)
        # The shallowest bucket that fits holds a cell; the deepest of a pass may still be too large.
        chosen = above.select("cell", "depth", "bucket").join(nodes.where(fits), ["depth", "bucket"]).groupBy("cell").agg(
            F.min(F.struct("depth", "bucket", F.col("bytes").alias("shard_bytes"), F.col("n").alias("shard_rows"))).alias("to")
        )
        level = materialize(spark, chosen.select("cell", "to.*"), f"{folder}/level-{depth}")
        levels.append((depth, level))
        open_ = materialize(spark, cells.join(level, "cell", "left_anti").select("cell"), f"{folder}/open-{depth}")
        if open_.isEmpty():
            break
        depth += BITS_A_PASS
    return Directory(levels)


def look_up(rows: DataFrame, directory: Directory) -> DataFrame:
    """Adds ``shard`` (its prefix in binary, the whole: empty), ``shard_bytes`` and ``shard_rows`` to rows with ``bits``."""
    found = []
    for depth, level in directory.levels:
        name = f"_level{depth}"
        entry = level.select(F.col("cell").alias(f"{name}_cell"), F.struct("depth", "bucket", "shard_bytes", "shard_rows").alias(name))
        rows = rows.join(entry, _prefix("bits", depth) == F.col(f"{name}_cell"), "left").drop(f"{name}_cell")
        found.append(name)
    rows = rows.withColumn("_to", F.coalesce(*found)).drop(*found)
    shard = F.when(F.col("_to.depth") == 0, "").otherwise(F.lpad(F.bin("_to.bucket"), F.col("_to.depth"), F.lit("0")))
    return rows.withColumns({"shard": shard, "shard_bytes": F.col("_to.shard_bytes"), "shard_rows": F.col("_to.shard_rows")}).drop("_to")


def write_shards(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", limit: int = LIMIT_BYTES) -> Directory:
    """Writes each shard of documents to a folder ``shard=...`` of its own, by one task.

    Documents with a column ``shard`` keep it; the folders are then named ``_shard=...``.
    """
    rows = settled(docs.select(F.struct("*").alias("doc"), hash_bits(key).alias("bits"), F.octet_length(text).alias("bytes")), "sharded")
    directory = build_directory(rows, limit)
    name = free_name(docs, "shard")
    sharded = look_up(rows, directory).select("doc.*", F.concat(F.lit("b"), "shard").alias(name))
    sharded.repartition(name).write.partitionBy(name).parquet(folder)
    return directory
