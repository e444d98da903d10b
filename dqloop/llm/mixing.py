"""Mixes sources to target weights in units of words.

Documents are dealt into shards of similar size.  In each shard, blocks of
equal size are allocated to the sources by highest quotients (Sainte-Laguë).
A source's documents lie in seeded random order, end to end; its quota is a run
of blocks from a seeded start, after as many whole rounds as the quota holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqloop.llm.rows import row_number
from dqloop.llm.texts import WORD
from dqloop.sources.storage import materialize, new_work_dir

SHARD_WORDS = 20_000_000
BLOCK_WORDS = 64


def word_count(text: Column | str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times the size of all.  A target stops at ``most`` times its
    source's size, and the others share the excess by weight.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumns({"number": F.row_number().over(order), "weight": weight, "cap": most * F.col("source_size")})
    # Sources reach their caps in this order; the level is the words per unit of weight once those before are full.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max("level").over(everything)
    return rows.withColumn("target", F.least("cap", F.greatest(level, F.lit(0.0)) * F.col("weight"))).drop("level", "cap")


def block_quotas(shares: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """Adds ``quota``, whole blocks, to rows of ``shard``, ``number`` and ``words`` wanted.

    This is the allocation that handing out a shard's blocks one by one gives,
    each to the source with the highest words / (2 * blocks it has + 1).
    Rounding each share gives that allocation for nearly the right number of
    blocks; only the few blocks between are handed out or taken back by quotient.
    """
    of_shard = Window.partitionBy("shard")
    exact = F.col("words") / block
    rows = shares.withColumn("rounded", F.floor(exact + 0.5))
    rows = rows.withColumn("missing", (F.floor(F.sum(exact).over(of_shard) + 0.5) - F.sum("rounded").over(of_shard)).cast("int"))
    step = F.when(F.col("missing") > 0, F.sequence(F.lit(1), F.abs("missing"))).otherwise(
        F.sequence(F.lit(0), F.least(F.abs("missing"), F.col("rounded").cast("int")) - 1, F.lit(1))
    )
    open_ = rows.where("missing > 0 OR (missing < 0 AND rounded > 0)").withColumn("step", F.explode(step))
    seat = F.when(F.col("missing") > 0, F.col("rounded") + F.col("step")).otherwise(F.col("rounded") - F.col("step"))
    quotient = F.signum("missing") * F.col("words") / (2 * seat - 1)
    turn = F.row_number().over(of_shard.orderBy(quotient.desc(), "number", "step"))
    changed = open_.withColumn("turn", turn).where("turn <= abs(missing)").groupBy("shard", "number").agg(
        F.sum(F.signum("missing")).cast("long").alias("change")
    )
    quota = (F.col("rounded") + F.coalesce("change", F.lit(0))).alias("quota")
    return rows.join(changed, ["shard", "number"], "left").select(*shares.columns, quota)


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1,
    shard_words: int = SHARD_WORDS, row: str | None = None,
) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``row`` is the
    number in the column that the argument names, else a new one.  Returns ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target`` (of the source), ``taken`` (words,
    repeats counted), ``shard`` and ``row``, one row per document.  No document
    is taken more than ``most`` times.  Null sources are one source; null and
    empty texts have no words.  The result depends on the rows and the seed
    alone, not on partitions.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mixing")
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = materialize(
        spark, docs.select("doc_id", "source", word_count("text").alias("size"), order.alias("order"), row_number(row).alias("row")),
        f"{folder}/sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(spark, source_targets(sizes, weights, share, most), f"{folder}/sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    n_shards = max(1, math.ceil(total / shard_words))
    rows = rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("shard", F.pmod("order", F.lit(n_shards)))

    wanted = F.first("target") * F.sum("size") / F.greatest(F.first("source_size"), F.lit(1))
    shares = rows.groupBy("shard", "number").agg(F.sum("size").alias("there"), wanted.alias("words"))
    quotas = materialize(spark, block_quotas(shares), f"{folder}/quotas").select("shard", "number", "there", "quota")

    placed = Window.partitionBy("shard", "number").orderBy("order", "doc_id", "size", "row")
    rows = rows.withColumn("end", F.sum("size").over(placed.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.join(quotas, ["shard", "number"])
    words = F.least(F.col("quota") * BLOCK_WORDS, F.floor(most * F.col("there")))
    rounds = F.floor(words / F.greatest("there", F.lit(1)))
    start = BLOCK_WORDS * F.pmod(F.xxhash64(F.lit(seed), "shard", "number"), F.greatest(F.ceil(F.col("there") / BLOCK_WORDS), F.lit(1)))
    rows = rows.withColumns({"rounds": rounds, "run_start": start}).withColumn("run_end", F.col("run_start") + words - F.col("rounds") * F.col("there"))

    def inside(a: Column | int, b: Column) -> Column:
        return F.greatest(F.least("end", b) - F.greatest(F.col("end") - F.col("size"), F.lit(a) if isinstance(a, int) else a), F.lit(0))

    taken = F.col("rounds") * F.col("size") + inside(F.col("run_start"), F.col("run_end")) + inside(0, F.col("run_end") - F.col("there"))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), "shard", "row")
