"""Turns raw documents into token ids for training.

Stages, each over all that the one before has kept: quality rules, exact and
near deduplication, mixing sources to target weights, and byte-level BPE.
Every stage takes and returns a DataFrame; its result is stored before the next
stage reads it, so a lost executor costs one task and no stage runs twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqloop.llm.byte_pairs import encoder
from dqloop.llm.exact_dedup import duplicate_groups
from dqloop.llm.jobs import RANKS_FILE
from dqloop.llm.mixing import mix
from dqloop.llm.near_dedup import near_duplicate_groups
from dqloop.llm.quality import quality
from dqloop.llm.rows import free_name, numbered, repeated, without
from dqloop.sources.storage import materialize, new_work_dir
from dqloop.sources.tables import read_table


#: Texts sent to Python at once, which bounds what Arrow buffers and Python workers hold on to from stage to stage.
TEXTS_A_BATCH = 500


def with_small_batches(spark: SparkSession) -> None:
    """Sets the session's Arrow batches; Spark reads the setting when a stage is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_A_BATCH)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    with_small_batches(spark)
    verdict = free_name(docs, "_quality")
    return docs.withColumn(verdict, quality("text")).where(F.col(verdict)["kept"]).drop(verdict)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    docs, row = numbered(docs)
    return without(docs, row, duplicate_groups(docs, row=row).where("NOT kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    with_small_batches(spark)
    docs, row = numbered(docs)
    return without(docs, row, near_duplicate_groups(docs, row=row).where("NOT kept"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops and repeats documents so that each source gets its share of the words.

    A document at the end of its source's run, of which the mix takes a part, is rounded to whole copies.
    """
    docs, row = numbered(docs)
    taken = mix(docs, row=row).withColumn("copies", F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1))
    return repeated(docs, row, taken.where("copies != 1"))


def byte_pairs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``source``, ``n_tokens`` and ``ids``."""
    with_small_batches(spark)
    encoded = encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return docs.select("doc_id", "source", encoded("text").alias("t")).select("doc_id", "source", "t.n_tokens", "t.ids")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("byte pairs", byte_pairs),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder."""
    docs, out = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, folder), os.path.join(out, str(i)))
    return docs
