"""Landing-zone jobs: parse landed CSV files into the raw tables, report late
and re-delivered files, and load new files incrementally."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqloop.sources import landing
from dqloop.sources.storage import is_written, new_work_dir, read_back, settled, stage, write_table
from dqloop.sources.tables import RAW_COLUMNS, raw_schema, table_path


def land_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse ``lines`` into one all-string table per target under ``out_dir``.

    The parse runs once and is stored partitioned by target; each raw table
    and the malformed lines are then written from it.  Every write is a
    resumable stage, so a restart after a stop loads every file exactly once.
    Returns the per-target load report.
    """
    parsed_path = os.path.join(out_dir, "_parsed")
    parsed = stage(spark, parsed_path, lambda: landing.parse_lines(lines), ["target_table"])
    for target in RAW_COLUMNS:
        stage(spark, os.path.join(out_dir, target), lambda t=target: landing.records_of(parsed, t))
    stage(spark, os.path.join(out_dir, "malformed_lines"), lambda: landing.malformed_of(parsed))
    files = lines.groupBy("target_table").agg(F.count_distinct("file_name").alias("files"))
    counts = parsed.groupBy("target_table").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("well_formed").alias("rows_loaded"),
        F.count_if(~F.col("well_formed")).alias("rows_malformed"),
    )
    return files.join(counts, "target_table", "left").select(
        "target_table",
        F.col("files").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "rows_loaded", "rows_malformed")],
    )


def land_csv_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every landed file into the five raw tables (malformed lines kept
    aside); per target: files, data lines, rows loaded, rows malformed.

    With the ``out_dir`` of a call that stopped the load goes on from there.
    """
    lines = landing.read_landed(spark, table_path(base_dir, "landed_lines"))
    return land_files(spark, lines, out_dir or new_work_dir(spark, "landing"))


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that landed after the business date in their path."""
    files = landing.file_summary(landing.read_landed(spark, table_path(base_dir, "landed_lines")))
    day = F.to_date("landed_at")
    return files.where(day > F.col("path_date")).select(
        "file_name", "target_table", "path_date", day.alias("landing_day"),
        F.datediff(day, F.col("path_date")).cast("bigint").alias("days_late"),
        F.col("data_lines").cast("bigint"),
    )


def resent_file_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files delivered again with identical content, with their original."""
    return landing.repeated_files(landing.read_landed(spark, table_path(base_dir, "landed_lines")))


# Files landed before this instant count as loaded by an earlier run.
PREVIOUS_LOAD_BEFORE = dt.datetime(2026, 1, 1)


#: What the load log keeps of every file seen; its batch is where its records went.
LOAD_LOG = landing.SEEN_FILE + ", batch string"


def incremental_load(spark: SparkSession, lines: DataFrame, log_path: str, raw_root: str) -> DataFrame:
    """Load files not yet in the load log (and not repeats) into the raw tables.

    New records are appended to ``<raw_root>/<target>/batch=<id>`` and every
    file seen -- loaded, or skipped as a repeat -- to the log, which is
    written last.  A re-run therefore finds nothing new; a run stopped before
    its log entry only leaves a batch folder that no log entry points to.
    Logged files are not read again: the log keeps their fingerprints.
    """
    seen = spark.read.schema(LOAD_LOG).parquet(log_path) if is_written(spark, log_path) else spark.createDataFrame([], LOAD_LOG)
    todo = settled(landing.unseen_files(lines, seen.drop("batch")), "new-files")
    new_files = todo.where(~F.col("repeat")).select("file_name")
    batch = new_work_dir(spark, "batch").rsplit("/", 1)[-1]
    parsed = landing.parse_lines(lines.join(new_files, "file_name", "left_semi"))
    batch_dir = os.path.join(raw_root, "_batches", batch)
    write_table(parsed, os.path.join(batch_dir, "_parsed"), ["target_table"])
    parsed = read_back(spark, os.path.join(batch_dir, "_parsed"), parsed.schema)
    for target in RAW_COLUMNS:
        recs = landing.records_of(parsed, target)
        recs.write.mode("overwrite").parquet(os.path.join(raw_root, target, f"batch={batch}"))
    report = (
        todo.groupBy("target_table").agg(
            F.count_if(~F.col("repeat")).alias("new_files"), F.count_if("repeat").alias("repeats_skipped")
        )
        .join(
            parsed.groupBy("target_table").agg(
                F.count_if("well_formed").alias("rows_loaded"), F.count_if(~F.col("well_formed")).alias("rows_malformed")
            ),
            "target_table",
            "left",
        )
        .select(
            "target_table",
            F.col("new_files").cast("bigint"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_loaded", "rows_malformed")],
            F.col("repeats_skipped").cast("bigint"),
        )
    )
    report_path = os.path.join(batch_dir, "_report")
    write_table(report, report_path)
    todo.withColumn("batch", F.lit(batch)).write.mode("append").parquet(log_path)
    return spark.read.parquet(report_path)


def incremental_landing_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load only files not loaded before, skipping re-delivered ones.

    The first call in an ``out_dir`` takes files landed before 2026-01-01 as
    loaded by an earlier system; later calls load what landed since.
    """
    lines = landing.read_landed(spark, table_path(base_dir, "landed_lines"))
    root = out_dir or new_work_dir(spark, "incremental")
    log_path = os.path.join(root, "load_log")
    if not is_written(spark, log_path):
        earlier = lines.where(F.col("landed_at") < F.lit(PREVIOUS_LOAD_BEFORE))
        known = landing.unseen_files(earlier, spark.createDataFrame([], landing.SEEN_FILE))
        write_table(known.withColumn("batch", F.lit("previous")), log_path)
    return incremental_load(spark, lines, log_path, os.path.join(root, "raw"))


def raw_table_from_batches(spark: SparkSession, raw_root: str, log_path: str, target: str) -> DataFrame:
    """Everything loaded so far into one raw table.

    Only batches recorded in the load log count, so a batch folder left by a
    run that stopped before logging is never read (and is rewritten by the
    retry under a new batch id).
    """
    schema = raw_schema(RAW_COLUMNS[target]).add("batch", "string")
    batches = spark.read.schema("batch string").parquet(log_path).distinct()
    rows = spark.read.schema(schema).parquet(os.path.join(raw_root, target))
    return rows.join(batches, "batch", "left_semi").select(*RAW_COLUMNS[target])
