"""Current records of the landing zone: the latest version of every key.

The state is one row per target table and key: its latest record and how many
there were.  States of any batches merge into one by the same maximum and sum,
so new files are reduced on their own and then merged with what is stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqloop.sources import landing
from dqloop.sources.storage import complete_attempts, new_attempt, new_work_dir, write_table
from dqloop.sources.tables import RAW_COLUMNS, table_path

STATE = (
    "target_table string, record_key string, "
    "latest struct<landed_at: timestamp_ntz, file_name: string, line_number: bigint, fields: array<string>>, versions bigint"
)


def record_versions(records: DataFrame) -> DataFrame:
    """The state of some parsed records; those with a NULL key take no part.

    The latest landing time wins, ties go to the greatest file name, then line number.
    """
    latest = F.struct("landed_at", "file_name", "line_number", "fields")
    keyed = records.select("target_table", F.get("fields", F.lit(0)).alias("record_key"), latest.alias("latest"), F.lit(1).cast("bigint").alias("versions"))
    return merge_versions(keyed.where("record_key IS NOT NULL"))


def merge_versions(states: DataFrame) -> DataFrame:
    """One state of several, stacked."""
    return states.groupBy("target_table", "record_key").agg(F.max("latest").alias("latest"), F.sum("versions").alias("versions"))


class CurrentRecords:
    """A folder that holds current records and is brought up to date file by file.

    Every merge writes a new version: ``state``, one table per target under
    ``tables``, records without a key under ``keyless``, and last the ``files``
    seen so far, which completes it.  A merge that stops leaves the version
    before it in force, and is repeated from there.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _read(self, name: str, schema: str) -> DataFrame:
        versions = complete_attempts(self.spark, self.folder, "files")
        return self.spark.read.schema(schema).parquet(os.path.join(versions[-1], name)) if versions else self.spark.createDataFrame([], schema)

    def files(self) -> DataFrame:
        return self._read("files", landing.SEEN_FILE)

    def state(self) -> DataFrame:
        return self._read("state", STATE)

    def table(self, target: str) -> DataFrame:
        """The current records of a target, with its columns."""
        return self._read(os.path.join("tables", target), ", ".join(f"`{c}` string" for c in RAW_COLUMNS[target]))

    def keyless(self) -> DataFrame:
        """Records whose key is missing."""
        return self._read("keyless", "target_table string, file_name string, line_number bigint, fields array<string>")

    def merge(self, lines: DataFrame) -> None:
        """Takes in the files of ``lines`` not seen before, but for repeats of earlier ones."""
        version = new_attempt(self.folder)
        seen = self.files()
        write_table(landing.unseen_files(lines, seen), os.path.join(version, "new_files"))
        new = self.spark.read.schema(landing.SEEN_FILE).parquet(os.path.join(version, "new_files"))
        if new.isEmpty():
            return
        records = landing.parse_lines(lines.join(new.where("NOT repeat").select("file_name"), "file_name", "left_semi")).where("well_formed")
        state = merge_versions(self.state().unionByName(record_versions(records)))
        write_table(state, os.path.join(version, "state"))
        state = self.spark.read.schema(STATE).parquet(os.path.join(version, "state"))
        for target, columns in RAW_COLUMNS.items():
            current = state.where(F.col("target_table") == target)
            write_table(current.select(*[F.get("latest.fields", F.lit(i)).alias(c) for i, c in enumerate(columns)]), os.path.join(version, "tables", target))
        aside = records.where(F.get("fields", F.lit(0)).isNull()).select("target_table", "file_name", "line_number", "fields")
        write_table(self.keyless().unionByName(aside), os.path.join(version, "keyless"))
        write_table(seen.unionByName(new), os.path.join(version, "files"))


def landed_record_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current version of every landed record, and how many versions there were.

    With the ``out_dir`` of an earlier call only files that landed since are read.
    """
    current = CurrentRecords(spark, out_dir or new_work_dir(spark, "current-records"))
    current.merge(landing.read_landed(spark, table_path(base_dir, "landed_lines")))
    return current.state().select("target_table", "record_key", "latest.file_name", "latest.line_number", "versions")
