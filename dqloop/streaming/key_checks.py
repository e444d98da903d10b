"""Duplicate, orphan and amount checks on landed records as they arrive.

A later record can change the state of an earlier one: it repeats its key, or
is the parent that it lacked.  So each micro-batch stores what its records say
about keys, and the checks join the landed records to all that is known of
their keys by then.  Slices are named by batch id, so that a batch replayed
after a stop counts once, and figures of files add up however batches cut them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dqloop.operators.key_counts import children, keyed, parents
from dqloop.operators.rules import Rule
from dqloop.sources import landing
from dqloop.sources.storage import latest_attempt, read_slices, settled, stage, write_attempt, write_slice
from dqloop.sources.tables import RAW_COLUMNS

WHERE = ("file_name", "line_number", "landed_at")
_WHERE = "file_name string, line_number bigint, landed_at timestamp_ntz"
CHILDREN = f"rule_id string, key string, amount decimal(38,0), {_WHERE}"
PARENTS = f"rule_id string, key string, least decimal(38,0), {_WHERE}"
FILES = "file_name string, target_table string, landed_at timestamp_ntz, lines bigint, h1 decimal(38,0), h2 decimal(38,0), records bigint"


def key_facts(loaded: DataFrame, landed: DataFrame) -> DataFrame:
    """All that is known of each rule's keys, as ``__rule``, ``__key`` and their figures.

    Both sides hold a key twice at most.  Grouping before the shuffle would
    merge next to nothing and fill a task's memory with keys, so rows are first
    dealt by key over all shuffle partitions.
    """
    known = loaded.unionByName(landed, allowMissingColumns=True).withColumnsRenamed({"rule_id": "__rule", "key": "__key"})
    partitions = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return known.repartition(partitions, "__rule", "__key").groupBy("__rule", "__key").agg(
        F.sum("rows").alias("rows"), F.min("least").alias("least"), F.max("loaded").alias("loaded"), F.min("since").alias("since")
    )


class KeyChecks:
    """Keyed checks over a stream of landed lines, stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str, rules: list[Rule]) -> None:
        self.spark, self.folder, self.rules = spark, folder, keyed(rules)

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def load(self, tables: dict[str, DataFrame]) -> None:
        """Stores what is known of keys from rows loaded before the stream; done once."""

        def known() -> DataFrame:
            own = children(tables, self.rules).groupBy("rule_id", "key").agg(F.count("*").alias("rows"))
            refs = parents(tables, self.rules).groupBy("rule_id", "key").agg(F.min("least").alias("least"), F.lit(True).alias("loaded"))
            return own.unionByName(refs, allowMissingColumns=True)

        stage(self.spark, self._path("loaded"), known)

    def start(self, lines: DataFrame, once: bool = True):
        """Starts the stream; progress is kept in the folder's ``checkpoint``."""

        def write(batch: DataFrame, batch_id: int) -> None:
            parsed = settled(landing.parse_lines(batch).where("well_formed").select("target_table", "fields", *WHERE), "stream-records")
            tables = {
                name: parsed.where(F.col("target_table") == name).select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)], *WHERE)
                for name, columns in RAW_COLUMNS.items()
            }
            records = parsed.groupBy("file_name").agg(F.count("*").alias("records"))
            files = landing.file_prints(batch).join(records, "file_name", "left").fillna(0, ["records"])
            for name, df in (("children", children(tables, self.rules, *WHERE)), ("parents", parents(tables, self.rules, *WHERE)), ("files", files)):
                write_slice(df, self._path(name), "batch", batch_id)

        writer = lines.writeStream.option("checkpointLocation", self._path("checkpoint")).foreachBatch(write)
        return (writer.trigger(availableNow=True) if once else writer).start()

    def _slices(self, name: str, schema: str) -> DataFrame:
        return read_slices(self.spark, self._path(name), StructType.fromDDL(schema), "batch", "bigint").drop("batch")

    def files(self) -> DataFrame:
        """Every file landed so far and whether it repeats an earlier one."""
        sums = [F.min("landed_at").alias("landed_at"), *[F.sum(c).alias(c) for c in ("lines", "h1", "h2", "records")]]
        files = self._slices("files", FILES).groupBy("file_name", "target_table").agg(*sums)
        content = ["target_table", "lines", "h1", "h2"]
        first = files.groupBy(*content).agg(F.min("landed_at").alias("first"))
        return files.join(first, content).withColumn("repeat", F.col("landed_at") > F.col("first"))

    def failing(self) -> DataFrame:
        """The failing records that the latest :meth:`results` wrote."""
        return self.spark.read.parquet(latest_attempt(self.spark, self._path("failing")))

    def judged(self) -> DataFrame:
        """Every landed record that a keyed rule could fail, with ``fails`` and ``late``.

        ``late`` marks a reference whose parents all landed after it.
        """
        skipped = settled(self.files().where("repeat").select("file_name"), "repeats")
        own = self._slices("children", CHILDREN).join(skipped, "file_name", "left_anti")
        refs = self._slices("parents", PARENTS).join(skipped, "file_name", "left_anti")
        loaded = self.spark.read.parquet(latest_attempt(self.spark, self._path("loaded")))
        landed = own.groupBy("rule_id", "key").agg(F.count("*").alias("rows")).unionByName(
            refs.groupBy("rule_id", "key").agg(F.min("least").alias("least"), F.min("landed_at").alias("since")), allowMissingColumns=True
        )
        same = (F.col("rule_id") == F.col("__rule")) & F.col("key").eqNullSafe(F.col("__key"))
        rows = own.join(settled(key_facts(loaded, landed), "key-facts"), same)
        kind = {k: F.col("rule_id").isin([r.rule_id for r in self.rules if r.check_kind == k]) for k in ("UNIQUE", "REFERENCES")}
        fails = (
            F.when(kind["UNIQUE"], F.col("rows") > 1)
            .when(kind["REFERENCES"], F.col("loaded").isNull() & F.col("since").isNull())
            .otherwise(F.coalesce(F.abs("least") != F.col("amount"), F.lit(False)))
        )
        late = kind["REFERENCES"] & F.col("loaded").isNull() & F.coalesce(F.col("since") > F.col("landed_at"), F.lit(False))
        return rows.select("rule_id", "key", *WHERE, fails.alias("fails"), late.alias("late"))

    def results(self) -> DataFrame:
        """Per rule the landed records, those that fail, and references whose parent came late.

        Failing records are written with their file and line number, see :meth:`failing`.
        """
        judged = settled(self.judged(), "judged")
        write_attempt(judged.where("fails").select("rule_id", "key", *WHERE), self._path("failing"))
        counts = judged.groupBy("rule_id").agg(F.count_if("fails").alias("affected_rows"), F.count_if("late").alias("resolved_late"))
        records = self.files().where("NOT repeat").groupBy("target_table").agg(F.sum("records").alias("records"))
        meta = self.spark.createDataFrame([(r.rule_id, r.issue_type, r.source_table) for r in self.rules], "rule_id string, issue_type string, target_table string")
        found = meta.join(records, "target_table", "left").join(counts, "rule_id", "left")
        return found.select("rule_id", "issue_type", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "affected_rows", "resolved_late")])
