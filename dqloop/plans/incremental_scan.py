"""The quality scan brought up to date with new files, without reading old rows again."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqloop.operators import detect
from dqloop.operators.key_counts import BEFORE, KEY_COUNTS, failure_changes, key_counts
from dqloop.operators.rules import Rule, rule_failure
from dqloop.plans.context import AS_OF, load_inputs
from dqloop.sources import landing
from dqloop.sources.storage import complete_attempts, new_attempt, new_work_dir, settled, write_table
from dqloop.sources.tables import RAW_COLUMNS, table_path

REPORT = "month date, rule_id string, issue_type string, affected_rows bigint, total_rows bigint"
TOTALS = "source_table string, rule_id string, affected_rows bigint"


class IncrementalScan:
    """A folder with what each scan leaves for the next one.

    A scan adds its own ``figures`` (per key, see
    :mod:`dqloop.operators.key_counts`) and writes anew the ``totals`` per rule,
    the ``report`` per month and last the ``files`` seen, which completes it.
    All but the figures are small.  One that stops leaves the scan before it in force.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: list[Rule], as_of: dt.date = AS_OF) -> None:
        self.spark, self.folder, self.rules, self.as_of = spark, folder, rules, as_of

    def _read(self, name: str, schema: str, every: bool = False) -> DataFrame:
        done = complete_attempts(self.spark, self.folder, "files")
        paths = [os.path.join(d, name) for d in (done if every else done[-1:])]
        return self.spark.read.schema(schema).parquet(*paths)

    def started(self) -> bool:
        return bool(complete_attempts(self.spark, self.folder, "files"))

    def report(self) -> DataFrame:
        return self._read("report", REPORT)

    def _write(self, folder: str, totals: DataFrame, report: DataFrame, files: DataFrame) -> None:
        for name, df in (("totals", totals), ("report", report), ("files", files)):
            write_table(df, os.path.join(folder, name))

    def load(self, tables: dict[str, DataFrame]) -> None:
        """The first scan, of whole tables."""
        folder = new_attempt(self.folder)
        dated = {name: df.withColumn("__period", F.lit(BEFORE)) for name, df in tables.items()}
        write_table(key_counts(dated, self.rules, "__period"), os.path.join(folder, "figures"))
        empty = [self.spark.createDataFrame([], schema) for schema in (REPORT, landing.SEEN_FILE)]
        self._write(folder, detect.scan_counts(tables, self.rules, self.as_of), *empty)

    def _alone(self, tables: dict[str, DataFrame]) -> Counter:
        """Per month, rows of each table (rule None) and those failing each rule that looks at one row."""
        found = Counter()
        for source, df in tables.items():
            local = [r for r in self.rules if r.source_table == source and r.row_local]
            counts = [F.count("*").alias("rows"), *[F.count_if(rule_failure(r, self.as_of)).alias(r.rule_id) for r in local]]
            for row in df.groupBy("__period").agg(*counts).collect():  # one row per month
                found[source, None, row["__period"]] = row["rows"]
                found.update({(source, r.rule_id, row["__period"]): row[r.rule_id] for r in local})
        return found

    def add(self, lines: DataFrame) -> None:
        """Scans the files of ``lines`` not seen before, but for repeats of earlier ones."""
        seen = self._read("files", landing.SEEN_FILE)
        new = settled(landing.unseen_files(lines, seen), "new-files")
        months = sorted(r[0] for r in new.select(F.trunc(F.to_date("landed_at"), "month")).distinct().collect())
        if not months:
            return
        folder = new_attempt(self.folder)
        parsed = landing.parse_lines(lines.join(new.where("NOT repeat").select("file_name"), "file_name", "left_semi")).where("well_formed")
        records = settled(parsed.select("target_table", "fields", F.trunc(F.to_date("landed_at"), "month").alias("__period")), "new-records")
        tables = {
            name: records.where(F.col("target_table") == name).select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)], "__period")
            for name, columns in RAW_COLUMNS.items()
        }
        write_table(key_counts(tables, self.rules, "__period"), os.path.join(folder, "figures"))
        keys = self.spark.read.schema(KEY_COUNTS).parquet(os.path.join(folder, "figures"))

        source_of = {r.rule_id: r.source_table for r in self.rules}
        changes = self._alone(tables)
        for r in failure_changes(self._read("figures", KEY_COUNTS, every=True), keys, tables, self.rules).collect():  # one row per rule and month
            changes[source_of[r.rule_id], r.rule_id, r.period] += r.change
        totals = Counter({(r.source_table, r.rule_id): r.affected_rows for r in self._read("totals", TOTALS).collect()})
        report = []
        for month in months:
            for source, rule_id in totals:
                totals[source, rule_id] += changes[source, rule_id, month]
            report += [
                (month, r.rule_id, r.issue_type, totals[r.source_table, r.rule_id], totals[r.source_table, None])
                for r in self.rules if totals[r.source_table, r.rule_id]
            ]
        earlier = self.report().where(~F.col("month").isin(months))
        totals = self.spark.createDataFrame([(*key, n) for key, n in totals.items()], TOTALS)
        self._write(folder, totals, earlier.unionByName(self.spark.createDataFrame(report, REPORT)), seen.unionByName(new))


def incremental_quality_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing rows of every rule by the end of each month in which files landed.

    The raw tables are the first load.  With the ``out_dir`` of an earlier call
    only files that landed since are read.
    """
    inp = load_inputs(spark, base_dir)
    scan = IncrementalScan(spark, out_dir or new_work_dir(spark, "incremental-scan"), inp.rules, inp.as_of)
    if not scan.started():
        scan.load(inp.tables)
    scan.add(landing.read_landed(spark, table_path(base_dir, "landed_lines")))
    return scan.report()
