"""Inputs shared by the jobs: normalized raw tables, the rule pack, the as-of date."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dqloop.operators.detect import rules_frame, scan_counts
from dqloop.operators.rules import Rule, rules_from_frame, tables_in_rule_order
from dqloop.sources.storage import materialize, new_work_dir
from dqloop.sources.tables import read_raw_tables, read_table

# Reference date for "future" checks used by the bundled jobs.
AS_OF = dt.date(2026, 8, 1)


@dataclass
class Inputs:
    spark: SparkSession
    base_dir: str
    tables: dict[str, DataFrame]
    rules: list[Rule]
    as_of: dt.date
    run_id: str
    _meta: DataFrame | None = field(default=None, repr=False)
    _stats: DataFrame | None = field(default=None, repr=False)

    @property
    def meta(self) -> DataFrame:
        if self._meta is None:
            self._meta = rules_frame(self.spark, self.rules)
        return self._meta

    @property
    def names(self) -> list[str]:
        """Reported names of the monitored tables, in rule order."""
        return [name for name, _ in tables_in_rule_order(self.rules)]

    @property
    def source_of(self) -> dict[str, str]:
        return {name: src for name, src in tables_in_rule_order(self.rules)}

    def stats(self) -> DataFrame:
        """Per-rule failing-row counts and row counts, computed once per run.

        The result has one row per rule and table; it is written to the
        shared work folder and read back, so the scans behind it run once
        however many reports read it.
        """
        if self._stats is None:
            path = os.path.join(new_work_dir(self.spark, "scan-stats"), "stats")
            self._stats = materialize(self.spark, scan_counts(self.tables, self.rules, self.as_of), path)
        return self._stats


def run_id_for(base_dir: str, as_of: dt.date) -> str:
    """A run id that is the same whenever the same inputs are scanned."""
    return hashlib.sha256(f"{base_dir.rstrip('/')}|{as_of.isoformat()}".encode()).hexdigest()[:16]


def load_inputs(
    spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, tables: dict[str, DataFrame] | None = None, run_id: str | None = None
) -> Inputs:
    """Read the raw tables (normalized) and the rule pack from ``base_dir``.

    Without a ``run_id`` the folder and the date name the run.
    """
    rules = rules_from_frame(read_table(spark, base_dir, "dq_rules"))
    if tables is None:
        tables = read_raw_tables(spark, base_dir)
    return Inputs(spark, base_dir, tables, rules, as_of, run_id or run_id_for(base_dir, as_of))
