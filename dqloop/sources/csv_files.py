"""Raw CSV files read into all-string tables.

Files have one header line, comma separators, optional double quotes and
padding spaces.  Every column is read as text so that bad values still load.
Records with the wrong number of fields are set aside through Spark's corrupt
record column rather than dropped silently; the parse is written once before
any check reads it, because a lazily re-parsed file can yield different rows
depending on which columns a later query prunes to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from dqloop.functions.values import normalize_frame
from dqloop.sources.storage import read_back, write_table
from dqloop.sources.tables import raw_schema

CORRUPT = "_corrupt_record"


def read_raw_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Parse CSV files positionally into ``columns`` plus ``_corrupt_record``."""
    schema = raw_schema(columns).add(StructField(CORRUPT, StringType(), True))
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("enforceSchema", True)
        .csv(path)
    )


def load_raw_csv(spark: SparkSession, path: str, columns: tuple[str, ...], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse once, store, and return (normalized records, rejected lines)."""
    parsed = read_raw_csv(spark, path, columns).withColumn("_source_file", F.input_file_name())
    stored_path = os.path.join(out_dir, "_parsed")
    write_table(parsed, stored_path)
    stored = read_back(spark, stored_path, parsed.schema)
    records = normalize_frame(stored.where(F.col(CORRUPT).isNull()).select(*[F.col(f"`{c}`") for c in columns]))
    rejected = stored.where(F.col(CORRUPT).isNotNull()).select("_source_file", F.col(CORRUPT).alias("line"))
    return records, rejected
