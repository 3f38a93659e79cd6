"""CSV reports: result tables written with a header, missing values as empty fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a (small) result table as CSV with a header; nulls become empty fields.

    Reports have one row per feature or group, so one output file is the
    natural form; pass ``single_file=False`` for large tables.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True).option("nullValue", "").option("emptyValue", "")
     .option("encoding", "UTF-8").csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report back with its declared schema; empty fields are nulls."""
    return spark.read.schema(schema).option("header", True).option("nullValue", "").option("mode", "FAILFAST").csv(path)
