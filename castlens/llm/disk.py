"""Disk space of jobs that run in many steps."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from castlens.sources.tables import new_output_dir


def free_shuffle_files(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files that no table in use refers to any more.

    Spark does so whenever the driver collects its garbage. In a job of a few large steps that can be
    long after the files have become useless, so such a job asks for it between its steps.
    """
    gc.collect()
    # The first collection lets go of tables, the second of the shuffles that only they referred to.
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def stored(table: DataFrame) -> DataFrame:
    """The table, written below the shared work folder and read back.

    Like a checkpoint it cuts the lineage and outlives lost executors. It is stored by columns, so it
    takes less room, and later steps read only the columns they use.
    """
    path = new_output_dir(table.sparkSession, "steps")
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
