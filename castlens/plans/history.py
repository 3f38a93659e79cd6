"""Every version of each shot, with the time in which it was valid."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlens import schema as S
from castlens.plans.feed import write_parsed_feed
from castlens.sources.tables import new_output_dir, shots


def version_history(base: DataFrame, feed: DataFrame) -> DataFrame:
    """The versions of each shot: its row in ``base``, then its ``feed`` rows by the time of receipt.

    Of rows received at the same time, the one with the largest line number counts, then the one of the
    last file. A version equal to the one before it is left out. ``valid_from`` is null for a row of
    ``base``, and ``valid_to`` for the latest version. A shot's versions, one for each export that holds
    it, are sorted in one task, which may spill them.
    """
    state = F.struct(*S.SHOT_COLUMNS)
    received = feed.groupBy(S.KEY, F.col("received_at").alias("valid_from")).agg(
        F.max_by(state, F.struct("line_no", "feed_file")).alias("state")
    )
    stored = base.select(S.KEY, F.lit(None).cast("timestamp_ntz").alias("valid_from"), state.alias("state"))
    order = Window.partitionBy(S.KEY).orderBy(F.asc_nulls_first("valid_from"))
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(order))
    versions = stored.unionByName(received).withColumn("changed", changed).where("changed")
    return versions.withColumns(
        {"version": F.row_number().over(order), "valid_to": F.lead("valid_from").over(order)}
    ).select("state.*", "version", "valid_from", "valid_to")


def shot_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of each stored or exported shot, so that past reports can be made again.

    The history and the rejected feed lines are written to the work folder.
    """
    out_dir = new_output_dir(spark, "history")
    rows, _ = write_parsed_feed(spark, tables_dir, out_dir)
    path = posixpath.join(out_dir, "versions")
    version_history(shots(spark, tables_dir), rows).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
