"""Streaming ingest of CSV feed lines into the shot table.

Feed files land in a folder as they are received. A Structured Streaming
query picks them up in micro-batches; each batch is parsed and validated
exactly like the batch parser, its versions are collapsed to the latest one
per id, and the result is appended to a per-batch version log beside a
quarantine of the invalid lines. The shot table is the stored base table with
every logged version upserted by id (merge on read), so reading it after any
prefix of batches gives the table as of those batches.

Why this survives a stop or a lost executor at any point:

* the query checkpoint records which files each batch consumed, so a restart
  resumes with the next unconsumed file and replays an unfinished batch with
  exactly the same files;
* a replayed batch may append its rows a second time, but every logged row
  carries its ``feed_file`` and ``line_no``; the upsert keeps one version per id
  by ``(received_at, line_no, feed_file)`` and the quarantine view keeps one row
  per ``(feed_file, line_no)``, so repeated appends change nothing.

Nothing is ever overwritten or deleted, and each batch writes only its own
rows: the cost of a batch grows with the batch, not with the table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from castlens import schema as S
from castlens.sources import feed

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

BATCH = "batch_id"


def _paths(state_dir: str) -> dict[str, str]:
    return {
        "checkpoint": posixpath.join(state_dir, "checkpoint"),
        "versions": posixpath.join(state_dir, "versions"),
        "quarantine": posixpath.join(state_dir, "quarantine"),
    }


def _apply_batch(paths: dict[str, str]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # Checked once and kept for both writes; a lost cached block is
        # recomputed from the micro-batch's own input.
        checked = feed.check_lines(feed.feed_data_lines(batch), feed.FEED_COLUMNS).persist()
        try:
            good, bad = feed.split_checked(checked, feed.FEED_COLUMNS)
            latest = feed.latest_versions(good)
            latest.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(paths["versions"])
            bad.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(paths["quarantine"])
        finally:
            checked.unpersist()

    return apply


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    state_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting feed line files found under ``source`` into ``state_dir``.

    ``source`` holds Parquet files of ``(feed_file, line_no, line, received_at)``.
    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps polling every ``processing_time``. Restarting with the
    same ``state_dir`` resumes from the checkpoint.
    """
    paths = _paths(state_dir)
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    writer = lines.writeStream.foreachBatch(_apply_batch(paths)).option("checkpointLocation", paths["checkpoint"])
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _logged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _version_schema() -> T.StructType:
    fields = [T.StructField(n, t) for n, t in S.SHOT_FIELDS]
    fields += [f for f in FEED_LINE_SCHEMA.fields if f.name != "line"]
    return T.StructType([*fields, T.StructField(BATCH, T.LongType())])


def ingested_table(spark: SparkSession, base: DataFrame, state_dir: str) -> DataFrame:
    """The shot table: ``base`` with every logged feed version upserted by id."""
    versions = _logged(spark, _paths(state_dir)["versions"], _version_schema())
    return feed.merge_versions(base, versions)


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every invalid feed line seen so far, once, with the reason it failed."""
    schema = T.StructType(
        [
            T.StructField("feed_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField(BATCH, T.LongType()),
        ]
    )
    logged = _logged(spark, _paths(state_dir)["quarantine"], schema)
    return logged.drop(BATCH).dropDuplicates(["feed_file", "line_no"])
