"""Reading stored shot tables and locating the shared work folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens import schema as S

#: Keys are told apart by so many hash classes when repeated ones are looked for.
KEY_CLASSES = 1 << 28


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def unique_rows(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Keep one row per key.

    Export copies of a shot are equal in every column, so which copy survives
    does not matter. Only the keys of all rows are shuffled, to as many tasks as
    the input's size asks for: small as they are, Spark would otherwise give
    each task more keys the more there are. Whole rows are shuffled only where a
    repeated key has the same hash class. The classes are sent to all tasks as
    bits of at most ``KEY_CLASSES / 64`` numbers, however many keys repeat.
    """
    hashed = F.pmod(F.xxhash64(key), F.lit(KEY_CLASSES))
    word, bit = F.shiftright(hashed, 6).cast("int"), hashed.bitwiseAND(F.lit(63)).cast("int")
    keys = df.select(key)
    counted = keys.repartition(4 * keys.rdd.getNumPartitions(), key).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    set_bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__bits")
    repeated = counted.where("__n > 1").groupBy(word.alias("__word")).agg(set_bits)
    classed = df.withColumns({"__word": word, "__bit": bit}).join(F.broadcast(repeated), "__word", "left")
    again = F.coalesce(F.call_function("bit_get", "__bits", "__bit") == 1, F.lit(False))
    once, copies = classed.where(~again).select(*df.columns), classed.where(again).select(*df.columns)
    return once.unionByName(copies.dropDuplicates([key]))


def shots(spark: SparkSession, tables_dir: str, name: str = "casting_shots") -> DataFrame:
    """The shot table with repeated ids counted once."""
    return unique_rows(read_table(spark, tables_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Everything this library writes (tables, models, stream checkpoints) goes
    below it, so executors on any host can read it back.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the work folder for one run of one job."""
    return posixpath.join(work_dir(spark), "castlens", purpose, uuid.uuid4().hex)
