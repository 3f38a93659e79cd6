"""One row per key, without moving the rows of keys that occur once."""

from __future__ import annotations

from pyspark.sql import functions as F

from castlens.sources.tables import unique_rows


def test_rows_of_single_keys_are_not_shuffled(spark):
    placed = spark.range(0, 2000, 1, 5).withColumn("part", F.spark_partition_id()).checkpoint()
    kept = unique_rows(placed)
    assert kept.count() == 2000
    assert kept.where(F.spark_partition_id() != F.col("part")).count() == 0


def test_one_row_per_repeated_or_missing_key(spark):
    keys = [None, None, 1, 1, 1, 2, -3, -3, *range(10, 500), *range(400, 500)]
    rows = spark.createDataFrame([(k, f"text {k}") for k in keys], "id long, text string")
    found = [(r.id, r.text) for r in unique_rows(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == {(k, f"text {k}") for k in keys}


def test_tasks_that_count_keys_grow_in_number_with_the_input(spark):
    kept = unique_rows(spark.range(0, 300, 1, 30).withColumn("text", F.lit("a")))
    assert "hashpartitioning(id" in (plan := kept._jdf.queryExecution().toString()) and ", 120), REPARTITION_BY_NUM" in plan
