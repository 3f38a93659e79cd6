"""Hand cases for quantile bins and rates by bin."""

from __future__ import annotations

from pyspark.sql import functions as F

from castlens.functions import percent, round_half_even
from castlens.operators import profiling


def _df(spark, values, name="v"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], f"{name} double")


def test_interpolated_quartiles(spark):
    d = profiling.describe(_df(spark, [1, 2, 3, 4]), ["v"]).collect()[0]
    assert (d["q1"], d["median"], d["q3"]) == (1.75, 2.5, 3.25)
    assert abs(d["std"] - 1.2909944487358056) < 1e-12


def test_rounding_is_half_even_on_binary_value(spark):
    row = spark.range(1).select(
        round_half_even(F.lit(3.125)).alias("a"), round_half_even(F.lit(1.015)).alias("b"), percent(F.lit(0.5)).alias("c")
    ).collect()[0]
    assert (row["a"], row["b"], row["c"]) == (3.12, 1.01, 50.0)
