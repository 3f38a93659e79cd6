"""Feature and model invariants: fills, encodings, scaling, training, scoring, what-if."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from castlens import schema as S
from castlens.operators import imputation


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["b", "a", "b", "a", "c", None])], "id long, x string")
    out = imputation.fill_mode(df, ["x"]).filter(F.col("id") == 5).collect()[0]
    assert out["x"] == "a"
