"""Long-form reshaping so one pass serves many features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    features: Sequence[str],
    ids: Sequence[str] = (),
    feature_col: str = "feature",
    value_col: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """One row per (input row, feature) holding the feature's value cast to ``value_type``.

    This is a narrow ``Expand``: no shuffle, and every later aggregate keyed by
    ``feature`` computes all features in the same pass.
    """
    cast = df.select(*ids, *[F.col(f).cast(value_type).alias(f) for f in features])
    return cast.unpivot(list(ids), list(features), feature_col, value_col)
