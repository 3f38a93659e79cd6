"""Projections, filters and cleaning steps.

All are narrow: they run inside the scan's stage and push their predicates and
column choices down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlens import schema as S
from castlens.functions import n_present


def drop_columns(df: DataFrame, cols: Sequence[str], missing_ok: bool = False) -> DataFrame:
    """Drop columns; unknown names raise unless ``missing_ok``."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown and not missing_ok:
        raise KeyError(f"no such columns: {unknown}")
    return df.drop(*[c for c in cols if c in df.columns])


def select_by_type(df: DataFrame, kind: str) -> list[str]:
    """Names of the numeric or the categorical (string) columns, in stored order."""
    if kind == "numeric":
        return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    if kind == "categorical":
        return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    raise ValueError("kind is 'numeric' or 'categorical'")


def range_condition(col: str, lower: float | None = None, upper: float | None = None) -> Column:
    """Strict one- or two-sided bounds; a null fails."""
    c = F.col(col)
    cond = c.isNotNull()
    if lower is not None:
        cond = cond & (c > F.lit(lower))
    if upper is not None:
        cond = cond & (c < F.lit(upper))
    return cond


def filter_range(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Rows strictly inside every ``(lower, upper)`` bound; nulls drop out."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & range_condition(c, lo, hi)
    return df.filter(cond)


def filter_missing(df: DataFrame, col: str, missing: bool = True) -> DataFrame:
    """Rows where ``col`` is (or is not) missing."""
    return df.filter(F.col(col).isNull() if missing else F.col(col).isNotNull())


def exclude_value(df: DataFrame, col: str, value: object) -> DataFrame:
    """Remove rows equal to ``value``; rows holding null are kept."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(value)))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Complete cases over ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def drop_sparse_rows(df: DataFrame, min_present: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove mostly-empty rows: those with fewer than ``min_present`` filled columns."""
    return df.filter(n_present(cols or df.columns) >= min_present)


def sparse_rows(df: DataFrame, min_present: int, cols: Sequence[str] | None = None,
                keep: Sequence[str] = (S.KEY, S.MOLD)) -> DataFrame:
    """The rows ``drop_sparse_rows`` removes, with their fill count ``n_present``."""
    counted = df.select(*keep, n_present(cols or df.columns).alias("n_present"))
    return counted.filter(F.col("n_present") < min_present)


def clean_for_analysis(df: DataFrame) -> DataFrame:
    """The analysis table: realistic upper die temperatures, complete studied columns.

    Keeps rows with both upper temperatures strictly below the fault level,
    drops ``upper_mold_temp3`` and rows missing a studied sensor or the label,
    and makes the label an integer.
    """
    limit = S.IMPOSSIBLE_UPPER_TEMP
    kept = filter_range(df, {"upper_mold_temp1": (None, limit), "upper_mold_temp2": (None, limit)})
    kept = drop_missing(drop_columns(kept, ["upper_mold_temp3"]), [*S.STUDIED_FEATURES, S.LABEL])
    return kept.withColumn(S.LABEL, F.col(S.LABEL).cast("int"))


def constant_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns holding at most one distinct non-null value, found in one aggregate.

    One row per such column: ``column``, ``value`` (the value as text, null
    when the column is all null) and ``n_non_null``.
    """
    cols = list(cols or df.columns)
    aggs = []
    for c in cols:
        aggs += [
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.count(c).alias(f"{c}__n"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__min").cast("string").alias("value"),
                F.col(f"{c}__n").alias("n_non_null"),
                (F.col(f"{c}__min").eqNullSafe(F.col(f"{c}__max"))).alias("single"),
            )
            for c in cols
        ]
    )
    out = wide.select(F.inline(rows))
    return out.filter("single").drop("single")
