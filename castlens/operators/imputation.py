"""Gap filling: interpolation by row position, group medians, means and modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlens.operators import scan
from castlens.operators.ranking import exact_quantiles


def interpolate(
    df: DataFrame,
    col: str,
    by: Sequence[str],
    order_by: Sequence[str],
    out: str,
    blocks: scan.Blocks,
) -> DataFrame:
    """Linear interpolation by row position within each group.

    A null between two known values gets ``v0 + (v1 - v0)·(p - p0)/(p1 - p0)``
    with ``p`` the row's position; nulls after the last known value repeat it;
    nulls before the first known value stay null.
    """
    positioned = scan.row_position(df, by, order_by, blocks, "__pos")
    near = scan.nearest_known(positioned, by, order_by, col, ["__pos"], blocks, "__b", "__a")
    p, p0, v0 = F.col("__pos"), F.col("__b.__pos"), F.col(f"__b.{col}")
    p1, v1 = F.col("__a.__pos"), F.col(f"__a.{col}")
    between = v0 + (v1 - v0) * (p - p0).cast("double") / (p1 - p0).cast("double")
    value = (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(F.col("__b").isNotNull() & F.col("__a").isNotNull(), between)
        .when(F.col("__b").isNotNull(), v0)
    )
    return near.withColumn(out, value).drop("__pos", "__b", "__a")


def group_median(df: DataFrame, col: str, by: Sequence[str], name: str = "median") -> DataFrame:
    """Exact median of ``col`` per group (mean of the two middle values for an even count).

    Interpolated values are nearly all distinct, so no task gathers those of a whole group.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("__count"))
    return exact_quantiles(counts, by, col, [0.5], "__count").select(*by, F.get("quantiles", F.lit(0)).alias(name))


def fill_group_median(df: DataFrame, col: str, by: Sequence[str], out: str | None = None) -> DataFrame:
    """Fill nulls with the exact median of the same group; an all-null group stays null."""
    out = out or col
    med = group_median(df, col, by, "__median")
    joined = df.join(med, list(by), "left")
    return joined.withColumn(out, F.coalesce(F.col(col), F.col("__median"))).drop("__median")


def fill_gaps(
    df: DataFrame, col: str, by: Sequence[str], order_by: Sequence[str], blocks: scan.Blocks, out: str | None = None
) -> DataFrame:
    """Interpolate within each group, then fill what is left with the group's median of
    the interpolated values.

    The interpolated rows are stored once, as finding the median reads them several times.
    """
    out = out or f"{col}_filled"
    interp = interpolate(df, col, by, order_by, "__interp", blocks).checkpoint()
    filled = fill_group_median(interp, "__interp", by, out)
    return filled.drop("__interp")


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding the mean of each column over its non-null values."""
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column mean; columns become doubles."""
    means = column_means(df, cols).select(*[F.col(c).alias(f"__m_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(means))
    filled = joined.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"__m_{c}")) for c in cols})
    return filled.drop(*[f"__m_{c}" for c in cols])


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the most frequent non-null value of each column; ties go to the smallest."""
    return df.agg(*[F.mode(F.col(c), deterministic=True).alias(c) for c in cols])


def fill_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's most frequent value."""
    modes = column_modes(df, cols).select(*[F.col(c).alias(f"__m_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(modes))
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"__m_{c}")) for c in cols})
    return filled.drop(*[f"__m_{c}" for c in cols])


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill nulls with fixed values, such as a category of its own."""
    return df.fillna(values)
