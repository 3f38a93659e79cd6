"""The numbers behind distribution plots: histograms, densities, box and violin
statistics, cumulative distributions and joint grids.

Inputs are long tables ``(*by, feature, value)``. Everything starts from a
frequency table (one row per distinct value and group), so a hot group costs
no more than its distinct values. Small per-group tables (ranges, grids,
fences) are broadcast: their size is the number of groups times a fixed
number of points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlens.operators.ranking import running_counts

SQRT_2PI = math.sqrt(2.0 * math.pi)


def frequencies(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Rows ``(*by, value, n)`` over non-null values."""
    return long.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))


def value_ranges(freq: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Per group: min and max of the values, and the row count."""
    return freq.groupBy(*by).agg(F.min(value).alias("vmin"), F.max(value).alias("vmax"), F.sum("n").alias("total"))


def _edges(vmin: Column, vmax: Column) -> tuple[Column, Column]:
    """Range ends, a zero range widened by 0.5 each way."""
    same = vmin == vmax
    return F.when(same, vmin - 0.5).otherwise(vmin), F.when(same, vmax + 0.5).otherwise(vmax)


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of ``v`` among ``bins`` equal-width bins over ``[lo, hi]``: left-closed, the last
    closed on both sides. The first guess is checked against the computed edges so a
    value on an edge always lands in the bin that starts there."""
    width = (hi - lo) / bins
    guess = F.floor((v - lo) / width)
    lower_edge = lo + guess * width
    upper_edge = lo + (guess + 1) * width
    fixed = F.when(v < lower_edge, guess - 1).when(v >= upper_edge, guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int")


def equal_width_histogram(
    long: DataFrame, bins: int, by: Sequence[str] = ("feature",), range_by: Sequence[str] | None = None
) -> DataFrame:
    """Counts in ``bins`` equal-width bins, empty bins kept: ``(*by, bin, lo, hi, n)``.

    ``range_by`` (a prefix of ``by``) chooses the groups that share bin edges;
    by default each group of ``by`` has its own.
    """
    by = list(by)
    range_by = list(range_by if range_by is not None else by)
    freq = frequencies(long, by)
    ranges = value_ranges(freq, range_by)
    lo, hi = _edges(F.col("vmin"), F.col("vmax"))
    ranges = ranges.select(*range_by, lo.alias("lo0"), hi.alias("hi0"))
    binned = freq.join(F.broadcast(ranges), range_by).withColumn(
        "bin", equal_width_bin(F.col("value"), F.col("lo0"), F.col("hi0"), bins)
    )
    counts = binned.groupBy(*by, "bin").agg(F.sum("n").alias("n"))
    groups = freq.select(*by).distinct().join(F.broadcast(ranges), range_by)
    grid = groups.select(*by, "lo0", "hi0", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi0") - F.col("lo0")) / bins
    grid = grid.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo0") + F.col("bin") * width).alias("lo"),
        (F.col("lo0") + (F.col("bin") + 1) * width).alias("hi"),
    )
    return grid.join(counts, [*by, "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def density_histogram(long: DataFrame, bins: int, feature: str, by: Sequence[str]) -> DataFrame:
    """Equal-width bins shared by all classes of a feature; each class integrates to one."""
    hist = equal_width_histogram(long, bins, [feature, *by], range_by=[feature])
    totals = Window.partitionBy(feature, *by)
    return hist.withColumn(
        "density", F.col("n") / (F.sum("n").over(totals) * (F.col("hi") - F.col("lo")))
    )


def group_moments(freq: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: n, mean, sample std, min, max and interpolated quartiles."""
    v, n = F.col("value"), F.col("n")
    first = freq.groupBy(*by).agg(
        F.sum(n).alias("cnt"),
        (F.sum(v * n) / F.sum(n)).alias("mean"),
        F.min(v).alias("vmin"),
        F.max(v).alias("vmax"),
        F.percentile(v, [0.25, 0.5, 0.75], n).alias("q"),
    )
    ss = freq.join(first.select(*by, "mean"), list(by)).groupBy(*by).agg(
        F.sum(F.pow(v - F.col("mean"), 2) * n).alias("ss")
    )
    out = first.join(ss, list(by))
    return out.select(
        *by,
        "cnt",
        "mean",
        F.when(F.col("cnt") >= 2, F.sqrt(F.col("ss") / (F.col("cnt") - 1))).alias("std"),
        "vmin",
        "vmax",
        F.get(F.col("q"), 0).alias("q1"),
        F.get(F.col("q"), 1).alias("median"),
        F.get(F.col("q"), 2).alias("q3"),
    )


def kde(
    long: DataFrame, by: Sequence[str], points: int = 200, cut: float = 3.0, keep: Sequence[str] = ()
) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth ``h = s·n^(-1/5)`` with ``s`` the sample standard deviation; the
    grid runs from ``min - cut·h`` to ``max + cut·h``. Groups with fewer than two
    values or no spread are skipped. Each distinct value contributes to every
    grid point of its group: the grid (groups × points rows) is broadcast to
    the distributed value counts and the sums are pre-aggregated per task.
    """
    by = list(by)
    freq = frequencies(long, by)
    m = group_moments(freq, by).filter((F.col("cnt") >= 2) & (F.col("std") > 0))
    m = m.withColumn("h", F.col("std") * F.pow(F.col("cnt").cast("double"), -0.2))
    start = F.col("vmin") - F.lit(cut) * F.col("h")
    stop = F.col("vmax") + F.lit(cut) * F.col("h")
    grid = m.select(
        *by, "cnt", "h", *keep, start.alias("g0"), stop.alias("g1"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn("x", F.col("g0") + F.col("point") * ((F.col("g1") - F.col("g0")) / (points - 1)))
    grid = grid.withColumn("x", F.when(F.col("point") == points - 1, F.col("g1")).otherwise(F.col("x")))
    terms = freq.join(F.broadcast(grid.select(*by, "point", "x", "h")), by)
    z = (F.col("x") - F.col("value")) / F.col("h")
    sums = terms.groupBy(*by, "point").agg(F.sum(F.exp(-0.5 * z * z) * F.col("n")).alias("s"))
    out = grid.join(sums, [*by, "point"])
    return out.select(
        *by,
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("s") / (F.col("cnt") * F.col("h") * F.lit(SQRT_2PI))).alias("density"),
        *keep,
    )


def box_stats(long: DataFrame, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest observed values within ``k``·IQR, outlier count."""
    by = list(by)
    freq = frequencies(long, by)
    m = group_moments(freq, by)
    iqr = F.col("q3") - F.col("q1")
    fences = m.select(*by, "cnt", "q1", "median", "q3", (F.col("q1") - k * iqr).alias("lf"), (F.col("q3") + k * iqr).alias("uf"))
    v = F.col("value")
    inside = (v >= F.col("lf")) & (v <= F.col("uf"))
    agg = freq.join(F.broadcast(fences.select(*by, "lf", "uf")), by).groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("n")).otherwise(0)).alias("n_outliers"),
    )
    out = fences.join(agg, by)
    return out.select(
        *by, F.col("cnt").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def violin_stats(long: DataFrame, by: Sequence[str], points: int = 100) -> DataFrame:
    """Density clipped to the data range on ``points`` points, with the group quartiles."""
    by = list(by)
    dens = kde(long, by, points=points, cut=0.0)
    q = group_moments(frequencies(long, by), by).select(*by, "q1", "median", "q3")
    return dens.join(q, by)


def ecdf(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """Share of each group at or below each of its distinct values."""
    summed = running_counts(frequencies(long, by), by, "value")
    return summed.select(*by, "value", F.col("upto").cast("bigint").alias("n_le"), (F.col("upto") / F.col("total")).alias("share"))


def joint_grid(df: DataFrame, x: str, y: str, means: Sequence[str], by: Sequence[str], bins: int = 20) -> DataFrame:
    """Cell counts and centroids of a 2-D equal-width grid over ``x`` and ``y`` per group.

    Edges come from the ranges over all rows, so cells line up across groups.
    """
    r = df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"))
    x0, x1 = _edges(F.col("x0"), F.col("x1"))
    y0, y1 = _edges(F.col("y0"), F.col("y1"))
    r = r.select(x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1"))
    cells = df.crossJoin(F.broadcast(r)).withColumns(
        {
            "bx": equal_width_bin(F.col(x), F.col("x0"), F.col("x1"), bins),
            "by": equal_width_bin(F.col(y), F.col("y0"), F.col("y1"), bins),
        }
    )
    return cells.groupBy(*by, "bx", "by").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{i + 1}") for i, c in enumerate(means)]
    )


def auto_bin_width(n: Column, vmin: Column, vmax: Column, q1: Column, q3: Column) -> Column:
    """NumPy's automatic bin width: the smaller of Freedman–Diaconis (floored at half the
    square-root rule) and Sturges."""
    rng = vmax - vmin
    fd = 2.0 * (q3 - q1) * F.pow(n.cast("double"), -1.0 / 3.0)
    sqrt_rule = rng / F.sqrt(n.cast("double"))
    sturges = rng / (F.log2(n.cast("double")) + 1.0)
    return F.least(F.greatest(fd, sqrt_rule / 2.0), sturges)
