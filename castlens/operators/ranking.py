"""Running totals over the sorted values of a group that no single task has to hold.

A frequency table can have very many distinct values in one group. Its values are cut into ranges
at edges taken from a sketch of the data. The totals of the ranges, a bounded number of rows per
group, are carried over the ranges before it, and each range is then summed on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values per group.
RANGES = 128
#: Up to so many groups, their edges are sent to all tasks: 1 kB each.
_SENT_GROUPS = 10_000


def _ranges(counts: DataFrame, by: list[str], value: str, n: str, ranges: int) -> tuple[DataFrame, DataFrame]:
    """The table with the number of each value's range, and per range the rows before it and in all."""
    probs = [i / ranges for i in range(1, ranges)]
    # Stored, so that both uses of the edges see the same ones.
    edges = counts.groupBy(*by).agg(F.array_distinct(F.percentile_approx(value, probs, 20 * ranges)).alias("__edges")).checkpoint()
    below = F.aggregate("__edges", F.lit(0), lambda found, edge: found + (edge < F.col(value)).cast("int"))
    few = edges.limit(_SENT_GROUPS + 1).count() <= _SENT_GROUPS
    sent = F.broadcast(edges) if few else edges
    placed = (counts.join(sent, by) if by else counts.crossJoin(sent)).withColumn("__range", below).drop("__edges")
    whole, before = Window.partitionBy(*by), Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*by, "__range").agg(F.sum(n).alias("__n")).select(
        *by, "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"), F.sum("__n").over(whole).alias("total")
    )
    return placed, totals


def running_counts(counts: DataFrame, by: Sequence[str], value: str, n: str = "n", ranges: int = RANGES) -> DataFrame:
    """Add ``upto``, the sum of ``n`` over the group's values up to this one, and ``total``, over all.

    ``counts`` has one row per group and distinct, non-null value.
    """
    by = list(by)
    placed, totals = _ranges(counts, by, value, n, ranges)
    run = Window.partitionBy(*by, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("__upto", F.sum(n).over(run)).join(totals, [*by, "__range"])
    return summed.withColumn("upto", F.col("__before") + F.col("__upto")).drop("__range", "__before", "__upto")


def exact_quantiles(counts: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], n: str = "n", ranges: int = RANGES) -> DataFrame:
    """Linearly interpolated quantiles per group, as one array column ``quantiles``.

    ``counts`` has one row per group and distinct, non-null value. Only the ranges that hold a wanted
    position are sorted. Probability ``p`` stands for position ``(total - 1) * p``; a position that
    misses a whole number by a rounding error only gives that value as stored.
    """
    by = list(by)
    placed, totals = _ranges(counts, by, value, n, ranges)
    place = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]))
    ends = placed.groupBy(*by, "__range").agg(F.sum(n).alias("__in")).join(totals, [*by, "__range"])
    x = F.col("x")
    wanted = ends.select("*", place.alias("q")).withColumn("x", (F.col("total") - 1) * F.col("q.p"))
    wanted = wanted.withColumn("x", F.when(F.abs(x - F.round(x)) <= x * 2.0**-50, F.round(x)).otherwise(x))
    wanted = wanted.select(*by, "__range", "__before", "__in", "q.i", "x", F.explode(F.array_distinct(F.array(F.floor("x"), F.ceil("x")))).alias("at"))
    wanted = wanted.where("at >= __before AND at < __before + __in")
    run = Window.partitionBy(*by, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    needed = placed.join(wanted.select(*by, "__range").distinct(), [*by, "__range"], "left_semi").withColumn("__upto", F.sum(n).over(run))
    found = needed.join(wanted, [*by, "__range"]).where(F.expr(f"at - __before < __upto AND at - __before >= __upto - `{n}`"))
    pairs = found.groupBy(*by, "i", "x").agg(F.min(value).cast("double").alias("low"), F.max(value).cast("double").alias("high"))
    between = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise((F.ceil("x") - F.col("x")) * F.col("low") + (F.col("x") - F.floor("x")) * F.col("high"))
    return pairs.groupBy(*by).agg(F.transform(F.sort_array(F.collect_list(F.struct("i", between.alias("v")))), lambda q: q["v"]).alias("quantiles"))
