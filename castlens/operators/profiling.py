"""Column profiles, counts, cross tables and coverage.

Most statistics here are computed from a *frequency table*: one row per
(group, column, value) with its row count. Building it is a single shuffle
whose map side pre-aggregates, so its size follows the number of distinct
values rather than rows, and a hot group or value costs nothing extra.
Counts, exact quartiles (``percentile`` with frequency weights), means,
spreads and outlier counts then run on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlens.operators.reshape import melt


def _normalized(c: str) -> Column:
    """A double column with -0.0 folded into 0.0, so equal values group together."""
    col = F.col(c).cast("double")
    return F.when(col == 0.0, F.lit(0.0)).otherwise(col)


def frequency_table(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), value_type: str = "double"
) -> DataFrame:
    """Rows ``(*by, column, value, n)``: how often each value (null included) occurs."""
    if value_type == "double":
        prepared = df.select(*by, *[_normalized(c).alias(c) for c in cols])
    else:
        prepared = df.select(*by, *[F.col(c).cast(value_type).alias(c) for c in cols])
    long = melt(prepared, cols, by, "column", "value", value_type)
    return long.groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def text_frequency_table(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Frequency table with values as exact text; doubles keep one text per value."""
    types = dict(df.dtypes)
    prepared = df.select(
        *by,
        *[
            (_normalized(c).cast("string") if types[c] in ("double", "float") else F.col(c).cast("string")).alias(c)
            for c in cols
        ],
    )
    long = melt(prepared, cols, by, "column", "value", "string")
    return long.groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def table_info(df: DataFrame) -> DataFrame:
    """Per column in stored order: position, name, SQL type, non-null count, row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"c{i}").alias("non_null"),
                F.col("__rows").alias("n_rows"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column, in one aggregate: ``column``, ``nulls``."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("nulls")) for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each column's distinct values as text, null included, with their row counts."""
    return text_frequency_table(df, cols)


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Number of distinct non-null values per column, compared exactly."""
    cols = list(cols or df.columns)
    freq = text_frequency_table(df, cols)
    counted = freq.groupBy("column").agg(F.count("value").alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(counted, "column", "left").select(
        "column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")
    )


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one pass."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("n_distinct_approx")) for i, c in enumerate(cols)]
    )
    return wide.select(F.inline(rows))


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Sketch-based percentiles per column: ``column``, ``p``, ``value``, ``n``.

    The rank error is at most ``n / accuracy``; each value is an observed one.
    Columns without any value give no rows.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.percentile_approx(c, list(probs), accuracy).alias(f"q{i}"), F.count(c).alias(f"n{i}")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"q{i}").alias("values"), F.col(f"n{i}").alias("n"))
            for i, c in enumerate(cols)
        ]
    )
    per_col = wide.select(F.inline(rows)).filter(F.col("n") > 0)
    return per_col.select(
        "column",
        F.posexplode("values").alias("i", "value"),
        "n",
    ).select(
        "column",
        F.get(F.array(*[F.lit(float(p)) for p in probs]), F.col("i")).alias("p"),
        "value",
        "n",
    )


def value_counts(df: DataFrame, col: str, by: Sequence[str] = (), dropna: bool = True) -> DataFrame:
    """Frequencies of ``col`` (within groups ``by``), largest first."""
    src = df.filter(F.col(col).isNotNull()) if dropna else df
    if dropna and by:
        src = src.dropna(subset=list(by))
    return src.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n")).orderBy(*by, F.desc("n"), col)


def group_count(df: DataFrame, by: Sequence[str], col: str, dropna: bool = True) -> DataFrame:
    """Non-null count of ``col`` per group; groups with a null key drop unless ``dropna=False``."""
    src = df.dropna(subset=list(by)) if dropna else df
    return src.groupBy(*by).agg(F.count(col).alias("n"))


def key_frequencies(df: DataFrame, keys: Sequence[str], min_count: int = 1) -> DataFrame:
    """Rows per key combination, most repeated first; keys with a null part are ignored."""
    counted = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("dup_freq"))
    return counted.filter(F.col("dup_freq") >= min_count).orderBy(F.desc("dup_freq"), *keys)


def summarize_frequencies(freq: DataFrame, by: Sequence[str] = ("column",)) -> DataFrame:
    """Per group of a frequency table: counts, mean, sample std, extremes and quartiles.

    Quartiles interpolate linearly at position ``(n - 1) * p``. The spread is
    a second pass over the (small) table, around the exact mean.
    """
    by = list(by)
    v, n = F.col("value"), F.col("n")
    first = freq.groupBy(*by).agg(
        F.sum(n).alias("n_rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(v.isNotNull(), n).otherwise(0)).alias("n"),
        F.count(v).alias("n_distinct"),
        F.sum(F.when(v.isNotNull(), v * n)).alias("__sum"),
        F.min(v).alias("min"),
        F.percentile(v, [0.25, 0.5, 0.75], n).alias("__q"),
        F.max(v).alias("max"),
    ).withColumn("mean", F.try_divide(F.col("__sum"), F.col("n").cast("double")))
    spread = (
        freq.filter(v.isNotNull())
        .join(first.select(*by, F.col("mean").alias("__mean")), by)
        .groupBy(*by)
        .agg(F.sum(F.pow(v - F.col("__mean"), 2) * n).alias("__ss"))
    )
    out = first.join(spread, by, "left")
    return out.select(
        *by,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("n").cast("bigint").alias("n"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        "mean",
        F.when(F.col("n") >= 2, F.sqrt(F.col("__ss") / (F.col("n") - 1))).alias("std"),
        "min",
        F.get(F.col("__q"), 0).alias("q1"),
        F.get(F.col("__q"), 1).alias("median"),
        F.get(F.col("__q"), 2).alias("q3"),
        "max",
    )


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column (and group)."""
    freq = frequency_table(df, cols, by).filter(F.col("value").isNotNull())
    stats = summarize_frequencies(freq, [*by, "column"])
    return stats.select(*by, "column", "n", "mean", "std", "min", "q1", "median", "q3", "max")


def iqr_fences(freq: DataFrame, by: Sequence[str] = ("column",), k: float = 1.5) -> DataFrame:
    """Tukey fences per group from a frequency table: q1, q3, iqr, lower, upper; null without any value."""
    q = freq.groupBy(*by).agg(
        F.percentile("value", [0.25, 0.75], F.col("n")).alias("__q")
    )
    q1, q3 = F.get(F.col("__q"), 0), F.get(F.col("__q"), 1)
    return q.select(
        *by,
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
    )


def iqr_summary(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Fences and the number of values strictly outside them, per column."""
    freq = frequency_table(df, cols)
    fences = iqr_fences(freq, ["column"], k)
    outside = (
        freq.join(F.broadcast(fences.select("column", "lower", "upper")), "column")
        .filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
        .groupBy("column")
        .agg(F.sum("n").alias("n_outliers"))
    )
    return fences.join(outside, "column", "left").select(
        "column", "q1", "q3", "iqr", "lower", "upper",
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def iqr_outliers(df: DataFrame, cols: Sequence[str], key: str = "id", k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside its column's fences: column, key, value, side."""
    fences = iqr_fences(frequency_table(df, cols), ["column"], k)
    long = melt(df.select(key, *[_normalized(c).alias(c) for c in cols]), cols, [key], "column", "value")
    flagged = long.join(F.broadcast(fences.select("column", "lower", "upper")), "column")
    side = F.when(F.col("value") < F.col("lower"), "low").when(F.col("value") > F.col("upper"), "high")
    return flagged.select("column", key, "value", side.alias("side")).filter(F.col("side").isNotNull())


def profile_columns(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per numeric column: counts, nulls, distinct values, moments, quartiles, outliers."""
    freq = frequency_table(df, cols)
    stats = summarize_frequencies(freq, ["column"])
    fences = stats.select(
        "column",
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    outside = (
        freq.join(fences, "column")
        .filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
        .groupBy("column")
        .agg(F.sum("n").alias("outliers"))
    )
    return stats.join(outside, "column", "left").withColumn(
        "outliers", F.coalesce("outliers", F.lit(0)).cast("bigint")
    )


def top_values(df: DataFrame, cols: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values per column; ties go to the smaller value."""
    freq = frequency_table(df, cols).filter(F.col("value").isNotNull())
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    ranked = freq.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "column", F.col("rank").cast("int").alias("rank"), "value", F.col("n").cast("bigint").alias("n")
    )


def crosstab(df: DataFrame, row: str, col: str, normalize: str | None = None) -> DataFrame:
    """Long contingency table over the occurring row and column values; absent pairs are 0.

    With ``normalize='index'`` a ``share`` column makes each row value sum to 1.
    """
    kept = df.dropna(subset=[row, col])
    counts = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select(row).distinct()
    cols = counts.select(col).distinct()
    # Both sides hold distinct values of a grouped table, so the grid stays small.
    grid = rows.crossJoin(F.broadcast(cols))
    full = grid.join(counts, [row, col], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    if normalize == "index":
        total = Window.partitionBy(row)
        full = full.withColumn("share", F.col("n") / F.sum("n").over(total))
    return full


def target_by_missing(df: DataFrame, col: str, target: str, flag: str = "missing") -> DataFrame:
    """Label counts split by whether ``col`` is null; rows without a label are left out."""
    kept = df.filter(F.col(target).isNotNull())
    return kept.groupBy(F.col(col).isNull().alias(flag), F.col(target).cast("int").alias(target)).agg(
        F.count(F.lit(1)).alias("n")
    )


def category_coverage(left: DataFrame, right: DataFrame, cols: Sequence[str],
                      left_flag: str = "in_train", right_flag: str = "in_holdout") -> DataFrame:
    """Which values of each column occur in ``left``, ``right`` or both; null is a value."""
    a = text_frequency_table(left, cols).select("column", "value", F.lit(True).alias("__l"), F.lit(False).alias("__r"))
    b = text_frequency_table(right, cols).select("column", "value", F.lit(False).alias("__l"), F.lit(True).alias("__r"))
    both = a.unionByName(b)
    return both.groupBy("column", "value").agg(
        F.bool_or("__l").alias(left_flag), F.bool_or("__r").alias(right_flag)
    )
