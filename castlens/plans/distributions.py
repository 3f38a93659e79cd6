"""Distribution tables of the shot sensors: the numbers behind each plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlens import schema as S
from castlens.operators import binning, cleaning, distributions as D
from castlens.operators.reshape import melt
from castlens.plans.common import ANALYSIS_CTE, STUDIED_LONG_CTE, UNIQUE_SHOTS_CTE, quoted, union_sql
from castlens.sources.tables import read_table, shots, unique_rows


def _bin_sql(v: str, lo: str, hi: str, bins: int) -> str:
    """Reference SQL for the equal-width bin of ``v`` (same edge checks as the Spark expression)."""
    w = f"((({hi}) - ({lo})) / {bins})"
    g = f"floor(({v} - ({lo})) / {w})"
    fixed = (
        f"CASE WHEN {v} < ({lo}) + {g} * {w} THEN {g} - 1 WHEN {v} >= ({lo}) + ({g} + 1) * {w} THEN {g} + 1 ELSE {g} END"
    )
    return f"CAST(least(greatest({fixed}, 0), {bins - 1}) AS INTEGER)"


def _range_sql(by: str, src: str) -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return (
        f"SELECT {key}CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo0,"
        f" CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi0"
        f" FROM {src} WHERE value IS NOT NULL {group}"
    )


def _analysis_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = cleaning.clean_for_analysis(shots(spark, tables_dir))
    return melt(a, S.STUDIED_FEATURES, [S.LABEL])


def histogram_equal_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bin counts per cycle, speed and volume sensor (volume below 2500)."""
    long = melt(shots(spark, tables_dir), S.PROFILED_SENSORS, [], "column", "value")
    long = long.filter((F.col("column") != "molten_volume") | (F.col("value") < 2500))
    return D.equal_width_histogram(long, 30, ["column"])


SENSOR_HISTOGRAM_SQL = (
    "WITH " + UNIQUE_SHOTS_CTE + ",\nl AS (" + union_sql(
        [f"SELECT '{c}' AS \"column\", CAST({quoted(c)} AS DOUBLE) AS value FROM s WHERE {quoted(c)} IS NOT NULL"
         + (" AND molten_volume < 2500" if c == "molten_volume" else "") for c in S.PROFILED_SENSORS]
    )
    + "),\nr AS (" + _range_sql('"column"', "l") + """),
b AS (SELECT "column", """ + _bin_sql("value", "lo0", "hi0", 30) + """ AS bin FROM l JOIN r USING ("column")),
c AS (SELECT "column", bin, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT "column", CAST(i AS INTEGER) AS bin, lo0 + i * ((hi0 - lo0) / 30) AS lo, lo0 + (i + 1) * ((hi0 - lo0) / 30) AS hi
      FROM (SELECT *, unnest(range(30)) AS i FROM r))
SELECT g."column", g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM g LEFT JOIN c USING ("column", bin)"""
)


def class_density_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty-bin density histograms per studied sensor and class on shared bins."""
    return D.density_histogram(_analysis_long(spark, tables_dir), 60, "feature", [S.LABEL]).select(
        "feature", S.LABEL, "bin", "lo", "hi", "n", "density"
    )


CLASS_DENSITY_HISTOGRAM_SQL = (
    "WITH " + ANALYSIS_CTE + ",\n" + STUDIED_LONG_CTE + ",\nr AS (" + _range_sql("feature", "f") + """),
b AS (SELECT feature, passorfail, """ + _bin_sql("value", "lo0", "hi0", 60) + """ AS bin FROM f JOIN r USING (feature)),
c AS (SELECT feature, passorfail, bin, count(*) AS n FROM b GROUP BY 1, 2, 3),
t AS (SELECT feature, passorfail, count(*) AS total FROM f GROUP BY 1, 2),
g AS (SELECT feature, passorfail, total, CAST(i AS INTEGER) AS bin, lo0 + i * ((hi0 - lo0) / 60) AS lo,
      lo0 + (i + 1) * ((hi0 - lo0) / 60) AS hi FROM (SELECT *, unnest(range(60)) AS i FROM r JOIN t USING (feature)))
SELECT g.feature, g.passorfail, g.bin, g.lo, g.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / (g.total * (g.hi - g.lo)) AS density
FROM g LEFT JOIN c USING (feature, passorfail, bin)"""
)


def kde_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of each studied sensor per class on a 200-point grid."""
    return D.kde(_analysis_long(spark, tables_dir), ["feature", S.LABEL], points=200, cut=3.0)


def _kde_sql(points: int, cut: float, extra: str = "") -> str:
    return (
        "WITH " + ANALYSIS_CTE + ",\n" + STUDIED_LONG_CTE + f""",
m AS (SELECT feature, passorfail, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi,
      quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM f GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(value) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM m),
g AS (SELECT *, lo - {cut} * bw AS g0, hi + {cut} * bw AS g1, unnest(range({points})) AS point FROM h),
x AS (SELECT *, CASE WHEN point = {points - 1} THEN g1 ELSE g0 + point * ((g1 - g0) / {points - 1}) END AS x FROM g),
d AS (SELECT x.feature, x.passorfail, x.point, any_value(x.x) AS x,
      sum(exp(-0.5 * ((x.x - f.value) / x.bw) * ((x.x - f.value) / x.bw))) / (any_value(x.n) * any_value(x.bw) * sqrt(2 * pi()))
        AS density{extra}
      FROM x JOIN f USING (feature, passorfail) GROUP BY 1, 2, 3)
SELECT feature, passorfail, CAST(point AS INTEGER) AS point, x, density{', q1, median, q3' if extra else ''} FROM d"""
    )


KDE_BY_LABEL_SQL = _kde_sql(200, 3.0)


def violin_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violin numbers per studied sensor and class: density within the data range, quartiles."""
    return D.violin_stats(_analysis_long(spark, tables_dir), ["feature", S.LABEL], points=100).select(
        "feature", S.LABEL, "point", "x", "density", "q1", "median", "q3"
    )


VIOLIN_STATS_SQL = _kde_sql(100, 0.0, ", any_value(x.q1) AS q1, any_value(x.median) AS median, any_value(x.q3) AS q3")


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers per studied sensor and class."""
    return D.box_stats(_analysis_long(spark, tables_dir), ["feature", S.LABEL])


BOX_STATS_SQL = "WITH " + ANALYSIS_CTE + ",\n" + STUDIED_LONG_CTE + """,
q AS (SELECT feature, passorfail, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
      quantile_cont(value, 0.75) AS q3 FROM f GROUP BY 1, 2),
w AS (SELECT q.*, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
      max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM q JOIN f USING (feature, passorfail)
      GROUP BY ALL)
SELECT w.feature, w.passorfail, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM f WHERE f.feature = w.feature AND f.passorfail = w.passorfail
        AND (f.value < w.whisker_low OR f.value > w.whisker_high)) AS n_outliers FROM w"""


def ecdf_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empirical cumulative distribution of each studied sensor within each class."""
    return D.ecdf(_analysis_long(spark, tables_dir), ["feature", S.LABEL])


ECDF_BY_LABEL_SQL = "WITH " + ANALYSIS_CTE + ",\n" + STUDIED_LONG_CTE + """,
c AS (SELECT feature, passorfail, value, count(*) AS n FROM f GROUP BY 1, 2, 3)
SELECT feature, passorfail, value,
       CAST(sum(n) OVER (PARTITION BY feature, passorfail ORDER BY value) AS BIGINT) AS n_le,
       sum(n) OVER (PARTITION BY feature, passorfail ORDER BY value) / sum(n) OVER (PARTITION BY feature, passorfail) AS share
FROM c"""


def joint_temperature_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint spread of the upper die temperatures per mold on a 20×20 grid."""
    stored = read_table(spark, tables_dir, "casting_shots")
    kept = unique_rows(cleaning.filter_range(
        stored, {"upper_mold_temp1": (None, 1000.0), "upper_mold_temp2": (None, 4000.0), "upper_mold_temp3": (None, 2000.0)}
    ))
    g = D.joint_grid(kept, "upper_mold_temp1", "upper_mold_temp2",
                     ["upper_mold_temp1", "upper_mold_temp2", "upper_mold_temp3"], [S.MOLD], 20)
    return g.select(S.MOLD, "bx", "by", "n", F.col("mean_1").alias("mean_t1"), F.col("mean_2").alias("mean_t2"),
                    F.col("mean_3").alias("mean_t3"))


JOINT_TEMPERATURE_GRID_SQL = "WITH " + UNIQUE_SHOTS_CTE + """,
k AS (SELECT * FROM s WHERE upper_mold_temp1 < 1000 AND upper_mold_temp2 < 4000 AND upper_mold_temp3 < 2000),
r AS (SELECT CASE WHEN min(upper_mold_temp1) = max(upper_mold_temp1) THEN min(upper_mold_temp1) - 0.5 ELSE min(upper_mold_temp1) END AS x0,
             CASE WHEN min(upper_mold_temp1) = max(upper_mold_temp1) THEN max(upper_mold_temp1) + 0.5 ELSE max(upper_mold_temp1) END AS x1,
             CASE WHEN min(upper_mold_temp2) = max(upper_mold_temp2) THEN min(upper_mold_temp2) - 0.5 ELSE min(upper_mold_temp2) END AS y0,
             CASE WHEN min(upper_mold_temp2) = max(upper_mold_temp2) THEN max(upper_mold_temp2) + 0.5 ELSE max(upper_mold_temp2) END AS y1 FROM k)
SELECT mold_code, """ + _bin_sql("upper_mold_temp1", "x0", "x1", 20) + " AS bx, " + _bin_sql("upper_mold_temp2", "y0", "y1", 20) + """ AS by,
       count(*) AS n, avg(upper_mold_temp1) AS mean_t1, avg(upper_mold_temp2) AS mean_t2, avg(upper_mold_temp3) AS mean_t3
FROM k, r GROUP BY ALL"""


# Sensors the per-mold histograms cover, each within its realistic plotting range.
MOLD_HISTOGRAM_RANGES = [r for r in S.PLOT_RANGES if r[0] in
                         ("physical_strength", "cast_pressure", "Coolant_temperature", "facility_operation_cycleTime")]


def mold_histogram_with_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-mold counts on shared automatic bins, with a density curve scaled to counts.

    For each sensor, rows outside its realistic range are dropped; the bin
    width follows NumPy's automatic rule over all molds, and each mold's
    Gaussian density (bandwidth ``s·n^(-1/5)``) is evaluated at bin midpoints
    and scaled by the mold's count and the bin width. Molds with one shot or one
    value have counts but no density.
    """
    s = shots(spark, tables_dir)
    parts = []
    for c, lo, hi in MOLD_HISTOGRAM_RANGES:
        kept = s.filter(cleaning.range_condition(c, lo, hi)).select(S.MOLD, F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        parts.append(kept)
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    freq = D.frequencies(long, ["feature", S.MOLD])
    overall = D.group_moments(freq.groupBy("feature", "value").agg(F.sum("n").alias("n")), ["feature"])
    width = D.auto_bin_width(F.col("cnt"), F.col("vmin"), F.col("vmax"), F.col("q1"), F.col("q3"))
    spec = overall.select(
        "feature", "vmin", "vmax",
        F.when(F.col("vmax") > F.col("vmin"), F.greatest(F.ceil((F.col("vmax") - F.col("vmin")) / width), F.lit(1)))
        .otherwise(F.lit(1)).cast("int").alias("bins"),
    )
    lo0, hi0 = D._edges(F.col("vmin"), F.col("vmax"))
    spec = spec.select("feature", lo0.alias("lo0"), hi0.alias("hi0"), "bins")
    bw = (F.col("hi0") - F.col("lo0")) / F.col("bins")
    guess = F.floor((F.col("value") - F.col("lo0")) / bw)
    binned = freq.join(F.broadcast(spec), "feature").withColumn(
        "bin", F.least(F.greatest(guess, F.lit(0)), F.col("bins") - 1).cast("int")
    )
    counts = binned.groupBy("feature", S.MOLD, "bin").agg(F.sum("n").alias("n"))
    moments = D.group_moments(freq, ["feature", S.MOLD])
    h = F.when((F.col("cnt") >= 2) & (F.col("std") > 0), F.col("std") * F.pow(F.col("cnt").cast("double"), -0.2))
    grid = moments.join(F.broadcast(spec), "feature").select(
        "feature", S.MOLD, "cnt", h.alias("h"), "lo0", "hi0", "bins",
        F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"),
    ).withColumn("x", F.col("lo0") + (F.col("bin") + 0.5) * ((F.col("hi0") - F.col("lo0")) / F.col("bins")))
    z = (F.col("x") - F.col("value")) / F.col("h")
    dens = freq.join(grid.select("feature", S.MOLD, "bin", "x", "h").where("h IS NOT NULL"), ["feature", S.MOLD]).groupBy(
        "feature", S.MOLD, "bin"
    ).agg(F.sum(F.exp(-0.5 * z * z) * F.col("n")).alias("s"))
    out = grid.join(counts, ["feature", S.MOLD, "bin"], "left").join(dens, ["feature", S.MOLD, "bin"], "left")
    width_col = (F.col("hi0") - F.col("lo0")) / F.col("bins")
    return out.select(
        "feature", S.MOLD, F.col("bin").cast("int").alias("bin"),
        (F.col("lo0") + F.col("bin") * width_col).alias("lo"),
        (F.col("lo0") + (F.col("bin") + 1) * width_col).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        (F.col("s") / (F.col("cnt") * F.col("h") * F.lit(D.SQRT_2PI)) * F.col("cnt") * width_col).alias("density_count"),
    )


def analyze_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class comparison bundle per studied sensor, as one long table.

    Sections: ``summary`` (class statistics), ``histogram`` (60-bin density),
    ``kde`` (200 points), ``box``, ``violin`` (100 points), ``ecdf`` and
    ``decile`` (defect rate by decile bin). Each row holds one statistic:
    ``(section, feature, passorfail, idx, stat, value)``; ``passorfail`` is
    null for decile rows, which span both classes.
    """
    from castlens.operators import profiling

    long = _analysis_long(spark, tables_dir)
    by = ["feature", S.LABEL]
    freq = D.frequencies(long, by).withColumnRenamed("feature", "column")
    summary = profiling.summarize_frequencies(freq, ["column", S.LABEL]).withColumnRenamed("column", "feature")
    sections = {
        "summary": (summary.withColumn("idx", F.lit(0)), ["n", "mean", "std", "min", "q1", "median", "q3", "max"]),
        "histogram": (D.density_histogram(long, 60, "feature", [S.LABEL]).withColumnRenamed("bin", "idx"),
                      ["lo", "hi", "n", "density"]),
        "kde": (D.kde(long, by, 200, 3.0).withColumnRenamed("point", "idx"), ["x", "density"]),
        "box": (D.box_stats(long, by).withColumn("idx", F.lit(0)),
                ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]),
        "violin": (D.violin_stats(long, by, 100).withColumnRenamed("point", "idx"), ["x", "density", "q1", "median", "q3"]),
        "ecdf": (D.ecdf(long, by).withColumn("idx", F.dense_rank().over(
            Window.partitionBy(*by).orderBy("value")) - 1),
                 ["value", "n_le", "share"]),
        "decile": (binning.rate_by_quantile(long, "value", S.LABEL, by=["feature"], q=10)
                   .withColumn(S.LABEL, F.lit(None).cast("int")).withColumnRenamed("bin", "idx"),
                   ["lo", "hi", "n", "mean_val", "fail_rate"]),
    }
    out = None
    for name, (df, stats) in sections.items():
        part = df.select(
            F.lit(name).alias("section"), "feature", F.col(S.LABEL).cast("int").alias(S.LABEL),
            F.col("idx").cast("int").alias("idx"), *[F.col(c).cast("double").alias(c) for c in stats],
        ).unpivot(["section", "feature", S.LABEL, "idx"], stats, "stat", "value")
        out = part if out is None else out.unionByName(part)
    return out
