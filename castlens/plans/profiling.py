"""Profiling and cleaning jobs over the stored shot tables.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame. Where a job's result can be stated in plain SQL, the statement is
kept beside it (for DuckDB, over views named like the tables) and the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens import schema as S
from castlens.functions import clock_hour, iso_date, parse_timestamp, weekday_monday0
from castlens.operators import binning, cleaning, profiling
from castlens.operators.reshape import melt
from castlens.plans.common import ANALYSIS_CTE, STUDIED_LONG_CTE, UNIQUE_SHOTS_CTE, quoted, union_sql
from castlens.sources.tables import read_table, shots, unique_rows

_DECILES = "[" + ", ".join(repr(p) for p in binning.probabilities(10)) + "]"


def decile_edges_sql(value: str, source: str, by: str = "") -> str:
    """Reference SQL for merged decile edges: stored values at whole positions, interpolated ones elsewhere."""
    key, group = (f"{by}, ", f" GROUP BY {by}") if by else ("", "")
    return f"""SELECT {key}list_sort(list_distinct(list_transform(range(11), lambda i:
        CASE WHEN i * (c - 1) % 10 = 0 THEN stored[i + 1] ELSE mixed[i + 1] END))) AS edges
      FROM (SELECT {key}count({value}) AS c, quantile_disc({value}, {_DECILES}) AS stored,
            quantile_cont({value}, {_DECILES}) AS mixed FROM {source}{group})"""


def _decile_rate_sql(source: str, by: str) -> str:
    """Reference SQL for rates by decile bin of ``value`` against ``passorfail`` in ``source``."""
    key = f"{by}, " if by else ""
    join_on = f"USING ({by})" if by else "ON TRUE"
    return f"""
k AS (SELECT {key}value, passorfail FROM {source} WHERE value IS NOT NULL AND passorfail IS NOT NULL),
e AS ({decile_edges_sql("value", "k", by)}),
b AS (SELECT {key}CAST(i AS INTEGER) AS bin, edges[i + 1] AS lo, edges[i + 2] AS hi
      FROM (SELECT {key}edges, unnest(range(len(edges) - 1)) AS i FROM e)),
r AS (SELECT {key}CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x < value)) AS INTEGER) AS bin, value, passorfail
      FROM k JOIN e {join_on} WHERE len(edges) >= 2),
g AS (SELECT {key}bin, count(*) AS n, avg(value) AS mean_val,
      avg(CASE WHEN passorfail = 1 THEN 1.0 ELSE 0.0 END) AS share FROM r GROUP BY {key}bin)
SELECT {key}bin, lo, hi, CAST(coalesce(n, 0) AS BIGINT) AS n, mean_val,
       round_even(share * 100 * 100, 0) / 100 AS fail_rate
FROM b LEFT JOIN g USING ({key}bin)"""


def defect_rate_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the defect rate varies across casting-pressure decile bins."""
    s = shots(spark, tables_dir).select("cast_pressure", S.LABEL)
    return binning.rate_by_quantile(s, "cast_pressure", S.LABEL, q=10)


DEFECT_RATE_BY_CAST_PRESSURE_DECILE_SQL = (
    "WITH " + UNIQUE_SHOTS_CTE + ",\nv AS (SELECT cast_pressure AS value, passorfail FROM s),"
    + _decile_rate_sql("v", "")
)


def quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shot's casting-pressure decile bin with the bin's edges."""
    s = shots(spark, tables_dir).select(S.KEY, "cast_pressure")
    return binning.quantile_bins(s, "cast_pressure", q=10).select(S.KEY, "cast_pressure", "bin", "lo", "hi")


CAST_PRESSURE_DECILE_BINS_SQL = f"""
WITH {UNIQUE_SHOTS_CTE},
e AS ({decile_edges_sql("cast_pressure", "s")}),
r AS (SELECT id, cast_pressure,
      CASE WHEN cast_pressure IS NOT NULL AND len(edges) >= 2
           THEN CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x < cast_pressure)) AS INTEGER) END AS bin,
      edges FROM s, e)
SELECT id, cast_pressure, bin, edges[bin + 1] AS lo, edges[bin + 2] AS hi FROM r"""


def analysis_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table: realistic die temperatures, complete studied sensors, integer label.

    Copies of a shot are equal, so rows are filtered first, at the scan, and repeated ids removed after.
    """
    return unique_rows(cleaning.clean_for_analysis(read_table(spark, tables_dir, "casting_shots")))


ANALYSIS_TABLE_SQL = "WITH " + ANALYSIS_CTE + "\nSELECT * FROM a"


def feature_decile_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect rate by decile bin of each studied sensor, on the analysis table."""
    a = analysis_table(spark, tables_dir)
    long = melt(a, S.STUDIED_FEATURES, [S.LABEL])
    return binning.rate_by_quantile(long, "value", S.LABEL, by=["feature"], q=10)


STUDIED_FEATURE_DECILE_RATES_SQL = "WITH " + ANALYSIS_CTE + ",\n" + STUDIED_LONG_CTE + "," + _decile_rate_sql("f", "feature")


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with at most one distinct non-null value, which can be dropped."""
    return cleaning.constant_columns(shots(spark, tables_dir), S.SHOT_COLUMNS)


CONSTANT_COLUMNS_SQL = "WITH " + UNIQUE_SHOTS_CTE + ",\nc AS (" + union_sql(
    [
        f"SELECT '{c}' AS \"column\", CAST(min({quoted(c)}) AS VARCHAR) AS value, count({quoted(c)}) AS n_non_null,"
        f" count(DISTINCT {quoted(c)}) AS k FROM s"
        for c in S.SHOT_COLUMNS
    ]
) + ")\nSELECT \"column\", value, n_non_null FROM c WHERE k <= 1"


def find_sparse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mostly-empty shots: fewer than 16 of the 32 columns filled."""
    return cleaning.sparse_rows(shots(spark, tables_dir), 16, S.SHOT_COLUMNS)


SPARSE_ROWS_SQL = (
    "WITH " + UNIQUE_SHOTS_CTE + ",\nc AS (SELECT id, mold_code, CAST("
    + " + ".join(f"(CASE WHEN {quoted(c)} IS NOT NULL THEN 1 ELSE 0 END)" for c in S.SHOT_COLUMNS)
    + " AS INTEGER) AS n_present FROM s)\nSELECT id, mold_code, n_present FROM c WHERE n_present < 16"
)


def exclude_trial_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mold, shots removed and kept when trial shots are excluded."""
    s = shots(spark, tables_dir)
    trial = F.col(S.TRIAL).eqNullSafe(F.lit(S.TRIAL_MARK))
    counts = s.groupBy(S.MOLD).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(trial).alias("n_trial"))
    return counts.withColumn("n_kept", F.col("n_rows") - F.col("n_trial"))


TRIAL_SHOT_EXCLUSION_SQL = f"""
WITH {UNIQUE_SHOTS_CTE}
SELECT mold_code, count(*) AS n_rows, count(*) FILTER (WHERE tryshot_signal = 'D') AS n_trial,
       count(*) FILTER (WHERE tryshot_signal IS DISTINCT FROM 'D') AS n_kept
FROM s GROUP BY mold_code"""


def holdout_furnace_volume_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Among hold-out shots with a molten volume, how many lack a furnace value."""
    h = read_table(spark, tables_dir, "holdout_shots")
    kept = unique_rows(cleaning.filter_missing(h, "molten_volume", missing=False))
    return kept.groupBy(F.col("heating_furnace").isNull().alias("furnace_missing")).agg(F.count(F.lit(1)).alias("n"))


HOLDOUT_FURNACE_GAPS_SQL = """
WITH h AS (SELECT DISTINCT * FROM holdout_shots)
SELECT heating_furnace IS NULL AS furnace_missing, count(*) AS n FROM h
WHERE molten_volume IS NOT NULL GROUP BY 1"""


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per-column name, type and non-null count of the stored table."""
    return profiling.table_info(read_table(spark, tables_dir, "casting_shots"))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values in every column of the shot table."""
    return profiling.null_counts(shots(spark, tables_dir), S.SHOT_COLUMNS)


NULL_COUNTS_SQL = "WITH " + UNIQUE_SHOTS_CTE + "\n" + union_sql(
    [f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {quoted(c)} IS NULL) AS nulls FROM s" for c in S.SHOT_COLUMNS]
)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values, missing included, of each categorical column."""
    return profiling.distinct_values(shots(spark, tables_dir), S.CATEGORICAL_COLUMNS)


CATEGORICAL_VALUES_SQL = "WITH " + UNIQUE_SHOTS_CTE + "\n" + union_sql(
    [
        f"SELECT '{c}' AS \"column\", CAST({quoted(c)} AS VARCHAR) AS value, count(*) AS n FROM s GROUP BY 2"
        for c in S.CATEGORICAL_COLUMNS
    ]
)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null values in every column."""
    return profiling.distinct_counts(shots(spark, tables_dir), S.SHOT_COLUMNS)


DISTINCT_COUNTS_SQL = "WITH " + UNIQUE_SHOTS_CTE + "\n" + union_sql(
    [f"SELECT '{c}' AS \"column\", count(DISTINCT {quoted(c)}) AS n_distinct FROM s" for c in S.SHOT_COLUMNS]
)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct non-null values per column (2% standard error)."""
    return profiling.approx_distinct_counts(shots(spark, tables_dir), S.SHOT_COLUMNS)


APPROX_QUANTILE_PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch percentiles of every numeric sensor, rank error at most 1/10000 of n."""
    cols = [c for c in S.DOUBLE_COLUMNS if c != S.LABEL]
    return profiling.approx_quantiles(shots(spark, tables_dir), cols, APPROX_QUANTILE_PROBS)


def mold_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots per mold code, largest first."""
    return profiling.value_counts(shots(spark, tables_dir), S.MOLD)


MOLD_SHOT_COUNTS_SQL = f"WITH {UNIQUE_SHOTS_CTE}\nSELECT mold_code, count(*) AS n FROM s WHERE mold_code IS NOT NULL GROUP BY 1"


def volume_counts_by_mold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each recorded molten volume within each mold."""
    return profiling.value_counts(shots(spark, tables_dir), "molten_volume", by=[S.MOLD])


VOLUME_COUNTS_BY_MOLD_SQL = f"""
WITH {UNIQUE_SHOTS_CTE}
SELECT mold_code, molten_volume, count(*) AS n FROM s
WHERE mold_code IS NOT NULL AND molten_volume IS NOT NULL GROUP BY 1, 2"""


def extreme_volume_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts among shots with a molten volume above 2500."""
    s = unique_rows(cleaning.filter_range(read_table(spark, tables_dir, "casting_shots"), {"molten_volume": (2500.0, None)}))
    return profiling.value_counts(s.withColumn(S.LABEL, F.col(S.LABEL).cast("int")), S.LABEL)


EXTREME_VOLUME_LABELS_SQL = f"""
WITH {UNIQUE_SHOTS_CTE}
SELECT CAST(passorfail AS INTEGER) AS passorfail, count(*) AS n FROM s
WHERE molten_volume > 2500 AND passorfail IS NOT NULL GROUP BY 1"""


def ems_counts_by_mold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled shots per mold and stirring time."""
    return profiling.group_count(shots(spark, tables_dir), [S.MOLD, "EMS_operation_time"], S.LABEL)


EMS_COUNTS_BY_MOLD_SQL = f"""
WITH {UNIQUE_SHOTS_CTE}
SELECT mold_code, EMS_operation_time, count(passorfail) AS n FROM s
WHERE mold_code IS NOT NULL AND EMS_operation_time IS NOT NULL GROUP BY 1, 2"""


def daily_max_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest production number recorded on each calendar date text."""
    return shots(spark, tables_dir).groupBy("time").agg(
        F.max("count").alias("max_count"), F.count(F.lit(1)).alias("shots")
    )


DAILY_MAX_COUNT_SQL = f"WITH {UNIQUE_SHOTS_CTE}\nSELECT time, max(count) AS max_count, count(*) AS shots FROM s GROUP BY 1"


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent values of each cycle, speed and volume sensor."""
    return profiling.top_values(shots(spark, tables_dir), S.PROFILED_SENSORS, 20)


TOP_SENSOR_VALUES_SQL = "WITH " + UNIQUE_SHOTS_CTE + ",\nc AS (" + union_sql(
    [
        f"SELECT '{c}' AS \"column\", CAST({quoted(c)} AS DOUBLE) AS value, count(*) AS n FROM s"
        f" WHERE {quoted(c)} IS NOT NULL GROUP BY 2"
        for c in S.PROFILED_SENSORS
    ]
) + """),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS INTEGER) AS rank FROM c)
SELECT "column", rank, value, n FROM r WHERE rank <= 20"""


def _numeric_profile_columns(df: DataFrame) -> list[str]:
    return [c for c in cleaning.select_by_type(df, "numeric") if c != S.KEY]


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every numeric column except the key."""
    s = shots(spark, tables_dir)
    return profiling.profile_columns(s, _numeric_profile_columns(s)).select(
        "column", "n_rows", "nulls", "n", "n_distinct", "mean", "std", "min", "q1", "median", "q3", "max", "outliers"
    )


PROFILE_COLUMNS_SQL = "WITH " + UNIQUE_SHOTS_CTE + ",\nl AS (" + union_sql(
    [f"SELECT '{c}' AS \"column\", CAST({quoted(c)} AS DOUBLE) AS value FROM s" for c in S.SHOT_COLUMNS
     if c in S.DOUBLE_COLUMNS or (c in S.INTEGER_COLUMNS and c != S.KEY)]
) + """),
p AS (SELECT "column", count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS nulls, count(value) AS n,
      count(DISTINCT value) AS n_distinct, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
      quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
      max(value) AS max FROM l GROUP BY 1)
SELECT p.*, (SELECT count(*) FROM l WHERE l."column" = p."column"
             AND (l.value < p.q1 - 1.5 * (p.q3 - p.q1) OR l.value > p.q3 + 1.5 * (p.q3 - p.q1))) AS outliers
FROM p"""


def describe_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of each studied sensor for good and defective shots."""
    a = analysis_table(spark, tables_dir)
    d = profiling.describe(a, S.STUDIED_FEATURES, by=[S.LABEL])
    return d.select(F.col("column").alias("feature"), S.LABEL, "n", "mean", "std", "min", "q1", "median", "q3", "max")


DESCRIBE_BY_LABEL_SQL = "WITH " + ANALYSIS_CTE + ",\n" + STUDIED_LONG_CTE + """
SELECT feature, passorfail, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM f WHERE value IS NOT NULL GROUP BY 1, 2"""


def iqr_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey fences and outlier counts of the cycle, speed and volume sensors."""
    return profiling.iqr_summary(shots(spark, tables_dir), S.PROFILED_SENSORS)


_SENSOR_LONG = "l AS (" + union_sql(
    [f"SELECT id, '{c}' AS \"column\", CAST({quoted(c)} AS DOUBLE) AS value FROM s" for c in S.PROFILED_SENSORS]
) + """),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1),
fe AS (SELECT "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)"""

IQR_OUTLIER_SUMMARY_SQL = "WITH " + UNIQUE_SHOTS_CTE + ",\n" + _SENSOR_LONG + """
SELECT fe.*, (SELECT count(*) FROM l WHERE l."column" = fe."column" AND (l.value < fe.lower OR l.value > fe.upper))
       AS n_outliers FROM fe"""


def iqr_outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots whose cycle, speed or volume reading lies outside its Tukey fences."""
    return profiling.iqr_outliers(shots(spark, tables_dir), S.PROFILED_SENSORS, S.KEY)


IQR_OUTLIER_ROWS_SQL = "WITH " + UNIQUE_SHOTS_CTE + ",\n" + _SENSOR_LONG + """
SELECT l."column", l.id, l.value, CASE WHEN l.value < fe.lower THEN 'low' ELSE 'high' END AS side
FROM l JOIN fe USING ("column") WHERE l.value < fe.lower OR l.value > fe.upper"""


def mold_label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of good and defective shots within each mold."""
    s = shots(spark, tables_dir).select(S.MOLD, F.col(S.LABEL).cast("int").alias(S.LABEL))
    return profiling.crosstab(s, S.MOLD, S.LABEL, normalize="index")


MOLD_LABEL_SHARES_SQL = f"""
WITH {UNIQUE_SHOTS_CTE},
k AS (SELECT mold_code, CAST(passorfail AS INTEGER) AS passorfail FROM s
      WHERE mold_code IS NOT NULL AND passorfail IS NOT NULL),
g AS (SELECT m.mold_code, p.passorfail FROM (SELECT DISTINCT mold_code FROM k) m, (SELECT DISTINCT passorfail FROM k) p),
c AS (SELECT mold_code, passorfail, count(*) AS n FROM k GROUP BY 1, 2),
t AS (SELECT mold_code, count(*) AS total FROM k GROUP BY 1)
SELECT g.mold_code, g.passorfail, CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) / t.total AS share
FROM g LEFT JOIN c USING (mold_code, passorfail) JOIN t USING (mold_code)"""


def label_by_missing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts split by whether the molten volume reading is missing."""
    return profiling.target_by_missing(shots(spark, tables_dir), "molten_volume", S.LABEL, "volume_missing")


LABEL_BY_MISSING_VOLUME_SQL = f"""
WITH {UNIQUE_SHOTS_CTE}
SELECT molten_volume IS NULL AS volume_missing, CAST(passorfail AS INTEGER) AS passorfail, count(*) AS n
FROM s WHERE passorfail IS NOT NULL GROUP BY 1, 2"""


def tryshot_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots by trial signal and label; groups with a null key are dropped."""
    s = shots(spark, tables_dir).withColumn(S.LABEL, F.col(S.LABEL).cast("int"))
    return profiling.group_count(s, [S.TRIAL, S.LABEL], S.MOLD)


TRYSHOT_LABEL_COUNTS_SQL = f"""
WITH {UNIQUE_SHOTS_CTE}
SELECT tryshot_signal, CAST(passorfail AS INTEGER) AS passorfail, count(mold_code) AS n FROM s
WHERE tryshot_signal IS NOT NULL AND passorfail IS NOT NULL GROUP BY 1, 2"""


def category_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which mold codes and furnace values occur in training shots, hold-out shots or both."""
    cols = [S.MOLD, "heating_furnace"]
    train = read_table(spark, tables_dir, "casting_shots").select(*cols)
    hold = read_table(spark, tables_dir, "holdout_shots").select(*cols)
    return profiling.category_coverage(train, hold, cols)


CATEGORY_COVERAGE_SQL = """
WITH v AS (
  SELECT 'mold_code' AS "column", CAST(mold_code AS VARCHAR) AS value, TRUE AS t, FALSE AS h FROM casting_shots
  UNION ALL SELECT 'heating_furnace', heating_furnace, TRUE, FALSE FROM casting_shots
  UNION ALL SELECT 'mold_code', CAST(mold_code AS VARCHAR), FALSE, TRUE FROM holdout_shots
  UNION ALL SELECT 'heating_furnace', heating_furnace, FALSE, TRUE FROM holdout_shots)
SELECT "column", value, bool_or(t) AS in_train, bool_or(h) AS in_holdout FROM v GROUP BY 1, 2"""


def range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mold, how many shots survive each realistic-range rule used before plotting."""
    s = shots(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(cleaning.range_condition(c, lo, hi)).alias(f"k{i}") for i, (c, lo, hi) in enumerate(S.PLOT_RANGES)]
    wide = s.groupBy(S.MOLD).agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("rule"), F.col(f"k{i}").alias("n_kept")) for i, (c, _, _) in enumerate(S.PLOT_RANGES)]
    )
    return wide.select(S.MOLD, "n_rows", F.inline(rows)).select("rule", S.MOLD, "n_rows", "n_kept")


def _range_sql(c: str, lo: float | None, hi: float | None) -> str:
    parts = [f"{quoted(c)} > {lo}"] if lo is not None else []
    parts += [f"{quoted(c)} < {hi}"] if hi is not None else []
    return " AND ".join(parts)


PLOT_RANGE_SURVIVORS_SQL = "WITH " + UNIQUE_SHOTS_CTE + "\n" + union_sql(
    [
        f"SELECT '{c}' AS rule, mold_code, count(*) AS n_rows, count(*) FILTER (WHERE {_range_sql(c, lo, hi)}) AS n_kept"
        " FROM s GROUP BY mold_code"
        for c, lo, hi in S.PLOT_RANGES
    ]
)


def duplicate_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per (calendar date, mold, production number), most repeated first."""
    return profiling.key_frequencies(read_table(spark, tables_dir, "casting_shots"), ["time", S.MOLD, "count"])


DUPLICATE_COUNT_AUDIT_SQL = """
SELECT time, mold_code, count, count(*) AS dup_freq FROM casting_shots
WHERE time IS NOT NULL AND mold_code IS NOT NULL AND count IS NOT NULL GROUP BY 1, 2, 3"""


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shot's timestamp, calendar date, hour and weekday from its text time columns."""
    s = shots(spark, tables_dir)
    shot_date = iso_date("time")
    return s.select(
        S.KEY,
        parse_timestamp(S.REGISTERED).alias("ts"),
        shot_date.alias("shot_date"),
        clock_hour("date").alias("hour"),
        weekday_monday0(shot_date).alias("weekday"),
    )


TIME_PARTS_SQL = f"""
WITH {UNIQUE_SHOTS_CTE},
p AS (SELECT id, try_strptime(registration_time, '%Y-%m-%d %H:%M:%S') AS ts,
      CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(time, '%Y-%m-%d') AS DATE) END
        AS shot_date,
      CASE WHEN regexp_full_match(date, '\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')
           AND TRY_CAST(split_part(date, ':', 1) AS INTEGER) < 24
           AND TRY_CAST(split_part(date, ':', 2) AS INTEGER) < 60
           AND TRY_CAST(split_part(date, ':', 3) AS INTEGER) < 60
           THEN CAST(split_part(date, ':', 1) AS INTEGER) END AS hour
      FROM s)
SELECT id, ts, shot_date, hour, CAST(isodow(shot_date) - 1 AS INTEGER) AS weekday FROM p"""
