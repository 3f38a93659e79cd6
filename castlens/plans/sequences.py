"""Restart, downtime, previous-row and gap-filling jobs over the shot table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens import schema as S
from castlens.functions import parse_timestamp, seconds_between
from castlens.operators import cleaning, imputation, scan, sequences
from castlens.plans.common import UNIQUE_SHOTS_CTE
from castlens.sources.tables import new_output_dir, shots

# Each mold's shots in time order, with the previous shot's columns, in SQL.
MOLD_LAG_CTE = (
    UNIQUE_SHOTS_CTE
    + """,
t AS (SELECT *, strptime(registration_time, '%Y-%m-%d %H:%M:%S') AS ts FROM s),
l AS (SELECT *, lag(id) OVER w AS prev_id, lag(ts) OVER w AS prev_ts, lag(working) OVER w AS prev_working,
      lag(passorfail) OVER w AS prev_passorfail FROM t WINDOW w AS (PARTITION BY mold_code ORDER BY ts, id)),
r AS (SELECT *, coalesce(working = '가동' AND prev_working = '정지', FALSE) AS is_restart FROM l)"""
)


def _restart_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.restart_events(shots(spark, tables_dir))


def restart_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shot with its mold's previous state and whether it restarts the mold."""
    e = _restart_events(spark, tables_dir)
    return e.select(S.KEY, S.MOLD, "ts", S.STATE, f"prev_{S.STATE}", "is_restart")


RESTART_TRANSITIONS_SQL = "WITH " + MOLD_LAG_CTE + "\nSELECT id, mold_code, ts, working, prev_working, is_restart FROM r"


def previous_shot_by_mold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shot with the previous shot of the same mold in time order."""
    e = _restart_events(spark, tables_dir)
    return e.select(S.KEY, S.MOLD, "prev_id", "prev_ts", "prev_working", "prev_passorfail")


PREVIOUS_SHOT_BY_MOLD_SQL = (
    "WITH " + MOLD_LAG_CTE + "\nSELECT id, mold_code, prev_id, prev_ts, prev_working, prev_passorfail FROM r"
)


def downtime_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restart with the seconds since the stopped shot before it."""
    return sequences.downtime_events(_restart_events(spark, tables_dir))


DOWNTIME_EVENTS_SQL = (
    "WITH " + MOLD_LAG_CTE
    + "\nSELECT id, mold_code, prev_ts, ts, epoch_us(ts - prev_ts) / 1e6 AS downtime_sec FROM r WHERE is_restart"
)


def downtime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart count and mean, minimum and maximum downtime per mold that restarted."""
    return sequences.downtime_summary(downtime_events(spark, tables_dir))


DOWNTIME_SUMMARY_SQL = (
    "WITH " + MOLD_LAG_CTE + """,
d AS (SELECT mold_code, epoch_us(ts - prev_ts) / 1e6 AS downtime_sec FROM r WHERE is_restart)
SELECT mold_code, count(*) AS events, avg(downtime_sec) AS mean_sec, min(downtime_sec) AS min_sec,
       max(downtime_sec) AS max_sec FROM d GROUP BY 1"""
)


def outcome_after_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each restart-shot label given the label of the stopped shot before it."""
    from castlens.operators.profiling import crosstab

    e = _restart_events(spark, tables_dir).filter("is_restart")
    pairs = e.select(
        F.col("prev_passorfail").cast("int").alias("prev_passorfail"), F.col(S.LABEL).cast("int").alias(S.LABEL)
    )
    return crosstab(pairs, "prev_passorfail", S.LABEL, normalize="index")


OUTCOME_AFTER_RESTART_SQL = (
    "WITH " + MOLD_LAG_CTE + """,
k AS (SELECT CAST(prev_passorfail AS INTEGER) AS prev_passorfail, CAST(passorfail AS INTEGER) AS passorfail FROM r
      WHERE is_restart AND prev_passorfail IS NOT NULL AND passorfail IS NOT NULL),
g AS (SELECT a.prev_passorfail, b.passorfail FROM (SELECT DISTINCT prev_passorfail FROM k) a,
      (SELECT DISTINCT passorfail FROM k) b),
c AS (SELECT prev_passorfail, passorfail, count(*) AS n FROM k GROUP BY 1, 2),
tot AS (SELECT prev_passorfail, count(*) AS total FROM k GROUP BY 1)
SELECT g.prev_passorfail, g.passorfail, CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) / tot.total AS share
FROM g LEFT JOIN c USING (prev_passorfail, passorfail) JOIN tot USING (prev_passorfail)"""
)


def restart_counts_by_mold_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restarts per mold, judged against the previous shot of the same mold."""
    return sequences.transition_counts(_restart_events(spark, tables_dir), "is_restart", [S.MOLD])


RESTART_COUNTS_BY_MOLD_LAG_SQL = (
    "WITH " + MOLD_LAG_CTE + "\nSELECT mold_code, count(*) FILTER (WHERE is_restart) AS restart_count FROM r GROUP BY 1"
)


def _global_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = shots(spark, tables_dir)
    return sequences.previous_global(s, [S.KEY, S.MOLD, S.STATE, S.LABEL])


def restart_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restarts per mold, judged against the previous row of the whole table
    ordered by date text, production number and id."""
    prev = _global_previous(spark, tables_dir)
    flagged = prev.withColumn("is_restart", sequences.is_transition(F.col(S.STATE), F.col("prev_working")))
    return sequences.transition_counts(flagged, "is_restart", [S.MOLD])


_GLOBAL_LAG_CTE = (
    UNIQUE_SHOTS_CTE
    + """,
g AS (SELECT *, lag(id) OVER w AS prev_id, lag(mold_code) OVER w AS prev_mold_code, lag(working) OVER w AS prev_working,
      lag(passorfail) OVER w AS prev_passorfail FROM s WINDOW w AS (ORDER BY time, count, id))"""
)

RESTART_COUNTS_GLOBAL_SQL = (
    "WITH " + _GLOBAL_LAG_CTE
    + "\nSELECT mold_code, count(*) FILTER (WHERE working = '가동' AND prev_working = '정지') AS restart_count"
    + " FROM g GROUP BY 1"
)


def previous_row_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shot with the state and label of the preceding row of the whole table."""
    prev = _global_previous(spark, tables_dir)
    return prev.select(S.KEY, S.MOLD, "prev_id", "prev_mold_code", "prev_working", "prev_passorfail")


PREVIOUS_ROW_GLOBAL_SQL = (
    "WITH " + _GLOBAL_LAG_CTE + "\nSELECT id, mold_code, prev_id, prev_mold_code, prev_working, prev_passorfail FROM g"
)

_NEIGHBOUR_COLS = [S.KEY, S.MOLD, "time", "date", "count", S.STATE, S.LABEL]


def suspect_row_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shot whose (date, mold, production number) repeats, with its id-order neighbours."""
    s = shots(spark, tables_dir)
    keys = ["time", S.MOLD, "count"]
    repeated = (
        s.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("__ids")).filter(F.col("__ids") > 1).drop("__ids")
    )
    near = sequences.neighbours_by_key(s, _NEIGHBOUR_COLS)
    suspects = near.join(repeated, keys, "left_semi")
    me = F.struct(*[F.col(c) for c in _NEIGHBOUR_COLS])
    before = F.when(F.col("prev_id").isNotNull(), F.struct(*[F.col(f"prev_{c}").alias(c) for c in _NEIGHBOUR_COLS]))
    after = F.when(F.col("next_id").isNotNull(), F.struct(*[F.col(f"next_{c}").alias(c) for c in _NEIGHBOUR_COLS]))
    three = F.array(
        F.struct(F.lit(-1).alias("offset"), before.alias("r")),
        F.struct(F.lit(0).alias("offset"), me.alias("r")),
        F.struct(F.lit(1).alias("offset"), after.alias("r")),
    )
    rows = suspects.select(F.col(S.KEY).alias("anchor_id"), F.inline(three)).filter(F.col("r").isNotNull())
    return rows.select("anchor_id", "offset", *[F.col(f"r.{c}").alias(c) for c in _NEIGHBOUR_COLS])


SUSPECT_ROW_NEIGHBOURS_SQL = (
    "WITH " + UNIQUE_SHOTS_CTE
    + """,
o AS (SELECT id, mold_code, time, date, count, working, passorfail, row_number() OVER (ORDER BY id) AS rn FROM s),
k AS (SELECT time, mold_code, count FROM s WHERE time IS NOT NULL AND mold_code IS NOT NULL AND count IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(*) > 1),
a AS (SELECT o.id AS anchor_id, o.rn FROM o JOIN k USING (time, mold_code, count)),
x AS (SELECT a.anchor_id, CAST(o.rn - a.rn AS INTEGER) AS "offset", o.* EXCLUDE (rn) FROM a JOIN o
      ON o.rn BETWEEN a.rn - 1 AND a.rn + 1)
SELECT anchor_id, "offset", id, mold_code, time, date, count, working, passorfail FROM x"""
)


def daily_mold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily board per mold: shots, defects, defect rate, trial shots, restarts, downtime."""
    e = _restart_events(spark, tables_dir)
    down = F.when(F.col("is_restart"), seconds_between("prev_ts", "ts"))
    return (
        e.groupBy(F.to_date("ts").alias("day"), S.MOLD)
        .agg(
            F.count(F.lit(1)).alias("shots"),
            F.count(S.LABEL).alias("labelled"),
            F.count_if(F.col(S.LABEL) == 1).alias("defects"),
            F.count_if(F.col(S.TRIAL).eqNullSafe(F.lit(S.TRIAL_MARK))).alias("trial_shots"),
            F.count_if("is_restart").alias("restarts"),
            F.coalesce(F.sum(down), F.lit(0.0)).alias("downtime_sec"),
        )
        .withColumn("defect_rate", F.try_divide(F.col("defects").cast("double"), F.col("labelled")))
        .select("day", S.MOLD, "shots", "labelled", "defects", "defect_rate", "trial_shots", "restarts", "downtime_sec")
    )


DAILY_MOLD_SUMMARY_SQL = (
    "WITH " + MOLD_LAG_CTE + """
SELECT CAST(ts AS DATE) AS day, mold_code, count(*) AS shots, count(passorfail) AS labelled,
       count(*) FILTER (WHERE passorfail = 1) AS defects,
       CASE WHEN count(passorfail) > 0 THEN (count(*) FILTER (WHERE passorfail = 1)) / count(passorfail) END AS defect_rate,
       count(*) FILTER (WHERE tryshot_signal = 'D') AS trial_shots, count(*) FILTER (WHERE is_restart) AS restarts,
       coalesce(sum(CASE WHEN is_restart THEN epoch_us(ts - prev_ts) / 1e6 END), 0.0) AS downtime_sec
FROM r GROUP BY 1, 2"""
)


def mold_restart_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mold: restarts, mean downtime, defect rate overall and on restart shots."""
    e = _restart_events(spark, tables_dir)
    restart = F.col("is_restart")
    label = F.col(S.LABEL)
    return e.groupBy(S.MOLD).agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(restart).alias("restarts"),
        F.avg(F.when(restart, seconds_between("prev_ts", "ts"))).alias("mean_downtime_sec"),
        F.avg(F.when(label.isNotNull(), (label == 1).cast("double"))).alias("defect_rate"),
        F.avg(F.when(restart & label.isNotNull(), (label == 1).cast("double"))).alias("restart_defect_rate"),
    )


MOLD_RESTART_QUALITY_SQL = (
    "WITH " + MOLD_LAG_CTE + """
SELECT mold_code, count(*) AS shots, count(*) FILTER (WHERE is_restart) AS restarts,
       avg(CASE WHEN is_restart THEN epoch_us(ts - prev_ts) / 1e6 END) AS mean_downtime_sec,
       avg(CASE WHEN passorfail IS NOT NULL THEN CAST(passorfail = 1 AS DOUBLE) END) AS defect_rate,
       avg(CASE WHEN is_restart AND passorfail IS NOT NULL THEN CAST(passorfail = 1 AS DOUBLE) END) AS restart_defect_rate
FROM r GROUP BY 1"""
)


def _id_blocks() -> scan.Blocks:
    """Blocks for scans over each mold in id order."""
    return scan.key_blocks(S.KEY)


def interpolate_molten_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interior and trailing melt-temperature gaps per mold, filled by linear interpolation."""
    s = shots(spark, tables_dir).select(S.KEY, S.MOLD, "molten_temp")
    out = imputation.interpolate(s, "molten_temp", [S.MOLD], [S.KEY], "molten_temp_interp", _id_blocks())
    return out.select(S.KEY, S.MOLD, "molten_temp", "molten_temp_interp")


_INTERP_CTE = """
p AS (SELECT id, mold_code, molten_temp, row_number() OVER (PARTITION BY mold_code ORDER BY id) AS pos FROM base),
q AS (SELECT *,
      last(CASE WHEN molten_temp IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS p0,
      last(molten_temp IGNORE NULLS) OVER wb AS v0,
      first(CASE WHEN molten_temp IS NOT NULL THEN pos END IGNORE NULLS) OVER wa AS p1,
      first(molten_temp IGNORE NULLS) OVER wa AS v1
      FROM p WINDOW wb AS (PARTITION BY mold_code ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    wa AS (PARTITION BY mold_code ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
i AS (SELECT id, mold_code, molten_temp,
      CASE WHEN molten_temp IS NOT NULL THEN molten_temp
           WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN v0 + (v1 - v0) * (pos - p0) / (p1 - p0)
           WHEN p0 IS NOT NULL THEN v0 END AS molten_temp_interp FROM q)"""

INTERPOLATE_MOLTEN_TEMP_SQL = (
    "WITH " + UNIQUE_SHOTS_CTE + ",\nbase AS (SELECT * FROM s)," + _INTERP_CTE + "\nSELECT * FROM i"
)


def fill_molten_temp_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every melt-temperature gap per mold filled: interpolation, then the mold median."""
    s = shots(spark, tables_dir).select(S.KEY, S.MOLD, "molten_temp")
    out = imputation.fill_gaps(s, "molten_temp", [S.MOLD], [S.KEY], _id_blocks(), "molten_temp_filled")
    return out.select(S.KEY, S.MOLD, "molten_temp", "molten_temp_filled")


FILL_MOLTEN_TEMP_GAPS_SQL = (
    "WITH " + UNIQUE_SHOTS_CTE + ",\nbase AS (SELECT * FROM s)," + _INTERP_CTE + """,
m AS (SELECT mold_code, median(molten_temp_interp) AS med FROM i GROUP BY 1)
SELECT id, mold_code, molten_temp, coalesce(molten_temp_interp, med) AS molten_temp_filled FROM i LEFT JOIN m USING (mold_code)"""
)


def fill_group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing molten volume filled with the exact median of the same mold."""
    s = shots(spark, tables_dir).select(S.KEY, S.MOLD, "molten_volume")
    out = imputation.fill_group_median(s, "molten_volume", [S.MOLD], "molten_volume_filled")
    return out.select(S.KEY, S.MOLD, "molten_volume", "molten_volume_filled")


FILL_VOLUME_BY_MOLD_MEDIAN_SQL = (
    "WITH " + UNIQUE_SHOTS_CTE + """,
m AS (SELECT mold_code, median(molten_volume) AS med FROM s GROUP BY 1)
SELECT id, mold_code, molten_volume, coalesce(molten_volume, med) AS molten_volume_filled FROM s LEFT JOIN m USING (mold_code)"""
)

PREPARED_COLUMNS = [
    c for c in S.SHOT_COLUMNS if c not in S.TRAINING_DROPPED and c != "molten_temp"
] + ["molten_temp_filled"]


def kept_shots(df: DataFrame) -> DataFrame:
    """Shots that training may use: neither mostly empty nor trial shots."""
    return cleaning.exclude_value(cleaning.drop_sparse_rows(df, 16, S.SHOT_COLUMNS), S.TRIAL, S.TRIAL_MARK)


def prepared_shots(df: DataFrame) -> DataFrame:
    """The cleaned training table from unique shots.

    Drops mostly-empty rows and trial shots (before filling, so trial shots
    never anchor an interpolation), fills melt temperature per mold and drops
    the columns training does not use. The ordered scans run on the three
    columns they need, checkpointed once to the session's checkpoint folder:
    the sparse-row rule reads every column, and without the checkpoint each
    scan branch would read the full-width table again. Only shots whose
    temperature was missing are joined with the filled values on the unique
    id, so the wide rows of all others are never shuffled.
    """
    kept, temp = kept_shots(df), F.col("molten_temp")
    narrow = kept.select(S.KEY, S.MOLD, "molten_temp").checkpoint(eager=True)
    filled = imputation.fill_gaps(narrow, "molten_temp", [S.MOLD], [S.KEY], _id_blocks(), "molten_temp_filled")
    filled = filled.where(temp.isNull()).select(F.col(S.KEY).alias("__key"), "molten_temp_filled")
    gaps = kept.where(temp.isNull()).join(filled, F.col(S.KEY).eqNullSafe(F.col("__key")), "left")
    known = kept.where(temp.isNotNull()).withColumn("molten_temp_filled", temp)
    return known.select(*PREPARED_COLUMNS).unionByName(gaps.select(*PREPARED_COLUMNS))


def write_prepared_shots(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the cleaned training table as Parquet below ``out_dir``; returns its path."""
    path = posixpath.join(out_dir, "prepared_shots")
    prepared_shots(shots(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return path


def prepare_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned training table, written to the shared work folder and read back."""
    path = write_prepared_shots(spark, tables_dir, new_output_dir(spark, "prepared_shots"))
    return spark.read.parquet(path)


PREPARE_SHOTS_SQL = (
    "WITH " + UNIQUE_SHOTS_CTE + """,
base AS (SELECT * FROM s WHERE ("""
    + " + ".join(f'(CASE WHEN "{c}" IS NOT NULL THEN 1 ELSE 0 END)' for c in S.SHOT_COLUMNS)
    + """) >= 16 AND tryshot_signal IS DISTINCT FROM 'D'),"""
    + _INTERP_CTE
    + """,
m AS (SELECT mold_code, median(molten_temp_interp) AS med FROM i GROUP BY 1)
SELECT b.* EXCLUDE (line, name, mold_name, emergency_stop, registration_time, tryshot_signal, molten_temp),
       coalesce(i.molten_temp_interp, m.med) AS molten_temp_filled
FROM base b JOIN i USING (id) LEFT JOIN m ON m.mold_code = b.mold_code"""
)
