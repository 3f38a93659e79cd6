"""Restart, downtime, previous-row and gap-filling jobs against their reference SQL."""

from __future__ import annotations

import pytest

from castlens.plans import sequences as Q
from tests.oracle import assert_same

PAIRS = [
    (Q.restart_transitions, Q.RESTART_TRANSITIONS_SQL),
    (Q.previous_shot_by_mold, Q.PREVIOUS_SHOT_BY_MOLD_SQL),
    (Q.downtime_events, Q.DOWNTIME_EVENTS_SQL),
    (Q.downtime_summary, Q.DOWNTIME_SUMMARY_SQL),
    (Q.outcome_after_restart, Q.OUTCOME_AFTER_RESTART_SQL),
    (Q.restart_counts_by_mold_lag, Q.RESTART_COUNTS_BY_MOLD_LAG_SQL),
    (Q.restart_counts, Q.RESTART_COUNTS_GLOBAL_SQL),
    (Q.previous_row_global, Q.PREVIOUS_ROW_GLOBAL_SQL),
    (Q.suspect_row_neighbours, Q.SUSPECT_ROW_NEIGHBOURS_SQL),
    (Q.daily_mold_summary, Q.DAILY_MOLD_SUMMARY_SQL),
    (Q.mold_restart_quality, Q.MOLD_RESTART_QUALITY_SQL),
    (Q.interpolate_molten_temp, Q.INTERPOLATE_MOLTEN_TEMP_SQL),
    (Q.fill_molten_temp_gaps, Q.FILL_MOLTEN_TEMP_GAPS_SQL),
    (Q.fill_group_median, Q.FILL_VOLUME_BY_MOLD_MEDIAN_SQL),
    (Q.prepare_shots, Q.PREPARE_SHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql_on_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_restart_needs_both_states(spark):
    from pyspark.sql import functions as F

    from castlens.operators.sequences import is_transition

    df = spark.createDataFrame([("정지", None), (None, "정지"), ("가동", "정지"), ("가동", None)], "s string, p string")
    got = [r[0] for r in df.select(is_transition(F.col("s"), F.col("p"))).collect()]
    assert got == [False, False, True, False]
