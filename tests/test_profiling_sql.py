"""Profiling and cleaning jobs against their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from castlens.plans import profiling as P
from tests.oracle import assert_same

PAIRS = [
    (P.defect_rate_by_decile, P.DEFECT_RATE_BY_CAST_PRESSURE_DECILE_SQL),
    (P.quantile_bins, P.CAST_PRESSURE_DECILE_BINS_SQL),
    (P.analysis_table, P.ANALYSIS_TABLE_SQL),
    (P.feature_decile_rates, P.STUDIED_FEATURE_DECILE_RATES_SQL),
    (P.drop_constant_columns, P.CONSTANT_COLUMNS_SQL),
    (P.find_sparse_rows, P.SPARSE_ROWS_SQL),
    (P.exclude_trial_shots, P.TRIAL_SHOT_EXCLUSION_SQL),
    (P.holdout_furnace_volume_check, P.HOLDOUT_FURNACE_GAPS_SQL),
    (P.null_counts, P.NULL_COUNTS_SQL),
    (P.distinct_values, P.CATEGORICAL_VALUES_SQL),
    (P.distinct_counts, P.DISTINCT_COUNTS_SQL),
    (P.mold_value_counts, P.MOLD_SHOT_COUNTS_SQL),
    (P.volume_counts_by_mold, P.VOLUME_COUNTS_BY_MOLD_SQL),
    (P.extreme_volume_labels, P.EXTREME_VOLUME_LABELS_SQL),
    (P.ems_counts_by_mold, P.EMS_COUNTS_BY_MOLD_SQL),
    (P.daily_max_count, P.DAILY_MAX_COUNT_SQL),
    (P.top_values, P.TOP_SENSOR_VALUES_SQL),
    (P.profile_columns, P.PROFILE_COLUMNS_SQL),
    (P.describe_by_label, P.DESCRIBE_BY_LABEL_SQL),
    (P.iqr_outlier_summary, P.IQR_OUTLIER_SUMMARY_SQL),
    (P.iqr_outlier_rows, P.IQR_OUTLIER_ROWS_SQL),
    (P.mold_label_crosstab, P.MOLD_LABEL_SHARES_SQL),
    (P.label_by_missing_volume, P.LABEL_BY_MISSING_VOLUME_SQL),
    (P.tryshot_label_counts, P.TRYSHOT_LABEL_COUNTS_SQL),
    (P.category_coverage, P.CATEGORY_COVERAGE_SQL),
    (P.range_filter, P.PLOT_RANGE_SURVIVORS_SQL),
    (P.duplicate_count_audit, P.DUPLICATE_COUNT_AUDIT_SQL),
    (P.time_parts, P.TIME_PARTS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql_on_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_within_ten_percent(spark, small_dir):
    exact = {r["column"]: r["n_distinct"] for r in P.distinct_counts(spark, small_dir).collect()}
    approx = {r["column"]: r["n_distinct_approx"] for r in P.approx_distinct_counts(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.1 * n, c


def test_approx_quantiles_rank_error(spark, small_dir):
    import duckdb

    rows = P.approx_quantiles(spark, small_dir).collect()
    assert rows
    con = duckdb.connect()
    path = f"{small_dir}/casting_shots.parquet"
    for r in rows:
        col = r["column"].replace('"', '""')
        below, at_or_below = con.execute(
            f'SELECT count(*) FILTER (WHERE "{col}" < ?), count(*) FILTER (WHERE "{col}" <= ?) '
            f"FROM (SELECT DISTINCT * FROM read_parquet('{path}'))",
            [r["value"], r["value"]],
        ).fetchall()[0]
        target = r["p"] * r["n"]
        # Some rank of the returned value lies within 1% of n of p·n.
        assert below - 0.01 * r["n"] <= target <= at_or_below + 0.01 * r["n"], (r["column"], r["p"])


def test_table_info_counts_stored_rows(spark, small_dir):
    rows = P.table_info(spark, small_dir).orderBy("position").collect()
    assert [r["column"] for r in rows][:3] == ["id", "line", "name"]
    assert {r["type"] for r in rows} == {"bigint", "string", "int", "double"}
    assert len({r["n_rows"] for r in rows}) == 1
