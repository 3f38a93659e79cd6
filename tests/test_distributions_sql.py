"""Distribution tables against their reference SQL, plus the laws they promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from castlens.operators import distributions as D
from castlens.plans import distributions as Q
from tests.oracle import assert_same

PAIRS = [
    (Q.histogram_equal_width, Q.SENSOR_HISTOGRAM_SQL),
    (Q.class_density_histogram, Q.CLASS_DENSITY_HISTOGRAM_SQL),
    (Q.kde_by_label, Q.KDE_BY_LABEL_SQL),
    (Q.violin_stats, Q.VIOLIN_STATS_SQL),
    (Q.box_stats, Q.BOX_STATS_SQL),
    (Q.ecdf_by_label, Q.ECDF_BY_LABEL_SQL),
    (Q.joint_temperature_grid, Q.JOINT_TEMPERATURE_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql_on_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_class_densities_integrate_to_one(spark, small_dir):
    df = Q.class_density_histogram(spark, small_dir)
    sums = df.groupBy("feature", "passorfail").agg(F.sum(F.col("density") * (F.col("hi") - F.col("lo"))).alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())


def test_kde_integrates_to_about_one(spark, small_dir):
    df = Q.kde_by_label(spark, small_dir)
    step = df.groupBy("feature", "passorfail").agg(
        ((F.max("x") - F.min("x")) / 199).alias("dx"), F.sum("density").alias("s")
    )
    assert all(abs(r["s"] * r["dx"] - 1.0) < 0.02 for r in step.collect())


def test_histogram_edge_cases(spark):
    df = spark.createDataFrame([("a", v) for v in [0.0, 2.0, 4.0, 6.0, 8.0, 10.0]] + [("b", 5.0)], "feature string, value double")
    hist = {(r["feature"], r["bin"]): r for r in D.equal_width_histogram(df, 5).collect()}
    assert hist[("a", 4)]["n"] == 2  # the maximum falls in the last bin
    assert [hist[("a", i)]["n"] for i in range(5)] == [1, 1, 1, 1, 2]
    b = [hist[("b", i)] for i in range(5)]
    assert b[0]["lo"] == 4.5 and b[4]["hi"] == 5.5 and sum(r["n"] for r in b) == 1


def test_whiskers_are_observed_values(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    df = spark.createDataFrame([("a", 0, v) for v in vals], "feature string, passorfail int, value double")
    r = D.box_stats(df, ["feature", "passorfail"]).collect()[0]
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 5.0, 1)


def test_bundles_run(spark, small_dir):
    assert Q.mold_histogram_with_density(spark, small_dir).filter(F.col("n") > 0).count() > 0
    sections = {r["section"] for r in Q.analyze_feature(spark, small_dir).select("section").distinct().collect()}
    assert sections == {"summary", "histogram", "kde", "box", "violin", "ecdf", "decile"}
