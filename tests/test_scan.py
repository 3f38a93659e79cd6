"""Block-carry scans equal plain whole-partition computations, whatever the block sizes."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from castlens.operators import imputation, scan, sequences


def _frame(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice([1, 1, 1, 1, 2, 3])  # group 1 is hot
        v = None if rng.random() < 0.45 else float(rng.randint(0, 50))
        rows.append((i * 3 + rng.randint(0, 2), g, v))
    return rows


def _pandas_interp(pdf: pd.DataFrame) -> pd.Series:
    out = []
    for _, grp in pdf.sort_values("k").groupby("g", sort=False):
        s = grp["v"].reset_index(drop=True)
        filled = s.interpolate(method="linear", limit_direction="forward")
        out.append(pd.Series(filled.values, index=grp["k"].values))
    return pd.concat(out)


@pytest.mark.parametrize("coarse,fine", [(64, 8), (16, 4), (1 << 20, 1 << 10), (4, 2)])
def test_previous_and_next_row_match_lag(spark, coarse, fine):
    rows = _frame(coarse + fine)
    df = spark.createDataFrame(rows, "k long, g int, v double")
    blocks = scan.key_blocks("k", coarse, fine)
    got = scan.previous_row(df, ["g"], ["k"], ["k", "v"], blocks, "p_")
    got = scan.previous_row(got, ["g"], ["k"], ["k"], blocks, "n_", reverse=True).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "g", "v"]).sort_values("k")
    pdf["p_k"] = pdf.groupby("g")["k"].shift(1)
    pdf["n_k"] = pdf.groupby("g")["k"].shift(-1)
    m = got.merge(pdf, on="k", suffixes=("", "_want"))
    assert len(m) == len(rows)
    assert (m["p_k"].fillna(-1) == m["p_k_want"].fillna(-1)).all()
    assert (m["n_k"].fillna(-1) == m["n_k_want"].fillna(-1)).all()


@pytest.mark.parametrize("coarse,fine", [(64, 8), (4, 2)])
def test_global_previous_row(spark, coarse, fine):
    rows = _frame(7)
    df = spark.createDataFrame(rows, "k long, g int, v double")
    got = scan.previous_row(df, [], ["k"], ["g"], scan.key_blocks("k", coarse, fine)).toPandas().sort_values("k")
    want = pd.DataFrame(rows, columns=["k", "g", "v"]).sort_values("k")["g"].shift(1)
    assert list(got["prev_g"].fillna(-1)) == list(want.fillna(-1))


@pytest.mark.parametrize("coarse,fine", [(64, 8), (16, 4), (4, 2)])
def test_position_and_interpolation_match_pandas(spark, coarse, fine):
    rows = _frame(coarse * fine)
    df = spark.createDataFrame(rows, "k long, g int, v double")
    blocks = scan.key_blocks("k", coarse, fine)
    pos = scan.row_position(df, ["g"], ["k"], blocks).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "g", "v"]).sort_values("k")
    pdf["want"] = pdf.groupby("g").cumcount() + 1
    m = pos.merge(pdf[["k", "want"]], on="k")
    assert (m["pos"] == m["want"]).all()
    got = imputation.interpolate(df, "v", ["g"], ["k"], "vi", blocks).toPandas().set_index("k")["vi"]
    want = _pandas_interp(pdf)
    both = pd.concat([got.rename("got"), want.rename("want")], axis=1)
    assert ((both["got"] - both["want"]).abs().fillna(0) < 1e-9).all()
    assert (both["got"].isna() == both["want"].isna()).all()


def test_hand_case_interpolation_and_median_fill(spark):
    df = spark.createDataFrame(
        [(i, 1, v) for i, v in enumerate([None, 10.0, None, None, 40.0, None])], "k long, g int, v double"
    )
    blocks = scan.key_blocks("k", 4, 2)
    interp = imputation.interpolate(df, "v", ["g"], ["k"], "vi", blocks).orderBy("k").collect()
    assert [r["vi"] for r in interp] == [None, 10.0, 20.0, 30.0, 40.0, 40.0]
    filled = imputation.fill_gaps(df, "v", ["g"], ["k"], blocks, "vf").orderBy("k").collect()
    assert [r["vf"] for r in filled] == [30.0, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_whole_null_block_is_carried_over(spark):
    vals = [1.0, None, None, None, None, None, None, 8.0]
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate(vals)], "k long, g int, v double")
    out = imputation.interpolate(df, "v", ["g"], ["k"], "vi", scan.key_blocks("k", 4, 2)).orderBy("k").collect()
    assert [r["vi"] for r in out] == [float(i + 1) for i in range(8)]


def test_time_blocks_follow_time_order(spark):
    df = spark.createDataFrame(
        [(1, "2031-01-06 23:59:59"), (2, "2031-01-07 00:00:00"), (3, "2031-01-06 00:00:01")], "id long, t string"
    ).withColumn("ts", F.to_timestamp("t").cast("timestamp_ntz"))
    got = scan.previous_row(df, [], ["ts", "id"], ["id"], scan.time_blocks("ts", 60)).orderBy("id").collect()
    assert [r["prev_id"] for r in got] == [3, 1, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Seoul"])
def test_restarts_do_not_depend_on_the_session_zone(spark, zone):
    # In New York, clocks go from 02:00 to 03:00 on this night.
    shots = [(1, "2031-03-09 01:40:00", "가동"), (2, "2031-03-09 02:50:00", "정지"), (3, "2031-03-09 03:05:00", "가동"), (4, "2031-03-09 03:20:30", "가동")]
    rows = spark.createDataFrame([(i, 1, at, state, 0.0) for i, at, state in shots], "id long, mold_code int, registration_time string, working string, passorfail double")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        events = sequences.restart_events(rows)
        assert [tuple(r) for r in events.orderBy("id").select("id", "prev_id", "is_restart").collect()] == [(1, None, False), (2, 1, False), (3, 2, True), (4, 3, False)]
        assert [r.downtime_sec for r in sequences.downtime_events(events).collect()] == [900.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_gaps_are_interpolated_once(spark, capsys):
    df = spark.createDataFrame([(i, 1, None if i % 3 else float(i)) for i in range(20)], "id long, g int, v double")
    filled = imputation.fill_gaps(df, "v", ["g"], ["id"], scan.key_blocks("id"))
    filled.explain()
    assert "__blk" not in capsys.readouterr().out
    assert filled.where("v_filled IS NULL").count() == 0
