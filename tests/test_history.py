"""The history of shot versions, on made-up versions and against the merged table."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from castlens import schema as S
from castlens.plans.history import shot_version_history, version_history


def _shots(spark, rows, extra=""):
    """Shots made up for the test, with an id, a melt temperature and further columns."""
    df = spark.createDataFrame(rows, "id long, molten_temp double" + extra)
    return df.withColumns({n: F.lit(None).cast(t) for n, t in S.SHOT_FIELDS if n not in df.columns})


def test_versions_of_made_up_shots(spark):
    day = lambda d: datetime.datetime(2031, 1, d)
    base = _shots(spark, [(1, 700.0), (2, None)])
    feed = _shots(
        spark,
        [
            (1, 700.0, day(1), 2, "a"),  # as stored: no new version
            (1, 710.0, day(2), 2, "b"),
            (1, 705.0, day(2), 3, "a"),  # received at the same time, further down
            (1, 700.0, day(3), 2, "c"),  # an earlier state returns
            (2, None, day(1), 5, "a"),
            (3, 1.0, day(1), 6, "a"),
        ],
        ", received_at timestamp_ntz, line_no int, feed_file string",
    )
    twice = feed.union(feed)
    for lines in (feed, twice):
        found = version_history(base, lines).select("id", "version", "molten_temp", "valid_from", "valid_to").collect()
        assert sorted(map(tuple, found), key=lambda r: r[:2]) == [
            (1, 1, 700.0, None, day(2)), (1, 2, 705.0, day(2), day(3)), (1, 3, 700.0, day(3), None),
            (2, 1, None, None, None), (3, 1, 1.0, day(1), None),
        ]
