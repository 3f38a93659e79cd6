"""Previous-row lookups, stop-to-run transitions and downtime.

Every lookup runs on :mod:`castlens.operators.scan`, so a mold holding a large
share of all shots is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlens import schema as S
from castlens.functions import parse_timestamp, seconds_between
from castlens.operators import scan


def with_shot_time(df: DataFrame, ts: str = "ts", source: str = S.REGISTERED) -> DataFrame:
    """Add the registration time read as an instant."""
    return df.withColumn(ts, parse_timestamp(source))


def previous_by_group(
    df: DataFrame,
    values: Sequence[str],
    by: Sequence[str] = (S.MOLD,),
    ts: str = "ts",
    key: str = S.KEY,
    slot_seconds: int = 900,
    prefix: str = "prev_",
) -> DataFrame:
    """The previous shot of the same group in (time, key) order."""
    return scan.previous_row(df, by, [ts, key], values, scan.time_blocks(ts, slot_seconds), prefix)


def previous_global(
    df: DataFrame,
    values: Sequence[str],
    order_by: Sequence[str] = ("time", "count", S.KEY),
    count_block: int = 64,
    prefix: str = "prev_",
) -> DataFrame:
    """The previous row of the whole table ordered by date text, production number and key.

    Blocks are the date text and ranges of ``count_block`` production numbers,
    so no task holds more than one such slice of one day.
    """
    first, second = order_by[0], order_by[1]
    blocks = scan.Blocks.of(F.coalesce(F.col(first), F.lit("")), F.coalesce(F.floor(F.col(second) / count_block), F.lit(-1)))
    return scan.previous_row(df, [], list(order_by), values, blocks, prefix)


def neighbours_by_key(df: DataFrame, values: Sequence[str], key: str = S.KEY) -> DataFrame:
    """Attach the rows just before (``prev_``) and just after (``next_``) in key order."""
    blocks = scan.key_blocks(key)
    before = scan.previous_row(df, [], [key], values, blocks, "prev_")
    return scan.previous_row(before, [], [key], values, blocks, "next_", reverse=True)


def is_transition(state: Column, prev_state: Column, before: str = S.STOPPED, after: str = S.RUNNING) -> Column:
    """True when the state goes from ``before`` to ``after``; null on either side is no transition."""
    return F.coalesce(state.eqNullSafe(F.lit(after)) & prev_state.eqNullSafe(F.lit(before)), F.lit(False))


def restart_events(
    df: DataFrame, by: Sequence[str] = (S.MOLD,), state: str = S.STATE, target: str = S.LABEL, key: str = S.KEY
) -> DataFrame:
    """Every shot with its previous shot in its mold, and ``is_restart``."""
    timed = with_shot_time(df)
    prev = previous_by_group(timed, [key, "ts", state, target], by)
    return prev.withColumn("is_restart", is_transition(F.col(state), F.col(f"prev_{state}")))


def downtime_events(events: DataFrame, by: Sequence[str] = (S.MOLD,), key: str = S.KEY) -> DataFrame:
    """Restarts with the time since the last stopped shot before them, in seconds."""
    restarts = events.filter("is_restart")
    return restarts.select(
        key, *by, "prev_ts", "ts", seconds_between("prev_ts", "ts").alias("downtime_sec"),
    )


def downtime_summary(downtime: DataFrame, by: Sequence[str] = (S.MOLD,)) -> DataFrame:
    """Restart count and mean, minimum and maximum downtime per group that restarted."""
    return downtime.groupBy(*by).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("downtime_sec").alias("mean_sec"),
        F.min("downtime_sec").alias("min_sec"),
        F.max("downtime_sec").alias("max_sec"),
    )


def transition_counts(flagged: DataFrame, flag: str, report_by: Sequence[str], name: str = "restart_count") -> DataFrame:
    """Flagged rows per group, zeros included for groups present without any."""
    return flagged.groupBy(*report_by).agg(F.count_if(F.col(flag)).alias(name))
