"""Ordered scans (previous row, running position, nearest known value) that scale.

A plain ``Window.partitionBy(mold).orderBy(ts)`` sends every row of a mold to
one task, and an unpartitioned window sends the whole table there; one hot
mold can hold a third of all rows. These scans instead cut each partition into
*blocks* — columns that never decrease along the order, coarse to fine, such
as the day and a quarter hour of the shot time. Rows are windowed per
(partition, blocks), so one task sorts one block. For every block a one-row
summary (its last item, or its row count) is computed; a window over the
summaries carries those values to later blocks, level by level, and the
result is joined back on the same keys the row window is partitioned by, so
the large side is not shuffled again. The summary tables have one row per
block, bounded by the blocks' granularity rather than by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Blocks:
    """Coarse-to-fine block expressions; each must not decrease along the order."""

    exprs: tuple[Column, ...]

    @staticmethod
    def of(*exprs: Column) -> "Blocks":
        return Blocks(tuple(exprs))


_BLOCK_SENTINEL = -(2**62)


def time_blocks(ts: str | Column, slot_seconds: int = 900) -> Blocks:
    """Day and slot-of-day blocks for an order that starts with a zone-less timestamp.

    They are counted on the timestamp's own clock, so the session's zone and its
    clock changes do not matter. A null timestamp sorts first, so it maps to the
    smallest block.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(t.cast("date"))
    slot = F.floor((F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)) / slot_seconds)
    return Blocks.of(*[F.coalesce(b.cast("bigint"), F.lit(_BLOCK_SENTINEL)) for b in (day, slot)])


def key_blocks(key: str | Column, coarse: int = 1 << 20, fine: int = 1 << 10) -> Blocks:
    """Range blocks over an integer key that leads the order."""
    k = F.col(key) if isinstance(key, str) else key
    return Blocks.of(
        F.coalesce(F.floor(k / coarse), F.lit(_BLOCK_SENTINEL)),
        F.coalesce(F.floor(k / fine), F.lit(_BLOCK_SENTINEL)),
    )


def _with_blocks(df: DataFrame, blocks: Blocks) -> tuple[DataFrame, list[str]]:
    names = [f"__blk{i}" for i in range(len(blocks.exprs))]
    return df.withColumns({n: e for n, e in zip(names, blocks.exprs)}), names


def _order_cols(order_by: Sequence[str], reverse: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order_by]


def _carry_last(
    rows: DataFrame, part: list[str], blks: list[str], order_by: Sequence[str], item: str, reverse: bool
) -> DataFrame:
    """Per finest block, the last non-null ``item`` of all earlier blocks (in scan direction)."""
    pick = F.min if reverse else F.max
    key = F.struct(*[F.col(c) for c in order_by])
    level = rows.groupBy(*part, *blks).agg(
        pick(F.when(F.col(item).isNotNull(), F.struct(key.alias("k"), F.col(item).alias("v")))).alias("__last")
    )
    carried: list[DataFrame] = []
    for j in range(len(blks), 0, -1):
        parent = part + blks[: j - 1]
        order = F.col(blks[j - 1]).desc() if reverse else F.col(blks[j - 1]).asc()
        w = (Window.partitionBy(*parent) if parent else Window.partitionBy()).orderBy(order)
        w = w.rowsBetween(Window.unboundedPreceding, -1)
        prev = level.withColumn(f"__c{j}", F.last("__last", ignorenulls=True).over(w))
        carried.append(prev.select(*part, *blks[:j], f"__c{j}"))
        if j > 1:
            level = level.groupBy(*parent).agg(pick("__last").alias("__last"))
    table = carried[0]
    for j, t in zip(range(len(blks) - 1, 0, -1), carried[1:]):
        table = table.join(t, part + blks[:j], "left")
    chain = [F.col(f"__c{j}") for j in range(len(blks), 0, -1)]
    return table.select(*part, *blks, F.coalesce(*chain).getField("v").alias("__carry"))


def _carry_sum(rows: DataFrame, part: list[str], blks: list[str]) -> DataFrame:
    """Per finest block, the number of rows in all earlier blocks of its partition."""
    level = rows.groupBy(*part, *blks).agg(F.count(F.lit(1)).alias("__n"))
    carried: list[DataFrame] = []
    for j in range(len(blks), 0, -1):
        parent = part + blks[: j - 1]
        w = (Window.partitionBy(*parent) if parent else Window.partitionBy()).orderBy(blks[j - 1])
        w = w.rowsBetween(Window.unboundedPreceding, -1)
        prev = level.withColumn(f"__o{j}", F.coalesce(F.sum("__n").over(w), F.lit(0)))
        carried.append(prev.select(*part, *blks[:j], f"__o{j}"))
        if j > 1:
            level = level.groupBy(*parent).agg(F.sum("__n").alias("__n"))
    table = carried[0]
    for j, t in zip(range(len(blks) - 1, 0, -1), carried[1:]):
        table = table.join(t, part + blks[:j], "left")
    total = F.lit(0)
    for j in range(len(blks), 0, -1):
        total = total + F.col(f"__o{j}")
    return table.select(*part, *blks, total.alias("__offset"))


def previous_row(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    blocks: Blocks,
    prefix: str = "prev_",
    reverse: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` for each value: the value on the previous row in order.

    The first row of a partition gets nulls. ``order_by`` must be unique within
    a partition. With ``reverse=True`` it is the next row instead.
    """
    part = list(partition_by)
    rows, blks = _with_blocks(df, blocks)
    rows = rows.withColumn("__item", F.struct(*[F.col(v) for v in values]))
    w = Window.partitionBy(*part, *blks).orderBy(*_order_cols(order_by, reverse))
    rows = rows.withColumn("__in", F.lag("__item").over(w))
    carry = _carry_last(rows.select(*part, *blks, *order_by, "__item"), part, blks, order_by, "__item", reverse)
    joined = rows.join(carry, part + blks, "left")
    prev = F.coalesce(F.col("__in"), F.col("__carry"))
    out = joined.withColumns({f"{prefix}{v}": prev.getField(v) for v in values})
    return out.drop("__item", "__in", "__carry", *blks)


def row_position(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], blocks: Blocks, name: str = "pos"
) -> DataFrame:
    """Add the 1-based position of each row within its partition, in order."""
    part = list(partition_by)
    rows, blks = _with_blocks(df, blocks)
    w = Window.partitionBy(*part, *blks).orderBy(*_order_cols(order_by, False))
    rows = rows.withColumn("__rn", F.row_number().over(w))
    offsets = _carry_sum(rows.select(*part, *blks), part, blks)
    out = rows.join(offsets, part + blks, "left")
    return out.withColumn(name, (F.col("__rn") + F.col("__offset")).cast("long")).drop("__rn", "__offset", *blks)


def nearest_known(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    carried: Sequence[str],
    blocks: Blocks,
    before: str = "before",
    after: str = "after",
) -> DataFrame:
    """Add structs ``before`` and ``after``: the nearest rows at or before / at or after
    each row whose ``value`` is non-null, holding the ``carried`` columns and ``value``.
    """
    part = list(partition_by)
    rows, blks = _with_blocks(df, blocks)
    fields = [F.col(c) for c in dict.fromkeys([*carried, value])]
    rows = rows.withColumn("__item", F.when(F.col(value).isNotNull(), F.struct(*fields)))
    slim = rows.select(*part, *blks, *order_by, "__item")
    for name, reverse in ((before, False), (after, True)):
        w = Window.partitionBy(*part, *blks).orderBy(*_order_cols(order_by, reverse))
        w = w.rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("__in", F.last("__item", ignorenulls=True).over(w))
        carry = _carry_last(slim, part, blks, order_by, "__item", reverse)
        rows = rows.join(carry, part + blks, "left")
        rows = rows.withColumn(name, F.coalesce(F.col("__in"), F.col("__carry"))).drop("__in", "__carry")
    return rows.drop("__item", *blks)
