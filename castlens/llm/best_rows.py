"""The highest-scoring rows of many groups at once: within a task, and over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of tasks whose best rows are merged before those of all runs are.
_RUNS = 256


class BestRows:
    """The k best rows seen so far of each group: highest score first, then smallest id.

    Holds k rows per group and what was added since the last merge, however many rows pass.
    """

    def __init__(self, groups: int, k: int, least: np.ndarray):
        """``least``: the smallest score that can still count, per group."""
        self.k = k
        self.least = least.astype(np.int64)
        #: The id of the last row that counts; a row of equal score and larger id does not.
        self.last_id = np.full(groups, np.iinfo(np.int64).max)
        self.group, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Take in new rows; none may have been added before."""
        fit = (score > self.least[group]) | ((score == self.least[group]) & (ids <= self.last_id[group]))
        if not fit.any():
            return
        group, ids, score = (np.concatenate([old, new[fit]]) for old, new in ((self.group, group), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, group))
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept = rank < self.k
        self.group, self.id, self.score = group[kept], ids[order][kept], score[order][kept]
        full = self.group[rank[kept] == self.k - 1]
        at = np.flatnonzero(rank[kept] == self.k - 1)
        self.least[full], self.last_id[full] = self.score[at], self.id[at]


def best_of_all(rows: DataFrame, group: str, k: int, *order: Column) -> DataFrame:
    """Number each group's first k rows in this order, from 1, in the column ``rank``.

    Meant for rows of which each task has at most k per group. Runs of tasks are merged first, so the
    last step gets a bounded number of rows per group, however many tasks there were.
    """
    runs = Window.partitionBy(group, "run").orderBy(*order)
    merged = rows.withColumn("run", F.spark_partition_id() % _RUNS).withColumn("rank", F.row_number().over(runs)).where(F.col("rank") <= k)
    return merged.drop("run").withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= k)
