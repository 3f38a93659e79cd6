"""Exact search for the vectors with the largest inner products, by blocks that can be skipped.

1. Vectors are sorted so that similar ones stand together: by the nearest of a few sampled vectors.
   Runs of neighbours form blocks, each with the smallest and largest value of every component.
2. These give the most that any vector of a block can score with a query. Each query takes the
   blocks in falling order of that bound and scores whole blocks.
3. It stops once the bound falls below its k-th best score so far. The sampled vectors give a first
   value for that score, so a task can skip blocks from its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.llm.best_rows import BestRows, best_of_all
from castlens.sources.tables import read_table

#: Vectors per block.
BLOCK_ROWS = 64
#: Vectors that a task orders and searches together.
GROUP_ROWS = 1 << 16
#: Queries searched in one pass over the vectors; more of them take further passes.
PASS_QUERIES = 8192
#: At most so many sampled vectors decide the order of the others; they don't affect the result.
SAMPLE_ROWS = 1024


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null for vectors with a null or non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows, filled up with zeros or cut to the given width."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), max(width or 0, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out[:, :width]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of a and b; in floating point where that is exact, as it is faster."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The most that a vector between low and high can score, per query and block."""
    most = np.maximum(np.abs(low), np.abs(high)).max(initial=0)
    if float(np.abs(queries).max(initial=0)) * float(most) * queries.shape[1] >= 2**52:
        return np.full((len(queries), len(low)), np.iinfo(np.int64).max)
    return _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)


def _nearest_sample(sample: np.ndarray):
    """Add the number of the sampled vector nearest to each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = sample.astype(float)
        for batch in batches:
            rows = _matrix(batch.column(1), sample.shape[1]).astype(float)
            near = np.argmin((points**2).sum(1) - 2 * rows @ points.T, axis=1) if len(points) else np.zeros(len(rows), int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32))], ["id", "vector", "near"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors in groups of bounded size, in the order they come in."""
    held, count = [], 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), _matrix(batch.column(1), width)))
        count += len(batch)
        if count >= GROUP_ROWS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held)))


def _search(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
    """The best vectors of one task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(len(queries), k, least)
        for ids, rows in _groups(batches, queries.shape[1]):
            starts = np.arange(0, len(rows), BLOCK_ROWS)
            bounds = _bounds(queries, np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts))
            order = np.argsort(-bounds, axis=1)
            open_queries, done, step = np.arange(len(queries)), 0, 1
            while len(open_queries) and done < len(starts):
                # Each query takes its next blocks; a block is scored once for all queries that want it.
                wanted = order[open_queries, done : done + step]
                worth = np.take_along_axis(bounds[open_queries], wanted, 1) >= best.least[open_queries, None]
                query, block = np.repeat(open_queries, wanted.shape[1])[worth.ravel()], wanted[worth]
                by_block = np.argsort(block, kind="stable")
                for group in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
                    if len(group):
                        low = starts[block[group[0]]]
                        score = _products(queries[query[group]], rows[low : low + BLOCK_ROWS])
                        row, column = np.nonzero(score >= best.least[query[group], None])
                        other = ids[low + column] != query_ids[query[group]][row]
                        best.add(query[group][row[other]], ids[low + column[other]], score[row[other], column[other]])
                open_queries = open_queries[worth.all(1)]
                done, step = done + step, 2 * step
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[best.group]), pa.array(best.id), pa.array(best.score)], ["query_id", "vec_id", "score"])

    return run


def _least_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query among these vectors: no worse one can be among its k best of all."""
    least = np.full(len(queries), np.iinfo(np.int64).min)
    if len(ids) > k:
        score = _products(queries, rows)
        score[query_ids[:, None] == ids] = np.iinfo(np.int64).min
        least = np.partition(score, -k, axis=1)[:, -k]
    return least


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the largest inner products for each query: query_id, rank, vec_id, score.

    Both tables have ``id`` (long, unique) and ``vector`` (array of long). A query is not compared with
    the vector of its own id. Equal scores go by ascending vec_id. Rows with a null id or vector take
    no part; a vector with fewer components than a query has zeros for the rest, one with more is read
    as far as the query goes. Scores are exact while they fit a long.

    Queries are read in passes of ``PASS_QUERIES``, so only that many are sent to the tasks at once.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector") for x in (vectors, queries))
    total = vectors.count()
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(max(1, total // SAMPLE_ROWS))) == 0).limit(SAMPLE_ROWS).toArrow()
    points = _matrix(sample["vector"])
    near = vectors.mapInArrow(_nearest_sample(points), "id long, vector array<long>, near int")
    ordered = near.repartitionByRange("near", "id").sortWithinPartitions("near", "id").select("id", "vector").checkpoint()
    passes = -(-queries.count() // PASS_QUERIES)
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for number in range(passes):
        batch = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        if not len(batch):
            continue
        ids, rows = batch["id"].to_numpy(), _matrix(batch["vector"])
        least = _least_scores(ids, rows, sample["id"].to_numpy(), _matrix(sample["vector"], rows.shape[1]), k)
        best = ordered.mapInArrow(_search(ids, rows, least, k), "query_id long, vec_id long, score long")
        found = found.union(best_of_all(best, "query_id", k, F.desc("score"), F.col("vec_id")).select("query_id", "rank", "vec_id", "score"))
    return found


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar vectors for every hundredth stored embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.where("id % 100 = 0"))
