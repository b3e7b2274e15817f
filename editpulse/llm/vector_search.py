"""Exact top-k search by inner product with a threshold algorithm.

Vectors are cut into blocks of bounded size, and every block of queries meets
every block of candidates in its own task. A block keeps one sorted list of
candidates per dimension. The lists are read from both ends at the same pace,
so all queries see the same candidates first: those that are extreme in some
dimension. What is left can't score more than the values at the reading
positions allow. A query stops once that bound is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.llm.words import saved

TOP = 10
SCALE = 1024
CANDIDATES = 8192
QUERIES = 1024
# Entries read from each end of every list before the first bound.
FIRST_READ = 32


def _best(keys: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest keys of each row, in falling order."""
    if keys.shape[1] > k and keys.dtype != object:
        keys = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:]
    return np.sort(keys, axis=1)[:, ::-1][:, :k]


def threshold_search(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray,
                     k: int = TOP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` rows of ``vectors`` for each query, as (query, row, score).

    Both are integer matrices with a column per dimension. Equal scores go to
    the smaller row. ``own`` holds the row that each query may not find, or -1.
    """
    n, dims = vectors.shape
    largest = [max((abs(int(f(m))) for f in (np.min, np.max)), default=0) if m.size else 0 for m in (queries, vectors)]
    bound = max(1, dims) * largest[0] * largest[1] + 1
    if bound < 1 << 53 and bound * n < 1 << 62:
        exact, product = np.int64, np.float64  # doubles hold every sum exactly
    else:
        exact = product = object
    lists = np.sort(vectors, axis=0)
    order = np.argsort(vectors, axis=0, kind="stable")
    # Depth at which a row is first seen from either end of any list.
    depth = np.full(n, n)
    ends = np.minimum(np.arange(n), np.arange(n)[::-1])
    for d in range(dims):
        depth[order[:, d]] = np.minimum(depth[order[:, d]], ends)
    seen = np.argsort(depth, kind="stable")
    depth = depth[seen]
    left, right = queries.astype(product), vectors.astype(product)

    # A key holds a score and, for ties, how early its row comes.
    lowest = -bound * n
    best = np.full((len(queries), k), lowest, exact)
    running = np.arange(len(queries))
    done, read = 0, FIRST_READ
    while len(running) and done < n:
        until = n if 2 * read >= n else int(np.searchsorted(depth, read))
        rows = seen[done:until]
        scores = (left[running] @ right[rows].T).astype(exact)
        keys = scores * n + (n - 1 - rows)
        keys[own[running, None] == rows] = lowest
        best[running] = _best(np.concatenate([best[running], keys], axis=1), k)
        done = until
        if done < n:
            up, down = lists[n - 1 - read].astype(product), lists[read].astype(product)
            q = left[running]
            most = (np.where(q > 0, q, 0) @ up + np.where(q < 0, q, 0) @ down).astype(exact)
            # An unseen row that ties with the k-th may still come before it.
            running = running[most >= best[running, -1] // n]
        read *= 2
    q, place = np.nonzero(best > lowest)
    keys = best[q, place]
    return q, (n - 1 - keys % n).astype(np.int64), keys // n


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of integer components, padded with zeros; huge ones stay exact as Python integers."""
    sizes = vectors.value_lengths().to_numpy()
    flat = np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64))
    if len(flat) and np.abs(flat).max() >= 1 << 62:
        flat = np.array([int(x) for x in flat], object)
    else:
        flat = flat.astype(np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)), flat.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def _search(key: tuple, queries: pa.Table, found: pa.Table, k: int) -> pa.Table:
    found = found.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    a, b = (_matrix(t["embedding"].combine_chunks()) for t in (queries, found))
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    place = {row: i for i, row in enumerate(found["row"].to_pylist())}
    own = np.array([place.get(row, -1) for row in queries["row"].to_pylist()], np.int64)
    q, r, scores = threshold_search(a, b, own, k)
    limit = np.iinfo(np.int64)
    return pa.table({
        "query_row": queries["row"].take(pa.array(q)), "query_id": queries["vec_id"].take(pa.array(q)),
        "row": found["row"].take(pa.array(r)), "vec_id": found["vec_id"].take(pa.array(r)),
        "score": pa.array(np.clip(scores, limit.min, limit.max).astype(np.int64))})


def top_matches(vectors: DataFrame, is_query, k: int = TOP) -> DataFrame:
    """The ``k`` most similar other rows of every row where ``is_query`` holds.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers).
    Components count as ``floor(1024 * x)``. Result: ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the inner product; ties go to the smaller
    ``vec_id``, a missing one last. Vectors that are null or hold a null or
    non-finite component take no part. A shorter vector counts as padded with
    zeros. Rows that share an id are searched, and found, each for itself.
    Scores beyond the range of a long become its nearest end.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = saved(vectors.where(finite).select("vec_id", x.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
                 .withColumn("row", F.monotonically_increasing_id()), "vectors")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    right, left = (max(1, ceil(n / block)) for n, block in ((size["rows"], CANDIDATES), (size["queries"], QUERIES)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("row", "vec_id", "embedding", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    asking = dealt(rows.where("asks"), "i", left, "j", right).groupBy("i", "j")
    found = dealt(rows, "j", right, "i", left).groupBy("i", "j")

    def search(key: tuple, a: pa.Table, b: pa.Table) -> pa.Table:
        return _search(key, a, b, k)

    matches = asking.cogroup(found).applyInArrow(
        search, "query_row long, query_id long, row long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return (matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
