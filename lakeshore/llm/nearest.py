"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised on its own, so few centroids make many
cells: a cell is a pair of centroids. A query visits cells by the summed
distance of its halves to the two centroids, nearest pair first, until it has
met a set share of the index, and ranks what it met by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches, staged
from lakeshore.sources.tables import read_table

NEIGHBOURS = 10
#: Centroids per half; there are CENTROIDS squared cells.
CENTROIDS = 16
#: Distinct vectors that the centroids are fitted to, at most; all are indexed.
TRAINING_VECTORS = 8192
#: Share of the index that a query meets. Embeddings without clear clusters need
#: over half of it to find nine in ten of their true neighbours.
ENTRIES_SHARE = 0.65
#: Vectors, and queries, that one comparison block holds on average.
BLOCK = 512
#: Pairs of vectors that are measured exactly at once.
PAIRS_AT_ONCE = 2048
QUERY_STEP = 100


def _taking_part(vector: Column) -> Column:
    """No null, and only finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Lloyd's k-means from evenly spaced starting points; empty clusters stay put."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(0)
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def nearest_pairs(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by ascending ``first[i] + second[j]`` until they hold ``wanted`` entries.

    ``sizes[i, j]`` is the number of entries of a cell; empty cells are passed over.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, met = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and met < wanted:
        _, i, j = heapq.heappop(heap)
        size = int(sizes[rows[i], columns[j]])
        if size:
            cells.append(int(rows[i]) * len(columns) + int(columns[j]))
            met += size
        # Each pair has one predecessor, so it enters the heap once.
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def near_pairs(queries: np.ndarray, entries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and entries, and their distance: for each query at least its
    ``k + 1`` nearest entries, with ties.

    One matrix product gives all squared distances, up to rounding. Those within
    the rounding error of a query's limit are kept and measured exactly.
    """
    rough = squared_distances(queries, entries)
    limit = np.full(len(queries), np.inf)
    if len(entries) > k:
        largest = 2 * ((queries ** 2).sum(1) + (entries ** 2).sum(1).max())
        error = 8 * (queries.shape[1] + 4) * (np.finfo(float).eps * largest + np.finfo(float).tiny)
        limit = np.partition(rough, k, axis=1)[:, k] + error
    query, entry = np.nonzero(~(rough > limit[:, None]))    # keeps what overflowed to NaN
    distance = np.empty(len(query))
    for start in range(0, len(query), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        distance[part] = np.sqrt(((entries[entry[part]] - queries[query[part]]) ** 2).sum(1))
    return query, entry, distance


def _matrix(lists) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.empty((0, 0))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, centroids: int = CENTROIDS,
                       entries_share: float = ENTRIES_SHARE) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest rows found for each query row.

    ``vectors`` has vec_id and embedding; ``queries`` says which of its rows are
    queries. Scores are Euclidean distances of the original vectors; ties go
    to the smaller vec_id, and a query never finds its own vec_id. Rows whose
    vector is null, zero, holds a null or non-finite component, or has another
    length than most, take no part. Repeated rows count once and other columns
    are ignored. Fewer than ``k`` other rows are all returned.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids: no
    others can be among the nearest ``k``.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    usable = (vectors.withColumn("query", F.coalesce(queries, F.lit(False)))
              .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "query")
              .where(_taking_part(F.col("vector")) & F.col("vec_id").isNotNull()))
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    usable = usable.where(F.size("vector") == (sizes[0]["n"] if sizes else 0))
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = staged(usable.select("vec_id", "vector").distinct().withColumn("place", order).where(F.col("place") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(TRAINING_VECTORS).toArrow()["vector"]
    points = _matrix(sample.combine_chunks())
    half = points.shape[1] // 2
    books = [fit_centroids(points[:, :half], centroids), fit_centroids(points[:, half:], centroids)] if len(points) else []

    def to_cells(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            own = _matrix(batch.column(0))
            if len(own):
                first, second = (squared_distances(part, book).argmin(1)
                                 for part, book in zip((own[:, :half], own[:, half:]), books))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((first * len(books[1]) + second).astype(np.int32))],
                                                 ["vector", "ids", "cell"])

    index = staged(distinct.mapInArrow(to_cells, "vector array<double>, ids array<long>, cell int"))
    counts = index.groupBy("cell").count()
    filled = np.zeros((len(books[0]), len(books[1])) if books else (1, 1), np.int64)
    for row in counts.collect():    # one row per cell
        filled.flat[row["cell"]] = row["count"]
    wanted = max(k + 1, int(np.ceil(filled.sum() * entries_share)))

    def to_visits(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            own = _matrix(batch.column(1))
            if len(own):
                first, second = squared_distances(own[:, :half], books[0]), squared_distances(own[:, half:], books[1])
                cells = [nearest_pairs(a, b, filled, wanted) for a, b in zip(first, second)]
                which = pa.array(np.repeat(np.arange(len(own)), [len(x) for x in cells]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(which), batch.column(1).take(which), pa.array(np.concatenate(cells), pa.int32())],
                    ["query_id", "vector", "cell"])

    visits = usable.where("query").select("vec_id", "vector").distinct().mapInArrow(
        to_visits, "query_id long, vector array<double>, cell int")
    # Both sides of a cell are dealt out in blocks, so that a crowded cell is many rows.
    crowd = F.ceil(F.element_at(F.array(*[F.lit(int(n)) for n in filled.flat]), F.col("cell") + 1) / BLOCK)
    asked = usable.where("query").count()
    blocks = index.groupBy("cell", F.pmod(F.xxhash64("vector"), crowd).alias("block")).agg(
        F.collect_list(F.struct("vector", "ids")).alias("entries"))
    asking = visits.groupBy("cell", F.pmod(F.xxhash64("query_id"), F.lit(asked // BLOCK + 1)).alias("part")).agg(
        F.collect_list(F.struct("query_id", "vector")).alias("askers"))

    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for entries, askers in zip(batch.column(0), batch.column(1)):
                vectors, ids = entries.values.flatten()
                query_ids, asked = askers.values.flatten()
                query_ids, asked, own = query_ids.to_numpy(), _matrix(asked), _matrix(vectors)
                query, entry, distance = near_pairs(asked, own, k)
                # One row for each id of an entry.
                flat, offsets = ids.flatten().to_numpy(), ids.offsets.to_numpy()
                starts, owned = offsets[:-1] - offsets[0], np.diff(offsets)
                pair = np.repeat(np.arange(len(entry)), owned[entry])
                nth = np.arange(len(pair)) - np.repeat(np.cumsum(owned[entry]) - owned[entry], owned[entry])
                vec_id, query, distance = flat[starts[entry[pair]] + nth], query[pair], distance[pair]
                order = np.lexsort((vec_id, distance, query))
                order = order[vec_id[order] != query_ids[query[order]]]
                order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query[order]]), pa.array(vec_id[order]), pa.array(distance[order])],
                    ["query_id", "vec_id", "score"])

    # A query's vector stands in each cell it visits, so this side is far larger than the queries
    # that its size is estimated from: it must not be broadcast.
    found = blocks.join(asking.hint("merge"), "cell").select("entries", "askers").mapInArrow(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
