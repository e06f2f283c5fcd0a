"""Approximate nearest neighbours with multiprobe p-stable hashing.

Vectors are scaled to length 1, so that the nearest by distance are the
nearest by cosine. Each table projects them on random Gaussian directions and
cuts every projection into cells of equal width; a bucket is one combination of
cells. A query visits its own bucket and then those across the nearest cell
borders, in the order of how likely a neighbour lies there. The candidates of
all tables are ranked by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.text import mix, read_table, stored

BLOCK = 20_000  # most rows of one bucket that a task compares at once


@dataclass(frozen=True)
class PStableHash:
    """Hash tables; more tables and probes find more neighbours for more work."""

    dimensions: int
    tables: int = 4
    hashes: int = 6
    width: float = 2.0
    probes: int = 60
    most_changes: int = 3
    seed: int = 0

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, table, hash) cell numbers, and places within the cells from 0 to 1."""
        rng = np.random.default_rng(self.seed)
        directions = rng.normal(size=(self.dimensions, self.tables * self.hashes))
        offsets = rng.uniform(size=self.tables * self.hashes)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        places = (unit @ directions / self.width + offsets).reshape(-1, self.tables, self.hashes)
        cells = np.floor(places)
        return cells.astype(np.int64), places - cells

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        """One number for each table's combination of cells (last axis)."""
        keys = np.zeros(cells.shape[:-1], np.uint64) + np.arange(self.tables, dtype=np.uint64).reshape(
            (1, self.tables) + (1,) * (cells.ndim - 3)
        )
        for i in range(self.hashes):
            keys = mix(keys + cells[..., i].view(np.uint64) + np.uint64(1))
        return keys.view(np.int64)

    def changes(self) -> np.ndarray:
        """All ways to step over at most ``most_changes`` borders, as -1, 0 or 1 per hash."""
        steps = [np.zeros(self.hashes, np.int64)]
        for n in range(1, self.most_changes + 1):
            for where in combinations(range(self.hashes), n):
                for signs in product((-1, 1), repeat=n):
                    steps.append(np.zeros(self.hashes, np.int64))
                    steps[-1][list(where)] = signs
        return np.array(steps)

    def visits(self, vectors: np.ndarray) -> np.ndarray:
        """(row, table, probe) buckets, the likeliest first."""
        cells, inside = self.cells(vectors)
        steps = self.changes()
        # The squared way to the borders crossed ranks the buckets.
        way = inside**2 @ (steps == -1).T + (1 - inside) ** 2 @ (steps == 1).T
        best = np.argsort(way, axis=2, kind="stable")[:, :, : self.probes]
        return self.buckets(cells[:, :, None, :] + steps[best])


def _usable(vector: Column, dimensions: int) -> Column:
    """No NULL or non-finite component, not all zero, of the table's usual length."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (F.size(vector) == dimensions) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _bucketed(rows: DataFrame, buckets) -> DataFrame:
    """Rows of (id, vector) once for each of their buckets."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                if part.num_rows:
                    keys = buckets(_matrix(part.column(1))).reshape(part.num_rows, -1)
                    taken = part.take(pa.array(np.repeat(np.arange(part.num_rows), keys.shape[1])))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *taken.columns], ["bucket", "id", "vector"])

    return rows.mapInArrow(run, "bucket long, id long, vector array<double>")


def _rank(queries: DataFrame, index: DataFrame, keys: list[str], k: int) -> DataFrame:
    """``query, vec, score``: the ``k`` best rows of ``index`` for each query within each group of ``keys``."""

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            a, b = _matrix(asked["vector"]), _matrix(held["vector"])
            norm_a, norm_b = np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
            ids, names = held["id"].to_numpy(), asked["id"].to_numpy()
            for start in range(0, len(a), 500):
                rough = (a[start : start + 500] @ b.T) / norm_b / norm_a[start : start + 500, None]
                least = np.partition(rough, -min(k, len(b)), axis=1)[:, -min(k, len(b))]
                rows, places = np.nonzero(rough >= least[:, None] - 1e-9)
                # Summed in one order for every pair, so that equal vectors tie.
                scores = (a[start + rows] * b[places]).sum(axis=1) / (norm_a[start + rows] * norm_b[places])
                order = np.lexsort((ids[places], -scores, rows))
                rows, places, scores = rows[order], places[order], scores[order]
                top = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
                found.append((names[start + rows[top]], ids[places[top]], scores[top]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, names=["query", "vec", "score"])

    found = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(best, "query long, vec long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    return found.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _in_blocks(queries: DataFrame, index: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Cut the index rows of large keys into blocks, and send the queries to each block."""
    blocks = stored(index.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "bucket-blocks")
    index = index.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).drop("blocks")
    queries = queries.join(blocks, key).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return queries.drop("blocks"), index


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    **settings: float,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest other rows found, by cosine.

    ``settings`` are those of ``PStableHash``. Ties go to the smaller id. A
    query whose buckets hold too few rows is compared with all of them. Vectors
    that are NULL, zero, of unusual length or with NULL or non-finite
    components take no part; an id that repeats with one vector counts once.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
    dimensions = rows.where("size(vector) > 0").agg(F.mode(F.size("vector"), True)).first()[0] or 1
    rows = stored(rows.where(_usable(F.col("vector"), dimensions) & F.col("id").isNotNull()).distinct(), "vectors")
    table = PStableHash(dimensions, **settings)
    # Of equal vectors only the first k + 1 ids can be in an answer.
    copies = Window.partitionBy("vector").orderBy("id")
    index = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector"), "distinct-vectors")
    asking = rows.where("asks")
    queries = stored(asking.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector"), "distinct-queries")
    hashed = _in_blocks(
        _bucketed(queries, table.visits), _bucketed(index, lambda v: table.buckets(table.cells(v)[0])), "bucket"
    )
    found = stored(_rank(*hashed, ["bucket", "block"], k + 1), "bucket-neighbours")
    full = found.groupBy("query").count().where(F.col("count") > k).select(F.col("query").alias("id"))
    short = stored(queries.join(full, "id", "left_anti"), "short-queries")
    everything = _in_blocks(short.withColumn("all", F.lit(0)), index.withColumn("all", F.lit(0)), "all")
    found = found.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(
        _rank(*everything, ["block"], k + 1)
    )
    answers = (
        asking.select(F.col("id").alias("query_id"), "vector")
        .join(queries.select(F.col("id").alias("query"), "vector"), "vector")
        .join(found, "query")
        .where("vec != query_id")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    return (
        answers.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec").alias("vec_id"), "score")
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every 50th embedding of the folder."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
