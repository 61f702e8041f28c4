"""Exact top-k search by inner product, in tiles of queries and candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.sources.sinks import write_and_reload

TILE_ROWS = 2048
LARGEST = 2 ** 63 - 1


def _blocks(vectors: DataFrame, prefix: str) -> DataFrame:
    """Blocks of up to TILE_ROWS vectors of one dimension, by ascending id.

    Components become floor(256 * x). Rows with a null id, a null vector or a
    null or non-finite component are left out.
    """
    def block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}
        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = np.floor(256 * vector.values.to_numpy().astype(np.float64))
                if np.isfinite(values).all():
                    rows = waiting.setdefault(len(values), [])
                    rows.append((vec_id, values))
                    if len(rows) == TILE_ROWS:
                        yield packed(waiting.pop(len(values)))
        yield from map(packed, waiting.values())

    def packed(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        rows.sort(key=lambda row: row[0])
        ids = np.array([row[0] for row in rows], "<i8")
        values = np.array([row[1] for row in rows], "<f8")
        return pa.RecordBatch.from_arrays(
            [pa.array([values.shape[1]], pa.int32()), pa.array([ids.tobytes()]), pa.array([values.tobytes()])],
            ["dimension", f"{prefix}_ids", f"{prefix}_values"])

    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInArrow(block, f"dimension int, {prefix}_ids binary, {prefix}_values binary"))


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; beyond 64 bits the nearest long stands in."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest < 2 ** 53:  # every partial sum is exact in doubles
        return (queries @ candidates.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(candidates).T, -LARGEST, LARGEST).astype(np.int64)


def _best(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best candidates of a tile for each of its queries, ties to the smaller id."""
    for batch in batches:
        for row in range(len(batch)):
            tile, = batch.slice(row, 1).to_pylist()
            query_ids, ids = (np.frombuffer(tile[name], "<i8") for name in ("query_ids", "candidate_ids"))
            shape = (-1, tile["dimension"]) if tile["dimension"] else (0, 0)
            if not tile["dimension"]:
                scores = np.zeros((len(query_ids), len(ids)), np.int64)
            else:
                scores = _products(np.frombuffer(tile["query_values"], "<f8").reshape(shape),
                                   np.frombuffer(tile["candidate_values"], "<f8").reshape(shape))
            own = query_ids[:, None] == ids
            scores[own] = -LARGEST - 1
            left = (~own).sum(axis=1)
            every = np.arange(len(query_ids))
            for taken in range(min(k, len(ids))):
                best = scores.argmax(axis=1)
                has = left > taken
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[has]), pa.array(ids[best[has]]), pa.array(scores[every, best][has])],
                    ["query_id", "vec_id", "score"])
                scores[every, best] = -LARGEST - 1


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For every query the ``k`` other vectors with the greatest inner product.

    Both tables have ``vec_id`` and ``embedding``. Blocks of both meet in a
    grid: each cell joins some query blocks with some candidate blocks, so no
    side is broadcast and work spreads evenly. Every tile gives its k best per
    query; these lists are merged first within a task and then per query.
    Vectors meet only others of their dimension. Rows repeated in full count once.
    """
    spark = vectors.sparkSession
    asked = write_and_reload(spark, _blocks(queries.dropDuplicates(["vec_id", "embedding"]), "query"), "queries")
    columns = max(1, asked.count())
    rows = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // columns)
    cells = (_blocks(vectors.dropDuplicates(["vec_id", "embedding"]), "candidate")
             .withColumn("row", F.pmod(F.xxhash64("candidate_ids"), F.lit(rows)))
             .withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))))
    asked = (asked.withColumn("column", F.pmod(F.xxhash64("query_ids"), F.lit(columns)).cast("int"))
             .withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(rows - 1).cast("long")))))
    found = (cells.join(asked, ["dimension", "row", "column"])
             .select("dimension", "query_ids", "query_values", "candidate_ids", "candidate_values")
             .mapInArrow(lambda batches: _best(batches, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector, against the whole table."""
    vectors = spark.read.parquet(f"{sf_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
