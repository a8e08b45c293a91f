"""Exact top-k search by inner product over quantised vectors, with MaxScore.

A dimension is a term, and its posting list holds the component of every vector of a
shard. For each query and shard, terms are ordered by the most that each can add to a
score. The last of them, which together cannot lift a vector to the k-th best score so
far, are non-essential: only the lists before them are traversed, and the others are
probed for the vectors that can still compete. Shards are merged in the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewlake.sinks.storage import new_work_dir

SCALE = 64
K = 20
#: Queries that one pass over the vectors answers.
PASS_QUERIES = 20_000
SHARD_ROWS = 8192
#: Non-essential terms probed between two checks of which vectors still compete.
PROBES = 4
HITS = "query_id bigint, vec_id bigint, score bigint"


def quantised(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and the vector as integers; vectors that are null, or hold a null, NaN or infinity, are left out."""
    x = F.col("x")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).cast("array<double>").alias("x"))
        .filter(x.isNotNull() & ~bad)
        .select("vec_id", F.transform(x, lambda v: F.floor(SCALE * v)).alias("x"))
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


def competitors(query: np.ndarray, lists: np.ndarray, most: np.ndarray, least: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a shard that score at least ``floor``, and their scores."""
    bounds = np.maximum(query * most, query * least)
    terms = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # the most that terms[j:] add
    essential = max(1, int(np.argmax(rest < floor)) if np.any(rest < floor) else len(terms))
    score = query[terms[:essential]] @ lists[terms[:essential]]
    live = np.flatnonzero(score + rest[essential] >= floor)
    score = score[live]
    for j in range(essential, len(terms), PROBES):
        probed = terms[j : j + PROBES]
        score = score + query[probed] @ lists[probed][:, live]
        on = score + rest[min(j + PROBES, len(terms))] >= floor
        live, score = live[on], score[on]
    return live, score


def _search(broadcast, k: int):
    def search(batches):
        query_ids, queries = broadcast.value
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(query_ids)
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(at, SHARD_ROWS)
                ids, lists = part.column(0).to_numpy(), np.ascontiguousarray(_matrix(part.column(1), queries.shape[1]).T)
                most, least = lists.max(1), lists.min(1)
                for q, query_id in enumerate(query_ids.tolist()):
                    top, scores = best[q]
                    live, found = competitors(queries[q], lists, most, least, scores[-1] if len(top) == k else -np.inf)
                    if len(live) > 4 * k:  # most of a first shard drops out here
                        near = found >= np.partition(found, len(found) - k - 1)[len(found) - k - 1]
                        live, found = live[near], found[near]
                    other = ids[live] != query_id
                    top, scores = np.append(top, ids[live[other]]), np.append(scores, found[other])
                    order = np.lexsort((top, -scores))[:k]
                    best[q] = top[order], scores[order]
        counts = [len(x) for x, _ in best]
        if sum(counts):
            yield pa.record_batch(
                [np.repeat(query_ids, counts), np.concatenate([x for x, _ in best]), np.concatenate([s for _, s in best]).astype(np.int64)],
                ["query_id", "vec_id", "score"],
            )

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, pass_queries: int = PASS_QUERIES) -> DataFrame:
    """The k vectors with the highest inner products for each query, but for the query itself.

    Both frames have vec_id and x, as :func:`quantised` gives them. Returns query_id,
    rank (from 1), vec_id and score; equal scores rank by vec_id. Fewer than k other
    vectors give as many rows. Queries are taken in blocks of about ``pass_queries``,
    each held by every task, and each block takes one pass over the vectors. Its hits are
    stored before the next block is read, so only one block is held at any time.
    """
    spark = vectors.sparkSession
    passes = queries.count() // pass_queries + 1
    stored = new_work_dir(spark, "vector-hits")
    spark.createDataFrame([], HITS).write.parquet(stored)
    for number in range(passes):
        block = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).select("vec_id", "x").toArrow()
        if not block.num_rows:
            continue
        width = int(np.diff(block["x"].combine_chunks().offsets.to_numpy()).max())
        held = spark.sparkContext.broadcast((block["vec_id"].to_numpy(), _matrix(block["x"], width)))
        vectors.select("vec_id", "x").mapInArrow(_search(held, k), HITS).write.mode("append").parquet(stored)
        held.destroy()
    hits = spark.read.schema(HITS).parquet(stored)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all of ``embeddings`` for each vector whose id is divisible by 20."""
    vectors = quantised(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
