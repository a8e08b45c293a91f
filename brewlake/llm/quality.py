"""Score how good a text is with a small convolutional network over its bytes.

The first layer slides learned filters, three bytes wide, over the text; one more input
marks the bytes of a word that repeats the word before it. Filter responses are averaged
over chunks that overlap by half and together cover the whole document. A second layer
looks at each chunk, the strongest response of all chunks counts, and a logistic unit
turns these into one probability. Forward and backward pass are numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.text_blocks import Block, text_blocks, words_of

WIDTH, FILTERS, UNITS = 3, 16, 12
#: Bytes of half a chunk.
STEP = 128
#: Most labelled documents that the network is fitted on.
TRAINING_ROWS = 4000
#: Bytes scored at once; their filter responses fit in a processor's cache.
BLOCK_BYTES = 1 << 16
#: A document whose score is lower is rejected.
THRESHOLD = 0.3
#: Longer texts are scored, but not learnt from; with TRAINING_ROWS this bounds what reaches the driver.
LONGEST_TRAINING_TEXT = 1 << 16


def start_weights(seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {
        "bytes": (WIDTH, 256, FILTERS),
        "repeat": (FILTERS,),
        "bias": (FILTERS,),
        "dense": (FILTERS, UNITS),
        "dense_bias": (UNITS,),
        "out": (UNITS,),
        "out_bias": (1,),
    }
    scale = {"bytes": 0.4, "repeat": 0.4, "dense": 0.5, "out": 0.3}
    return {k: (rng.normal(size=s) * scale.get(k, 0)).astype(np.float32) for k, s in shapes.items()}


def _forward(w: dict[str, np.ndarray], block: Block) -> dict[str, np.ndarray]:
    data, bounds = block.data, block.bounds
    words = words_of(block)
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    again = again[words.starts[again] > 0]
    mark = np.zeros(len(data) + 1, np.int32)
    np.add.at(mark, words.starts[again], 1)
    np.subtract.at(mark, words.ends[again], 1)
    repeat = np.cumsum(mark[:-1])
    # A filter that runs over the end of a document sees the zero byte there.
    near = np.zeros((WIDTH, len(data)), np.uint8)
    for k in range(WIDTH):
        near[k, : len(data) - k] = data[k:]
        for back in range(k):
            ends = bounds[1:] - 1 - back
            near[k, ends[ends >= bounds[:-1]]] = 0
    # The bias is part of the first table, and bytes of repeated words have one of their own.
    table = np.concatenate([w["bytes"][0], w["bytes"][0] + w["repeat"]]) + w["bias"]
    first = table.take(near[0] + 256 * repeat, axis=0)
    for k in range(1, WIDTH):
        first += w["bytes"][k].take(near[k], axis=0)
    np.maximum(first, 0, out=first)
    # Halves of chunks; an empty document has one, without bytes.
    sizes = np.diff(bounds)
    halves = np.maximum(1, -(-sizes // STEP))
    half_bounds = np.concatenate([[0], np.cumsum(halves)])
    inside = np.arange(half_bounds[-1]) - np.repeat(half_bounds[:-1], halves)
    starts = np.repeat(bounds[:-1], halves) + inside * STEP
    counts = np.minimum(np.repeat(bounds[1:], halves) - starts, STEP)
    sums = np.zeros((len(starts), FILTERS), np.float32)
    full = counts > 0
    if len(data):
        sums[full] = np.add.reduceat(first, starts[full], axis=0)
    # A chunk is a half and the next one of the same document.
    after = np.ones(len(starts), bool)
    after[half_bounds[1:] - 1] = False
    chunk, chunk_size = sums.copy(), counts.astype(np.float32)
    chunk[after] += sums[1:][after[:-1]]
    chunk_size[after] += counts[1:][after[:-1]]
    chunk_size = np.maximum(chunk_size, 1)[:, None]
    chunk /= chunk_size
    second = np.maximum(chunk @ w["dense"] + w["dense_bias"], 0)
    best = np.maximum.reduceat(second, half_bounds[:-1], axis=0)
    score = 1 / (1 + np.exp(-np.clip(best @ w["out"] + w["out_bias"], -30, 30)))
    return locals()


def scores(w: dict[str, np.ndarray], block: Block) -> np.ndarray:
    return _forward(w, block)["score"].astype(np.float64)


def _gradients(w: dict[str, np.ndarray], block: Block, labels: np.ndarray) -> dict[str, np.ndarray]:
    x = _forward(w, block)
    second, best, half_bounds, halves, after = (x[k] for k in ("second", "best", "half_bounds", "halves", "after"))
    error = ((x["score"] - labels) / len(labels)).astype(np.float32)
    g = {"out": best.T @ error, "out_bias": error.sum(keepdims=True)}
    doc = np.repeat(np.arange(len(labels)), halves)
    strongest = (second == best[doc]) & (second > 0)
    strongest &= np.cumsum(strongest, 0) - np.concatenate([np.zeros((1, UNITS), int), np.cumsum(strongest, 0)])[half_bounds[:-1]][doc] == 1
    into = strongest * (error[:, None] * w["out"])[doc]
    g |= {"dense": x["chunk"].T @ into, "dense_bias": into.sum(0)}
    to_chunk = (into @ w["dense"].T) / x["chunk_size"]
    to_half = to_chunk.copy()
    to_half[1:][after[:-1]] += to_chunk[:-1][after[:-1]]
    hot = np.flatnonzero(np.any(to_half != 0, 1) & x["full"])
    at = np.concatenate([np.arange(s, s + n) for s, n in zip(x["starts"][hot].tolist(), x["counts"][hot].tolist())] or [np.zeros(0, np.int64)])
    to_first = np.repeat(to_half[hot], x["counts"][hot], axis=0) * (x["first"][at] > 0)
    g |= {"repeat": x["repeat"][at] @ to_first, "bias": to_first.sum(0), "bytes": np.zeros_like(w["bytes"])}
    for k in range(WIDTH):
        for f in range(FILTERS):
            g["bytes"][k, :, f] = np.bincount(x["near"][k][at], to_first[:, f], 256)
    return g


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 600, batch: int = 24, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network to texts labelled 0 or 1 with Adam; without both labels it predicts their share."""
    w, rng = start_weights(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    if len(set(labels.tolist())) < 2:
        w["out"][:] = 0
        w["out_bias"][:] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        return w
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    order = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if len(order) < batch:
            order = np.concatenate([order, rng.permutation(len(labels))])
        rows, order = order[:batch], order[batch:]
        block = next(text_blocks(texts.take(pa.array(rows)), 1 << 60))
        rate = 0.02 * min(1, step / 30) * (1 - step / (steps + 1)) ** 0.5
        for k, g in _gradients(w, block, labels[rows]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    return w


def learnt_from(key) -> F.Column:
    """Labels of four documents in five are for learning; those of the others measure accuracy."""
    return F.crc32(key.cast("string").cast("binary")) % 5 != 0


def fit_quality(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS
) -> dict[str, np.ndarray]:
    """Fit the network on at most ``rows`` labelled documents, picked by a hash of their id.

    Only documents for which :func:`learnt_from` holds are used. Labels are 0 or 1;
    null ones and those without a document or text are left out.
    """
    picked = (
        labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("float").alias("label"))
        .filter(learnt_from(F.col("doc_id")) & F.col("label").isin(0.0, 1.0))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter(F.octet_length("text") <= LONGEST_TRAINING_TEXT)
    sample = texts.join(picked, "doc_id").select("doc_id", "label", "text").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def _score(weights):
    def score(batches):
        for batch in batches:
            found = [scores(weights.value, block) for block in text_blocks(batch.column(batch.num_columns - 1), BLOCK_BYTES)]
            columns = [*batch.columns[:-1], pa.array(np.concatenate(found or [np.zeros(0)]))]
            yield pa.record_batch(columns, batch.schema.names)

    return score


def with_quality(
    documents: DataFrame, weights: dict[str, np.ndarray], columns: list[str] | None = None, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a column ``score`` from 0 to 1, higher for better texts, to the given columns (default: all).

    A column that already has the name of the score is replaced. Every row is scored over its
    whole text; null and empty texts get the score of no text.
    """
    carried = [c for c in columns or documents.columns if c != score]
    rows = documents.select(*carried, F.coalesce(F.col(text), F.lit("")).alias(score))
    schema = type(rows.schema)(rows.schema.fields[:-1]).add(score, "double")
    return rows.mapInArrow(_score(documents.sparkSession.sparkContext.broadcast(weights)), schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all of ``documents`` with a network fitted to ``labels.quality``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    weights = fit_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(documents, weights, ["doc_id"]).select(
        "doc_id", (~learnt_from(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
