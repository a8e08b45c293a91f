"""Score texts by pseudo-likelihood: how well each word follows from its neighbours.

A small network sees the two words before and the two after a masked word, and gives a
probability to each class of words that may stand there. Classes are the corpus's most
frequent words, and a few shared ones for the rest. A word's probability is that of its
class there, times its share of all words of the class; the sum of their logarithms over
a text is its score.

Words are counted over all documents, in a table that grows with the corpus. Every task
holds the common ones; the others meet their counts in a join.

The network learns from the whole corpus in a few rounds. Documents are dealt to rounds and
shards by a hash, and there are as many shards as the number of words asks for. In a round,
each shard goes on from the same weights, and the results are averaged; the next round goes
on from there. So the model depends on the documents alone, not on how they are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.text_blocks import mixed, text_blocks, words_of
from brewlake.sinks.storage import cut_lineage, new_work_dir

#: A word is common if it makes up one in so many words of the corpus, so there are at most as many common words.
COMMON = 100_000
#: Logarithms of counts are summed as whole numbers of this fraction, so that their order does not matter.
LOG_UNIT = 1 << 32
FREQUENT, SHARED = 128, 64
CLASSES = FREQUENT + SHARED
AROUND = (-2, -1, 1, 2)
UNITS = 16
#: Words in one step of training.
STEP_WORDS = 1024
RATE = 1.0
#: How often the weights of all shards are averaged, and the words that a shard learns from in between.
ROUNDS, SHARD_WORDS = 4, 1 << 18
#: Weights are averaged as whole numbers of this fraction, so that their order does not matter.
WEIGHT_UNIT = 1 << 20

SCORED = ["row", "word", "doc_id", "n_words", "log_likelihood"]
SHAPES = {"near": (len(AROUND), CLASSES + 1, UNITS), "bias": (UNITS,), "out": (UNITS, CLASSES), "out_bias": (CLASSES,)}


def _column(batch: pa.RecordBatch) -> pa.Array:
    return batch.column(batch.num_columns - 1)


def _count(batches):
    for batch in batches:
        for block in text_blocks(_column(batch)):
            words, n = np.unique(words_of(block).hashes, return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, named by its hash, stands in all texts."""
    return cut_lineage(texts.mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """The common words by hash, with their classes and the logarithm of their share in it; the size of each class and of the corpus."""

    words: np.ndarray
    classes: np.ndarray
    log_share: np.ndarray
    log_size: np.ndarray
    n_words: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The class of each word, the logarithm of its share in it, and which words are not common.

        The share of those lacks their count: it is one by the size of the class.
        """
        at = np.searchsorted(self.words, hashes)
        rare = np.append(self.words, np.uint64(0))[at] != hashes
        shared = FREQUENT + (hashes % np.uint64(SHARED)).astype(np.int64)
        classes = np.where(rare, shared, np.append(self.classes, 0)[at])
        return classes, np.where(rare, -self.log_size[shared], np.append(self.log_share, 0)[at]), rare


def vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The common words, and the counts of all others."""
    sizes = counts.groupBy((F.col("word").bitwiseAND(SHARED - 1) + FREQUENT).alias("class")).agg(F.sum("n").alias("n")).collect()
    size = np.zeros(CLASSES, np.int64)
    size[[r["class"] for r in sizes]] = [r.n for r in sizes]
    n_words = int(size.sum())
    is_common = F.col("n") * COMMON >= n_words
    common = counts.filter(is_common).toArrow()
    words, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    classes = FREQUENT + (words % np.uint64(SHARED)).astype(np.int64)
    frequent = np.lexsort((words, -n))[:FREQUENT]
    np.subtract.at(size, classes[frequent], n[frequent])
    classes[frequent] = np.arange(len(frequent))
    size[: len(frequent)] = n[frequent]
    log_size = np.log(np.maximum(size, 1))
    return Vocabulary(words, classes, np.log(n) - log_size[classes], log_size, n_words), counts.filter(~is_common)


def contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The classes around each word, one row a place of AROUND; beyond a document's ends stands a class of its own."""
    n = len(classes)
    at = np.arange(n)
    first, last = np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(bounds[1:], np.diff(bounds))
    out = np.full((len(AROUND), n), CLASSES, np.int64)
    for k, step in enumerate(AROUND):
        inside = (at + step >= first) & (at + step < last)
        out[k, inside] = classes[at[inside] + step]
    return out


def start_weights(seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {k: (rng.normal(size=s) * 0.1 * (k in ("near", "out"))).astype(np.float32) for k, s in SHAPES.items()}


def log_probabilities(w: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden units, and the log-probability of every class, for each masked word."""
    hidden = w["near"][0].take(around[0], axis=0) + w["bias"]
    for k in range(1, len(AROUND)):
        hidden += w["near"][k].take(around[k], axis=0)
    np.tanh(hidden, out=hidden)
    logits = hidden @ w["out"] + w["out_bias"]
    logits -= logits.max(1, keepdims=True)
    return hidden, logits - np.log(np.exp(logits).sum(1, keepdims=True))


def train(w: dict[str, np.ndarray], around: np.ndarray, words: np.ndarray, rate: float) -> None:
    """One step of gradient descent on the given masked words."""
    n = len(words)
    hidden, logs = log_probabilities(w, around)
    error = np.exp(logs, out=logs)
    error[np.arange(n), words] -= 1
    error *= rate / n
    back = (error @ w["out"].T) * (1 - hidden * hidden)
    w["out"] -= hidden.T @ error
    w["out_bias"] -= error.sum(0)
    w["bias"] -= back.sum(0)
    for k in range(len(AROUND)):
        for unit in range(UNITS):
            w["near"][k, :, unit] -= np.bincount(around[k], back[:, unit], CLASSES + 1)


def _masked_words(batches, known):
    """Per block: the block, its words, what the vocabulary finds of them, and the classes around them."""
    for batch in batches:
        for block in text_blocks(_column(batch)):
            words = words_of(block)
            found = known.find(words.hashes)
            yield batch, block, words, found, contexts(found[0], words.bounds)


def _classify(known):
    """The classes of each document's words, a byte each."""

    def run(batches):
        for batch in batches:
            for block in text_blocks(_column(batch)):
                words = words_of(block)
                own = known.value.find(words.hashes)[0].astype(np.uint8)
                classes = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(words.bounds.astype(np.int32)), pa.py_buffer(own)])
                yield pa.record_batch([batch.column(0)[block.first : block.first + len(block)], classes], ["doc_id", "classes"])

    return run


def _steps(batches):
    """The masked words of each shard, as many as a step takes at a time, however the rows arrive."""
    none = np.zeros((len(AROUND), 0), np.int64), np.zeros(0, np.int64)
    shard, (around, own) = None, none
    for batch in batches:
        shards = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for first, end in zip(edges[:-1], edges[1:]):
            if first == end:
                continue
            if shards[first] != shard:
                if len(own):
                    yield shard, around, own
                shard, (around, own) = shards[first], none
            for block in text_blocks(batch.column(1).slice(first, end - first), SHARD_WORDS):
                around = np.concatenate([around, contexts(block.data, block.bounds)], axis=1)
                own = np.concatenate([own, block.data.astype(np.int64)])
                whole = len(own) - len(own) % STEP_WORDS
                for at in range(0, whole, STEP_WORDS):
                    yield shard, around[:, at : at + STEP_WORDS], own[at : at + STEP_WORDS]
                around, own = around[:, whole:], own[whole:]
    if len(own):
        yield shard, around, own


def _train(start):
    """Train on each shard from the same start; the sum of all resulting weights, each times its shard's steps."""

    def run(batches):
        total, n = 0, 0
        for _, steps in groupby(_steps(batches), lambda step: step[0]):
            w, taken = {k: v.copy() for k, v in start.value.items()}, 0
            for _, around, own in steps:
                train(w, around, own, RATE * len(own) / STEP_WORDS)
                taken += 1
            values = np.concatenate([x.ravel() for x in w.values()]).astype(np.float64)
            total = total + np.rint(values * WEIGHT_UNIT).astype(np.int64) * taken
            n += taken
        if n:
            yield pa.record_batch([np.arange(len(total)), total, np.full(len(total), n)], ["place", "total", "n"])

    return run


def fit_language_model(texts: DataFrame, known: Vocabulary) -> dict[str, np.ndarray]:
    """Weights from all rows of a frame with a document's id and its text."""
    spark = texts.sparkSession
    shards = known.n_words // (ROUNDS * SHARD_WORDS) + 1
    classes = texts.mapInArrow(_classify(spark.sparkContext.broadcast(known)), "doc_id bigint, classes binary")
    place = F.xxhash64("doc_id", "classes")
    dealt = classes.select(
        F.pmod(place, F.lit(ROUNDS)).alias("round"), F.pmod(F.shiftright(place, 8), F.lit(shards)).alias("shard"), place.alias("place"), "classes"
    )
    stored = new_work_dir(spark, "word-classes")
    dealt.write.partitionBy("round").parquet(stored)
    dealt = spark.read.schema(dealt.schema).parquet(stored)
    w = start_weights()
    sizes = np.cumsum([0, *(x.size for x in w.values())])
    for number in range(ROUNDS):
        rows = dealt.where(F.col("round") == number).repartition("shard").sortWithinPartitions("shard", "place", "classes")
        parts = rows.select("shard", "classes").mapInArrow(_train(spark.sparkContext.broadcast(w)), "place bigint, total bigint, n bigint")
        mean = parts.groupBy("place").agg((F.sum("total") / F.sum("n") / WEIGHT_UNIT).alias("value")).toArrow()
        if mean.num_rows:
            values = mean.sort_by("place")["value"].to_numpy().astype(np.float32)
            w = {k: values[a:b].reshape(SHAPES[k]) for k, a, b in zip(w, sizes[:-1], sizes[1:])}
    return w


def _score(model):
    """One row a document, with all of its score but the counts of its rare words, and one row for each of those."""

    def run(batches):
        (known, w), row = model.value, TaskContext.get().partitionId() << 36
        for batch, block, words, (own, logs, rare), around in _masked_words(batches, known):
            for at in range(0, len(own), STEP_WORDS):
                part = slice(at, at + STEP_WORDS)
                logs[part] += log_probabilities(w, around[:, part])[1][np.arange(len(own[part])), own[part]]
            total = np.concatenate([[0], np.cumsum(logs)])[words.bounds]
            rows = np.arange(row, row + len(block))
            row += len(block)
            # A document's own row has no word; a hash of its number spreads such rows over the join.
            columns = [rows, mixed(rows.astype(np.uint64)).view(np.int64), batch.column(0)[block.first : block.first + len(block)], words.counts(), np.diff(total)]
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], SCORED)
            none = pa.nulls(np.count_nonzero(rare), pa.int64())
            yield pa.record_batch([pa.array(rows[words.documents()[rare]]), pa.array(words.hashes[rare].view(np.int64)), none, none, none.cast(pa.float64())], SCORED)

    return run


def pseudo_likelihood(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fit the model to all documents and score each by it.

    Returns one row per row of ``documents``: doc_id, n_words, log_likelihood (the sum over
    its words) and per_word (their mean). A text without words, or a null one, has 0 words,
    a sum of 0 and no mean.
    """
    texts = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known, others = vocabulary(word_counts(texts))
    model = documents.sparkSession.sparkContext.broadcast((known, fit_language_model(texts, known)))
    logs = others.select("word", F.round(F.log("n") * LOG_UNIT).cast("bigint").alias("log_n"))
    rows = texts.mapInArrow(_score(model), "row bigint, word bigint, doc_id bigint, n_words bigint, log_likelihood double")
    counted = F.coalesce(F.sum(F.when(F.col("n_words").isNull(), F.col("log_n"))), F.lit(0)) / LOG_UNIT
    scored = (
        rows.join(logs.hint("shuffle_hash"), "word", "left")
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), (F.max("log_likelihood") + counted).alias("log_likelihood"))
        .drop("row")
    )
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all of ``documents`` by a model of their own corpus."""
    return pseudo_likelihood(spark.read.parquet(f"{data_dir}/documents.parquet"))
