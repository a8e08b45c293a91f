"""Link documents whose sets of word n-grams are similar, and find the groups they form.

1. Documents with equal sets are one node from the start.
2. Band signatures of 200 min-hashes bring nodes together that may link. A pair right at
   a similarity of 0.85 stays apart with a probability below 1e-10, one at 0.8 below 2e-7.
3. Nodes connected by shared signatures form blocks, and no link leaves a block. In each
   shard of blocks, a T-occurrence search over an inverted index finds every node that
   shares enough n-grams with a query: short lists are merged, long ones are only probed
   for what the short ones leave (DivideSkip). A node that was reached leaves the index, so a
   large group of near copies costs little more than one look at each.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.components import connected_components
from brewlake.llm.fm_index import ranges
from brewlake.llm.text_blocks import Block, list_array, mixed, run_hashes, run_starts, text_blocks, words_of
from brewlake.sinks.storage import new_work_dir

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 40, 5
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_MIX = _rng.integers(1, 1 << 62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Documents that a shard holds at least, if there are as many.
SHARD_DOCUMENTS = 2000
#: Weighs a binary probe against a step of the merge when lists are divided.
PROBE_WEIGHT = 0.1

PROFILE = "doc_id bigint, n bigint, key1 bigint, key2 bigint, bands array<bigint>"


def shingle_sets(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each document as sorted 48-bit numbers, and each document's range of them.

    A document of fewer words has one n-gram, all its words.
    """
    words = words_of(block)
    runs, whole = run_hashes(words.hashes, length), run_starts(words.bounds, length)
    doc = words.documents()
    found, owner = runs[whole], doc[: len(whole)][whole]
    for size in range(1, length):
        short = np.flatnonzero(words.counts() == size)
        if len(short):
            found = np.append(found, run_hashes(words.hashes, size)[words.bounds[short]])
            owner = np.append(owner, short)
    if len(block) > 1 << 16:
        raise ValueError("a block holds too many documents")
    key = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (found >> np.uint64(16)))
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    bounds = np.searchsorted(key, np.arange(len(block), dtype=np.uint64) << np.uint64(48))
    return (key & np.uint64((1 << 48) - 1)).astype(np.int64), np.append(bounds, len(key))


def _small_blocks(column):
    """Blocks of few enough documents for :func:`shingle_sets`, however short they are."""
    for at in range(0, len(column), 1 << 15):
        for block in text_blocks(column[at : at + (1 << 15)]):
            yield slice(at + block.first, at + block.first + len(block)), block


def _profile(length: int):
    def profile(batches):
        for batch in batches:
            for rows, block in _small_blocks(batch.column(1)):
                sets, bounds = shingle_sets(block, length)
                held = np.flatnonzero(np.diff(bounds))
                keys, bands = np.zeros((2, len(block)), np.uint64), np.zeros((len(held), BANDS), np.uint64)
                if len(held):
                    for k, salt in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
                        keys[k, held] = np.add.reduceat(mixed(sets.astype(np.uint64) * np.uint64(salt)), bounds[held])
                    low = (sets >> 8).astype(np.uint32)
                    for band in range(BANDS):
                        for row in range(ROWS):
                            k = band * ROWS + row
                            least = np.minimum.reduceat((low ^ _MASKS[k]) * _FACTORS[k], bounds[held])
                            bands[:, band] += least * _MIX[band, row]
                        mixed(bands[:, band])
                band_bounds = np.concatenate([[0], np.cumsum(np.where(np.diff(bounds) > 0, BANDS, 0))])
                yield pa.record_batch(
                    [
                        batch.column(0)[rows],
                        pa.array(np.diff(bounds)),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        list_array(bands.ravel().view(np.int64), band_bounds, pa.int64()),
                    ],
                    ["doc_id", "n", "key1", "key2", "bands"],
                )

    return profile


class Lists:
    """An inverted index: the documents of each n-gram that several of them hold."""

    def __init__(self, grams: np.ndarray, docs: np.ndarray, sizes: np.ndarray, alive: np.ndarray):
        on = alive[docs]
        self.grams, self.docs, self.size, self.alive = grams[on], docs[on], len(sizes), int(alive.sum())
        self.starts = np.searchsorted(self.grams, np.arange(grams[-1] + 2 if len(grams) else 1))

    def overlaps(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold at least ``least`` n-grams of the query, and how many."""
        lengths = self.starts[query + 1] - self.starts[query]
        query, lengths = query[lengths > 0], lengths[lengths > 0]
        if len(query) < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        query = query[np.argsort(lengths)]
        long = min(least - 1, int(least / (PROBE_WEIGHT * np.log2(lengths.max() + 1) + 1)))
        short, long = query[: len(query) - long], query[len(query) - long :]
        at, _ = ranges(self.starts[short], self.starts[short + 1])
        count = np.bincount(self.docs[at], minlength=self.size)
        found = np.flatnonzero(count >= least - len(long))
        count = count[found]
        if len(long) and len(found):
            wanted = (long[:, None] * self.size + found).ravel()
            table = self.grams * self.size + self.docs if not hasattr(self, "table") else self.table
            self.table = table
            place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
            count = count + (table[place] == wanted).reshape(len(long), -1).sum(0)
        return found[count >= least], count[count >= least]


def linked_groups(sets: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its group: sets link if they share ``percent`` of their union."""
    sizes = np.diff(bounds)
    n = len(sizes)
    grams = np.unique(sets, return_inverse=True)[1]
    docs = np.repeat(np.arange(n), sizes)
    order = np.argsort(grams, kind="stable")
    by_gram, by_doc = (grams[order], docs[order]), grams
    alive, group = np.ones(n, bool), np.full(n, -1)
    lists = Lists(*by_gram, sizes, alive)
    left = n
    for first in range(n):
        if not alive[first]:
            continue
        alive[first], group[first], queue = False, first, [first]
        left -= 1
        while queue and left:
            if left < lists.alive // 2:
                lists = Lists(*by_gram, sizes, alive)
            doc = queue.pop()
            found, shared = lists.overlaps(by_doc[bounds[doc] : bounds[doc + 1]], ceil(percent * int(sizes[doc]) / 100))
            near = found[alive[found] & (100 * shared >= percent * (sizes[doc] + sizes[found] - shared))]
            alive[near], group[near] = False, first
            left -= len(near)
            queue.extend(near.tolist())
    return group


def _link(length: int, percent: int):
    """Sets of one block stand together; whole blocks are gathered into shards."""

    def shard(parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = table["sets"].combine_chunks().take(pa.array(order))
        group = linked_groups(sets.flatten().to_numpy(), sets.offsets.to_numpy(), percent)
        return pa.record_batch([ids[order], ids[order][group]], ["doc_id", "component_id"])

    def link(batches):
        held, rows = [], 0
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            ends = np.append(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, batch.num_rows)
            start = 0
            if held and batch.num_rows and held[-1].column("block")[-1].as_py() != blocks[0] and rows >= SHARD_DOCUMENTS:
                yield shard(held)
                held, rows = [], 0
            for end in ends[:-1].tolist():  # the last block may go on in the next batch
                if rows + end - start >= SHARD_DOCUMENTS:
                    yield shard([*held, batch.slice(start, end - start)])
                    held, rows, start = [], 0, end
            if start < batch.num_rows:
                held.append(batch.slice(start))
                rows += batch.num_rows - start
        if held:
            yield shard(held)

    return link


def _sets(length: int):
    def sets_of(batches):
        for batch in batches:
            for rows, block in _small_blocks(batch.column(2)):
                sets, bounds = shingle_sets(block, length)
                yield pa.record_batch([batch.column(0)[rows], batch.column(1)[rows], list_array(sets, bounds, pa.int64())], ["block", "doc_id", "sets"])

    return sets_of


def similar_groups(
    documents: DataFrame, words: int = WORDS, percent: int = round(100 * SIMILARITY), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents connected by links: two documents link if they share ``percent`` of their n-grams.

    Words are separated by white space, and A-Z count as a-z; n-grams have ``words`` words, and a
    shorter text is one n-gram. Returns one row per document: doc_id, n_shingles and component_id,
    the smallest id in its group. A null text, or one without words, has no n-grams and stands alone.
    Rows with the same id should have the same text; they give one row each.
    """
    spark: SparkSession = documents.sparkSession
    texts = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    place = new_work_dir(spark, "similar-groups")
    texts.mapInArrow(_profile(words), PROFILE).write.parquet(f"{place}/profile")
    profile = spark.read.parquet(f"{place}/profile")
    same = ["n", "key1", "key2"]
    nodes = profile.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    bands = profile.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    low = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).filter("b < top").select("band", "b")
    blocks = connected_components(bands.join(low, "band").select(F.col("doc_id").alias("a"), "b"))
    members = texts.join(blocks.select(F.col("node").alias("doc_id"), F.col("component").alias("block")), "doc_id")
    sets = members.select("block", "doc_id", "text").mapInArrow(_sets(words), "block bigint, doc_id bigint, sets array<bigint>")
    sets.repartition("block").sortWithinPartitions("block").mapInArrow(
        _link(words, percent), "doc_id bigint, component_id bigint"
    ).write.parquet(f"{place}/linked")
    linked = spark.read.parquet(f"{place}/linked").groupBy(F.col("doc_id").alias("node")).agg(F.min("component_id").alias("component_id"))
    nodes = nodes.join(linked, "node", "left").select(*same, F.coalesce("component_id", "node").alias("component_id"))
    return profile.drop("bands").join(nodes, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all of ``documents`` by 4-grams of which linked texts share 85 in 100."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
