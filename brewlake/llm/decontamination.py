"""Find passages of benchmark items in training documents.

Each task indexes the documents it reads as shards of a few megabytes: an FM-index
(``fm_index``) over their words. The benchmark's phrases are searched backwards in
every shard, all at once, occurrences are located through sampled suffix positions,
and overlapping ones merge into removal spans. Words that no phrase holds, and word
pairs that stand in none, cannot be part of an occurrence, so a shard's index leaves
them out; that keeps it small without changing a result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.fm_index import FMIndex, ranges
from brewlake.llm.text_blocks import LETTERS, Words, covered, list_array, text_blocks, words_of
from brewlake.sinks.storage import cut_lineage

PHRASE_WORDS = 13
#: Benchmark text that one pass over the documents searches for; longer benchmarks take several passes.
PASS_BYTES = 8 << 20
FOUND = "doc_id bigint, text string, n_words bigint, spans array<struct<start:bigint,end:bigint>>, item_ids array<string>"


@dataclass
class Phrases:
    """Distinct phrases as word numbers, right-aligned, and the items that hold each."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    pairs: np.ndarray
    items: list[str | None]
    item_of: np.ndarray
    item_bounds: np.ndarray
    keep_text: bool = False

    @classmethod
    def of(cls, items: pa.Table, length: int) -> Phrases:
        rows, owners, vocabulary = [], [], []
        for block in text_blocks(items["text"], block_bytes=1 << 40):
            words = words_of(block, LETTERS)
            vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
            numbers, counts = numbers + 1, words.counts()
            for size in range(1, length + 1):  # items of fewer words are one phrase of their own length
                whole = np.flatnonzero(counts >= length if size == length else counts == size)
                at, owner = ranges(words.bounds[whole], words.bounds[whole + 1] - size + 1)
                table = np.zeros((len(at), length), np.int32)
                table[:, length - size :] = numbers[at[:, None] + np.arange(size)]
                rows.append(table)
                owners.append(whole[owner])
        rows = np.concatenate(rows) if rows else np.zeros((0, length), np.int32)
        owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        distinct, phrase = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(phrase, kind="stable")
        pairs = distinct[:, :-1].astype(np.int64) * (len(vocabulary) + 1) + distinct[:, 1:]
        return cls(
            np.asarray(vocabulary, np.uint64),
            distinct,
            (distinct > 0).sum(1),
            np.unique(pairs[distinct[:, :-1] > 0]),
            items["item_id"].to_pylist(),
            owners[order],
            np.searchsorted(phrase[order], np.arange(len(distinct) + 1)),
        )


def _within(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted table plus 1, or 0 where it is not there."""
    if not len(table):
        return np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at + 1, 0)


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Each place of the shard where a phrase stands: its first word and the phrase."""
    none = np.zeros(0, np.int64)
    maybe = np.zeros(1 << 16, bool)  # most words are dismissed by the first bits of their hash
    maybe[(phrases.vocabulary >> np.uint64(48)).astype(np.int64)] = True
    known = np.flatnonzero(maybe[(words.hashes >> np.uint64(48)).astype(np.int64)])
    numbers = np.zeros(len(words.hashes) + 1, np.int64)
    numbers[known] = _within(words.hashes[known], phrases.vocabulary)
    pair = numbers[:-1] * (len(phrases.vocabulary) + 1) + numbers[1:]
    near = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    linked = np.zeros(len(numbers), bool)  # with the next word
    linked[near] = _within(pair[near], phrases.pairs) > 0
    linked[words.bounds[1:][words.bounds[1:] > 0] - 1] = False
    single = np.zeros(len(phrases.vocabulary) + 1, bool)
    single[phrases.words[phrases.lengths == 1, -1]] = True
    kept = linked | single[numbers]
    kept[1:] |= linked[:-1]
    kept = np.flatnonzero(kept[:-1])
    if not len(kept):
        return none, none
    # A separator follows each run of linked words.
    ends = ~linked[kept]
    place = np.arange(len(kept)) + np.concatenate([[0], np.cumsum(ends)[:-1]])
    text = np.full(place[-1] + 2, len(phrases.vocabulary) + 1, np.int64)
    text[place] = numbers[kept]
    origin = np.zeros(len(text), np.int64)
    origin[place] = kept
    index = FMIndex(text)
    low, high = index.search(phrases.words, phrases.lengths)
    rows, phrase = ranges(low, high)
    return origin[index.locate(rows)], phrase


def _scan(phrases):
    def scan(batches):
        p: Phrases = phrases.value
        for batch in batches:
            earlier = batch.column("spans")
            for block in text_blocks(batch.column("text")):
                words = words_of(block, LETTERS)
                start, phrase = occurrences(words, p)
                rows = slice(block.first, block.first + len(block))
                old = earlier[rows]
                old_doc = np.repeat(np.arange(len(block)), np.diff(old.offsets.to_numpy()))
                old_spans = old.flatten()
                old_start, old_end = (old_spans.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                hit = covered(
                    len(words.hashes),
                    np.concatenate([start, old_start + words.bounds[old_doc]]).astype(np.int64),
                    np.concatenate([p.lengths[phrase], old_end - old_start]).astype(np.int64),
                )
                # Maximal runs of hit words within each document.
                edge = np.zeros(len(hit) + 1, bool)
                edge[words.bounds] = True
                first = hit & (np.concatenate([[True], ~hit[:-1]]) | edge[:-1])[: len(hit)]
                last = hit & (np.concatenate([~hit[1:], [True]]) | edge[1:])[: len(hit)]
                first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
                doc = np.searchsorted(words.bounds, first, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(first - words.bounds[doc], pa.int64()), pa.array(last - words.bounds[doc], pa.int64())], ["start", "end"]
                )
                pairs = np.unique(np.stack([np.searchsorted(words.bounds, start, "right") - 1, phrase], 1), axis=0)
                at, owner = ranges(p.item_bounds[pairs[:, 1]], p.item_bounds[pairs[:, 1] + 1])
                items = [set(x) for x in batch.column("item_ids")[rows].to_pylist()]
                for k, item in np.unique(np.stack([pairs[owner, 0], p.item_of[at]], 1), axis=0).tolist():
                    if p.items[item] is not None:
                        items[k].add(p.items[item])
                yield pa.record_batch(
                    [
                        batch.column("doc_id")[rows],
                        batch.column("text")[rows] if p.keep_text else pa.nulls(len(block), pa.string()),
                        pa.array(words.counts(), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(block) + 1)), pa.int32()), spans),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    ],
                    ["doc_id", "text", "n_words", "spans", "item_ids"],
                )

    return scan


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    phrase_words: int = PHRASE_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Per document, the word spans that stand in benchmark items, and the items.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case.
    A phrase is ``phrase_words`` consecutive words of an item; an item of fewer words
    is one phrase. Returns one row per row of ``documents``: doc_id, n_words, spans
    (word positions, end exclusive, merged) and item_ids (sorted). A null or empty
    text has no words and no spans. An item without words matches nothing; one
    without an id marks spans but is not listed; repeated items are listed once.

    The benchmark is read in parts of about ``pass_bytes``, and each part takes one
    pass over the documents, so neither side has to fit in memory.
    """
    spark: SparkSession = documents.sparkSession
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item_id"), F.coalesce(F.col(item_text), F.lit("")).alias("text")
    ).filter(F.col("text") != "")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // pass_bytes + 1
    found = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).selectExpr(
        "doc_id", "text", "0L as n_words", "cast(array() as array<struct<start:bigint,end:bigint>>) as spans", "cast(array() as array<string>) as item_ids"
    )
    for part in range(parts):
        table = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        phrases = Phrases.of(table, phrase_words)
        phrases.keep_text = part + 1 < parts
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(phrases)), FOUND)
        if part + 1 < parts:
            found = cut_lineage(found)
    return found.drop("text")


def contamination(documents: DataFrame, benchmark: DataFrame, share: int = 20, **columns) -> DataFrame:
    """Judge each document: contaminated if at least one word in ``share`` stands in a benchmark passage.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined item
    ids), contaminated, spans and item_ids.
    """
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return find_passages(documents, benchmark, **columns).withColumn("n_hit", hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "spans",
        "item_ids",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of ``documents`` against every item of ``benchmark``."""
    return contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
