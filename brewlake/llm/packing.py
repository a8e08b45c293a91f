"""Pack documents into training sequences beside documents on the same matter.

Each task packs the documents that it reads, in shards of a few megabytes. A shard has
a BM25 inverted index over its token ids. The document at the start of a window is its
seed: the index returns the unused documents nearest to it, which fill the window in
that order; the one that runs over the end is cut there and seeds the next window.

Only a shard's last window can stay short. Its tokens go to sequences whose lengths
are powers of two, which need no padding. Nothing is shuffled.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.fm_index import ranges
from brewlake.llm.text_blocks import Block, NOT_SPACE, text_blocks, words_of

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
WINDOW = 4096
SHARD_BYTES = 8 << 20
#: Terms that more than this share of a shard's documents hold have a weight for every document, which adds up faster.
COMMON = 0.25
K1, B = 1.2, 0.75
#: A tokenizer parts ASCII letters from this punctuation: letters 1, punctuation 2, anything else 3.
KINDS = np.full(256, 3, np.uint8)
KINDS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
KINDS[[*b".,;:!?()"]] = 2
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def grown(array: np.ndarray, size: int) -> np.ndarray:
    """The array itself, or one of at least twice its length where ``size`` entries do not fit."""
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size - len(array), len(array)), array.dtype)])


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer treats the parts of a text between white space apart, so each
    distinct part is encoded once and its ids are looked up by hash from then on.
    """

    SLOTS = 1 << 21
    MOST_IDS = 16_000_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.slots = np.zeros((2, self.SLOTS), np.int32)
        self.known = 1  # entry 0 stands for "not known"
        self.keys, self.starts, self.ids = np.zeros(1 << 16, np.uint64), np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash; 0 where there is none."""
        entry = self.slots[0][(hashes >> np.uint64(43)).astype(np.int64)]
        entry[self.keys[entry] != hashes] = 0
        missed = np.flatnonzero(entry == 0)
        other = self.slots[1][(hashes[missed] & np.uint64(self.SLOTS - 1)).astype(np.int64)]
        entry[missed] = np.where(self.keys[other] == hashes[missed], other, 0)
        return entry

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> np.ndarray:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        entries = np.arange(self.known, self.known + len(hashes), dtype=np.int32)
        begin = self.starts[self.known]
        ends = begin + np.cumsum([len(x) for x in encoded])
        self.known += len(hashes)
        self.keys, self.starts, self.ids = grown(self.keys, self.known), grown(self.starts, self.known + 1), grown(self.ids, ends[-1])
        self.keys[entries] = hashes
        self.starts[entries + 1] = ends
        self.ids[begin : ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32, int(ends[-1] - begin))
        first, second = (hashes >> np.uint64(43)).astype(np.int64), (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        free = self.slots[0][first] == 0
        self.slots[0][first[free]] = entries[free]
        self.slots[1][second] = entries
        return entries

    def _entries(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each part of the texts, and the range of parts of each document."""
        # Case matters to no word, but to the names of special tokens, which start with "<|".
        special = np.any((block.data[:-1] == 0x3C) & (block.data[1:] == 0x7C))
        words = words_of(block, NOT_SPACE, lower=not special, kinds=KINDS)
        entry = self._find(words.hashes)
        missed = np.flatnonzero(entry == 0)
        if len(missed):
            hashes, first, which = np.unique(words.hashes[missed], return_index=True, return_inverse=True)
            data, first = block.data.tobytes(), missed[first]
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
            entry[missed] = self._learn(hashes, [data[a:b].decode("utf-8", "replace") for a, b in spans])[which]
        return entry, words.bounds

    def encode(self, block: Block, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents, each followed by ``end``, and where each document starts."""
        all_ids, all_bounds, total = [], [np.zeros(1, np.int64)], 0
        for part in block.parts():
            if self.starts[self.known] > self.MOST_IDS:
                self._forget()
            entry, bounds = self._entries(part)
            before = np.concatenate([[0], np.cumsum(self.starts[entry + 1] - self.starts[entry])])[bounds]
            at, _ = ranges(self.starts[entry], self.starts[entry + 1])
            all_ids.append(np.insert(self.ids[at], before[1:], end))
            all_bounds.append(before[1:] + np.arange(1, len(part) + 1) + total)
            total = int(all_bounds[-1][-1])
        return np.concatenate(all_ids), np.concatenate(all_bounds)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a Python worker, which keeps what it has learnt from task to task."""
    return WordTokenizer(path)


class Index:
    """BM25 weights of a shard's documents, by term and by document."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        n, lengths = len(bounds) - 1, np.diff(bounds)
        key = np.sort(ids.astype(np.int64) * n + np.repeat(np.arange(n), lengths))
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(np.append(first, len(key)))
        term, self.doc = np.divmod(key[first], n)
        terms, self.term = np.unique(term, return_inverse=True)
        held = np.bincount(self.term)
        self.lists = np.concatenate([[0], np.cumsum(held)])
        rarity = np.log1p((n - held + 0.5) / (held + 0.5))
        self.weight = rarity[self.term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[self.doc] / lengths.mean()))
        common = held > COMMON * n
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((np.count_nonzero(common), n))
        dense = common[self.term]
        self.rows[self.row[self.term[dense]], self.doc[dense]] = self.weight[dense]
        by_doc = np.argsort(self.doc, kind="stable")
        self.terms_of = self.term[by_doc]
        self.docs = np.searchsorted(self.doc[by_doc], np.arange(n + 1))
        self.n = n

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every document for all terms of the seed."""
        terms = self.terms_of[self.docs[seed] : self.docs[seed + 1]]
        row = self.row[terms]
        rare = terms[row < 0]
        at, _ = ranges(self.lists[rare], self.lists[rare + 1])
        return self.rows[row[row >= 0]].sum(0) + np.bincount(self.doc[at], self.weight[at], self.n)


def packed_order(index: Index, lengths: np.ndarray, window: int) -> np.ndarray:
    """The documents in the order in which they fill windows."""
    used, order, filled, unused = np.zeros(index.n, bool), [], 0, 0
    sizes = lengths.tolist()
    seed = None
    while len(order) < index.n:
        if seed is None:  # no neighbour is left: go on with the next document
            while used[unused]:
                unused += 1
            seed = unused
            used[seed] = True
            order.append(seed)
            filled += sizes[seed]
        end = (filled // window + 1) * window  # of the window that the seed leaves open
        scores = index.scores(seed)
        scores[used] = 0
        seed = None
        near = np.flatnonzero(scores > 0)
        for doc in near[np.argsort(-scores[near], kind="stable")].tolist():
            used[doc] = True
            order.append(doc)
            filled += sizes[doc]
            if filled >= end:
                seed = doc if filled > end else None
                break
    return np.array(order, np.int64)


def cut(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut documents laid end to end into sequences: per piece its document, start, length, sequence and offset."""
    ends = np.cumsum(lengths)
    total = int(ends[-1])
    rest, tail = total % window, []
    for bit in reversed(range(window.bit_length())):
        if rest >> bit & 1:
            tail.append(1 << bit)
    sequences = np.concatenate([np.full(total // window, window), tail]).astype(np.int64)
    sequence_ends = np.cumsum(sequences)
    edges = np.union1d(ends, sequence_ends)
    starts = np.concatenate([[0], edges[:-1]])
    doc, sequence = np.searchsorted(ends, starts, "right"), np.searchsorted(sequence_ends, starts, "right")
    return doc, starts - (ends - lengths)[doc], edges - starts, sequence, starts - (sequence_ends - sequences)[sequence]


def _pack(path: str, window: int, shard_bytes: int):
    def pack(batches):
        tokenizer, sequences = word_tokenizer(path), TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in text_blocks(batch.column("text"), shard_bytes):
                ids, bounds = tokenizer.encode(block, END_OF_DOCUMENT)
                lengths = np.diff(bounds)
                order = packed_order(Index(ids, bounds), lengths, window)
                doc, start, length, sequence, offset = cut(lengths[order], window)
                doc = order[doc]
                at = bounds[doc] + start
                data = ids.astype("<u4").tobytes()
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(doc + block.first)),
                        pa.array(start),
                        pa.array(length),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(at.tolist(), (at + length).tolist())], pa.binary()),
                        pa.array(lengths[doc]),
                        pa.array(sequence + sequences),
                        pa.array(offset),
                    ],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
                sequences += int(sequence[-1]) + 1

    return pack


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack every document into sequences of ``window`` tokens (a power of two), or of a smaller power of two.

    ``tokenizer`` is the file of a tokenizer that drops white space. A document is its
    ids and one end-of-document id, so an empty or null text is that id alone. Returns
    one row per piece: doc_id, start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.
    Every id is in one piece and no sequence has gaps. Repeated documents are packed
    each; an empty table gives no pieces.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_pack(tokenizer, window, shard_bytes), PIECES)


def packing_digest(pieces: DataFrame) -> DataFrame:
    """Each piece with a CRC-32 of its ids in place of them."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all of ``documents`` with the tokenizer in the folder TOKENIZER_DIR."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packing_digest(pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))
