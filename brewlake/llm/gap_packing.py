"""Pack documents whole into as few training sequences as possible.

Each document goes into the open sequence where the sum of squares of the open
sequences per remaining gap becomes smallest. That keeps gaps of many sizes at hand,
so later documents find one that they fill. A new sequence is opened only where no
open one has room.

A task packs what it reads, block by block and long documents first, and carries its
open sequences from block to block. Nothing is shuffled; on ordinary text a task
leaves a few sequences' worth of gaps, whatever the size of its partition.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.packing import TOKENIZER, word_tokenizer
from brewlake.llm.text_blocks import text_blocks

WINDOW = 2048
END_OF_DOCUMENT = 0
BLOCK_BYTES = 16 << 20
#: Pieces in one batch of the result.
BATCH_PIECES = 4096
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"


class OpenSequences:
    """Sequences of one task, the open ones by their remaining gap."""

    def __init__(self, window: int, first: int = 0):
        self.window, self.next = window, first
        self.count = np.zeros(window + 1, np.int64)  # open sequences per gap
        self.by_gap: list[list[int]] = [[] for _ in range(window + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into a sequence; returns the sequence and the offset there."""
        gaps = self.count[length:]  # of sequences with room for the piece
        after = self.count[: len(gaps)]
        # Moving one sequence from gap g to g - length changes the sum by 2 (after - before + 1);
        # one that is filled leaves the sum, which saves one more.
        change = 2 * (after - gaps + 1)
        change[0] = 1 - 2 * gaps[0]
        change[gaps == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        if gaps[left]:
            sequence = self.by_gap[left + length].pop()
            self.count[left + length] -= 1
        else:
            sequence, left = self.next, self.window - length
            self.next += 1
        if left:
            self.by_gap[left].append(sequence)
            self.count[left] += 1
        return sequence, self.window - left - length


def pieces_of(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut documents that are longer than a window: per piece its document, number, start and length."""
    pieces = -(-lengths // window)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return doc, piece, piece * window, np.minimum(window, lengths[doc] - piece * window)


def _pack(path: str, window: int, end: int, block_bytes: int):
    def pack(batches):
        tokenizer, sequences = word_tokenizer(path), OpenSequences(window, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for block in text_blocks(batch.column("text"), block_bytes):
                ids, bounds = tokenizer.encode(block, end)
                doc, piece, start, length = pieces_of(np.diff(bounds), window)
                placed = np.empty((len(doc), 2), np.int64)
                for k in np.argsort(-length, kind="stable").tolist():
                    placed[k] = sequences.place(int(length[k]))
                data, at = ids.astype("<u4", copy=False), bounds[doc] + start
                for a in range(0, len(doc), BATCH_PIECES):
                    part = slice(a, a + BATCH_PIECES)
                    spans = zip(at[part].tolist(), (at + length)[part].tolist())
                    yield pa.record_batch(
                        [
                            batch.column("doc_id").take(pa.array(doc[part] + block.first)),
                            pa.array(piece[part].astype(np.int32)),
                            pa.array(start[part]),
                            pa.array(length[part]),
                            pa.array([data[x:y].tobytes() for x, y in spans], pa.binary()),
                            pa.array(placed[part, 0]),
                            pa.array(placed[part, 1]),
                        ],
                        ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
                    )

    return pack


def fill_gaps(
    documents: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    end_of_document: int = END_OF_DOCUMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens, cutting only longer ones.

    ``tokenizer`` is the file of a tokenizer that lower-cases texts and drops white
    space. A document is its ids and one end-of-document id, so an empty or null text is
    that id alone. One longer than the window is cut into whole windows and a rest.
    Returns one row per piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids (little-endian unsigned 32-bit), sequence_id and offset in the
    sequence, where pieces follow each other without gaps. Repeated documents are packed
    each; an empty table gives no pieces.
    """
    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_pack(tokenizer, window, end_of_document, block_bytes), PIECES)


def whole_documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all of ``documents`` with the tokenizer in the folder TOKENIZER_DIR; a CRC-32 stands for the ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = fill_gaps(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
