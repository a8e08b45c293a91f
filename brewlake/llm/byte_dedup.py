"""Remove every byte of long strings that stand at more than one place of the corpus.

Fragments that could hold a repeated string meet in shards (``repeats``). A suffix array
of each shard, built in linear time (``suffix_groups``), brings equal strings together.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.fm_index import ranges
from brewlake.llm.repeats import byte_units, repeated_windows, without_windows
from brewlake.llm.suffix_groups import suffix_array
from brewlake.llm.text_blocks import BYTE_BASE, BYTE_CODES, WORD_BASE, mixed, span_hashes

STRING_BYTES = 200
ANCHOR_BYTES = 40
#: Bytes that make one symbol of the suffix array.
BLOCK = 32


def shared_windows(units: np.ndarray, bounds: np.ndarray, length: int, middle: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Places of the windows that are equal to another one.

    Fragments are cut into blocks at steps from their anchor, so equal windows are cut alike. The
    suffix array of the blocks brings windows together whose whole blocks are equal; the few
    bytes before and after these are then compared.
    """
    block = max(1, min(BLOCK, (length + 1) // 2))
    whole = (length + 1) // block - 1 if block > 1 else length
    hashes, lead = BYTE_CODES[units], middle % block
    starts, row = ranges(bounds[:-1] + lead, bounds[1:] - block + 1)
    on = (starts - bounds[row] - lead[row]) % block == 0
    starts, row = starts[on], row[on]
    symbols = np.unique(span_hashes(hashes, starts, starts + block, BYTE_BASE), return_inverse=True)[1] + 1
    ends = np.searchsorted(row, np.arange(len(bounds) - 1), "right")
    text = np.append(np.insert(symbols, ends[:-1], 0), np.zeros(whole, np.int64))  # 0 parts fragments
    order = suffix_array(text)
    differs = np.zeros(len(order), bool)
    for k in range(whole):
        symbol = text[np.minimum(order + k, len(text) - 1)]
        differs[1:] |= symbol[1:] != symbol[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(differs)

    at, row = ranges(bounds[:-1], bounds[1:] - length + 1)
    before = (lead[row] - (at - bounds[row])) % block
    first = at + before
    blocks = np.concatenate([[0], ends[:-1]])[row] + row + (first - bounds[row] - lead[row]) // block
    edges = span_hashes(hashes, at, first, BYTE_BASE) * np.uint64(3) + span_hashes(hashes, first + whole * block, at + length, BYTE_BASE)
    key = mixed(edges + (group[blocks] * block + before).astype(np.uint64) * np.uint64(WORD_BASE & (1 << 64) - 1))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = copies[row] > 1
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return at[again]


def _digest(block, kept):
    return [hashlib.sha256(block.data[a:b][kept[a:b]].tobytes()).hexdigest() for a, b in zip(block.bounds[:-1], block.bounds[1:])]


def without_repeated_strings(documents: DataFrame, length: int = STRING_BYTES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts anywhere else, in the same document or another.

    Texts are taken as UTF-8; strings are judged on the input and may overlap. Returns one row per
    document: doc_id, n_bytes, n_removed, n_spans (maximal runs removed) and kept_sha256 (of the
    bytes left). A null text is an empty one. Ids must not repeat.
    """
    texts = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    windows = repeated_windows(texts, byte_units, np.uint8, shared_windows, length, min(ANCHOR_BYTES, length))
    return without_windows(texts, windows, byte_units, _digest, length).withColumnRenamed("n_units", "n_bytes")


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strings of 200 bytes that repeat in ``documents``, at every place."""
    return without_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
