"""Remove passages of words that stand earlier in the corpus.

Fragments that could hold a repeated passage meet in shards (``repeats``). Each shard has
an FM-index; every fragment is streamed against it, and backward search over the wavelet
tree gives the interval of suffixes that start with each of its windows. Windows with one
interval are equal, and all but the first of them are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.fm_index import FMIndex, ranges
from brewlake.llm.repeats import repeated_windows, without_windows, word_units
from brewlake.llm.text_blocks import words_of

PASSAGE_WORDS = 20
ANCHOR_WORDS = 4


def later_windows(units: np.ndarray, bounds: np.ndarray, length: int, middle: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Places of the windows whose words also stand at an earlier place.

    Backward search extends the match that ends a window's last word, for all windows at once, while
    it stands at two places or more. Windows matched over their whole length repeat.
    """
    at, _ = ranges(bounds[:-1], bounds[1:] - length + 1)
    symbols = np.unique(units, return_inverse=True)[1] + 1
    # One separator between fragments, which no window holds.
    index = FMIndex(np.insert(symbols, bounds[1:-1], symbols.max(initial=0) + 1), sample_every=1 << 30)
    low, high = np.zeros(len(at), np.int64), np.full(len(at), index.size)
    for back in reversed(range(length)):
        low, high = index.extend(symbols[at + back], low, high)
        twice = high - low > 1
        at, low, high = at[twice], low[twice], high[twice]
    again = np.ones(len(at), bool)
    again[np.unique(low, return_index=True)[1]] = False
    return at[again]


def _digest(block, kept):
    words, data = words_of(block, lower=False), block.data.tobytes()
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        on = np.flatnonzero(kept[a:b]) + a
        out.append(hashlib.sha256(b" ".join([data[s:e] for s, e in zip(words.starts[on].tolist(), words.ends[on].tolist())])).hexdigest())
    return out


def without_repeated_passages(documents: DataFrame, words: int = PASSAGE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word in a window of ``words`` words that also starts earlier: at a smaller id, or before in the document.

    Words are separated by white space. Windows are judged on the input. Returns one row per
    document: doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by a space) and
    n_spans. A null text has no words. Ids must not repeat.
    """
    texts = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    windows = repeated_windows(texts, word_units, np.uint64, later_windows, words, min(ANCHOR_WORDS, words))
    return without_windows(texts, windows, word_units, _digest, words).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256", "n_spans"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 words that repeat in ``documents``, all but the first."""
    return without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
