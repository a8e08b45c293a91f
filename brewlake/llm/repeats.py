"""Bring together all places of a corpus where a long enough string could repeat.

Each window of a fixed length picks an anchor: the short gram in it with the smallest
hash. Equal windows pick equal anchors, so windows whose anchor occurs once are unique.
The windows of a document that share an anchor form a fragment. Fragments that are equal
throughout are collapsed to the first of them, whatever their number; every other
window of a collapsed copy repeats an earlier one. The first ones meet in the shard that
their anchor names, and only their units are moved.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.fm_index import ranges
from brewlake.llm.text_blocks import BYTE_CODES, WORD_BASE, Block, covered, run_hashes, span_hashes, text_blocks, words_of
from brewlake.sinks.storage import new_work_dir

PLACES = "doc_id bigint, anchor bigint, shape bigint, first int, last int, middle int"
FRAGMENTS = "anchor bigint, doc_id bigint, first int, middle int, copies bigint, units binary"
SPANS = "doc_id bigint, first int, last int"


def byte_units(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of a document as its own unit: hashes, the units themselves, and the documents' bounds."""
    return BYTE_CODES[block.data], block.data, block.bounds


def word_units(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a document, each known by its hash."""
    words = words_of(block, lower=False)
    return words.hashes, words.hashes, words.bounds


def anchored(units: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: document, anchor's hash and place, and the first and last window's start in the block."""
    hashes = run_hashes(units, gram)
    starts, doc = ranges(bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1]))
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    # The upper half of a hash, then the place: equal windows choose alike in blocks of any size.
    bits = np.uint64(32)
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - gram + 1
    while width < wanted:  # the least of ever wider windows
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])])
    first = np.flatnonzero(new)
    return doc[first], hashes[at[first]].view(np.int64), at[first], starts[first], starts[np.append(first[1:], len(starts)) - 1]


def _places(units_of: Callable, length: int, gram: int):
    def places(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, _, bounds = units_of(block)
                doc, anchor, at, first, last = anchored(hashes, bounds, length, gram)
                shape = span_hashes(hashes, first, last + length, WORD_BASE).view(np.int64)
                numbers = [x.astype(np.int32) for x in (first - bounds[doc], last - bounds[doc], at - first)]
                yield pa.record_batch([batch.column(0).take(pa.array(doc + block.first)), anchor, shape, *numbers], ["doc_id", "anchor", "shape", "first", "last", "middle"])

    return places


def _fragments(units_of: Callable, length: int):
    def fragments(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                _, units, bounds = units_of(block)
                runs = batch.column(2)[block.first : block.first + len(block)]
                sizes, flat = np.diff(runs.offsets.to_numpy()), runs.flatten()
                anchor, first, last, middle, copies = (flat.field(k) for k in range(5))
                start, end = first.to_numpy(), last.to_numpy() + length
                doc = np.repeat(np.arange(len(block)), sizes)
                at, _ = ranges(bounds[doc] + start, bounds[doc] + end)
                ends = np.concatenate([[0], np.cumsum(end - start, dtype=np.int64)]) * units.itemsize
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(units[at])])
                yield pa.record_batch([anchor, batch.column(0).take(pa.array(doc + block.first)), first, middle, copies, data], ["anchor", "doc_id", "first", "middle", "copies", "units"])

    return fragments


def _match(find: Callable, kind: type, length: int, shard_bytes: int):
    def solve(parts):
        table = pa.Table.from_batches(parts).sort_by([("doc_id", "ascending"), ("first", "ascending")])
        data = table["units"].cast(pa.large_binary()).combine_chunks()
        _, offsets, units = data.buffers()
        bounds = np.frombuffer(offsets, np.int64)[data.offset : data.offset + len(data) + 1]
        units = np.frombuffer(units, np.uint8)[bounds[0] : bounds[-1]].copy().view(kind)
        bounds = (bounds - bounds[0]) // np.dtype(kind).itemsize
        hit = find(units, bounds, length, table["middle"].to_numpy(), table["copies"].to_numpy())
        row = np.searchsorted(bounds, hit, "right") - 1
        at = table["first"].to_numpy()[row] + hit - bounds[row]
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)])[: len(hit)]
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(hit))[: len(start)] - 1
        return pa.record_batch([table["doc_id"].to_numpy()[row[start]], at[start].astype(np.int32), at[end].astype(np.int32)], ["doc_id", "first", "last"])

    def match(batches):
        """Rows come sorted by anchor; shards are cut between two anchors."""
        held, size, last = [], 0, None
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            offsets = np.concatenate([[0], np.cumsum(pa.compute.binary_length(batch.column(5)).to_numpy(), dtype=np.int64)])
            cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if len(anchors) and last is not None and anchors[0] != last:
                cuts = np.append(0, cuts)
            start = 0
            for cut in cuts.tolist():
                if size + offsets[cut] - offsets[start] >= shard_bytes:
                    yield solve([*held, batch.slice(start, cut - start)])
                    held, size, start = [], 0, cut
            if start < len(anchors):
                held.append(batch.slice(start))
                size += int(offsets[-1] - offsets[start])
                last = anchors[-1]
        if held:
            yield solve(held)

    return match


def _drop(spark: SparkSession, made: str) -> None:
    """Free the space of a table that this run wrote and no longer reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def repeated_windows(texts: DataFrame, units_of: Callable, kind: type, find: Callable, length: int, gram: int, shard_bytes: int = 1 << 20) -> DataFrame:
    """Runs of windows that repeat: doc_id, and the first and last start of a run.

    ``texts`` has doc_id and text. ``find(units, bounds, length, middle, copies)`` gets the distinct
    fragments of a shard sorted by place, where each has its anchor, and how many copies it
    stands for. It returns the places of the windows it picks in ascending order. All windows of the
    other copies are picked.
    """
    spark, place = texts.sparkSession, new_work_dir(texts.sparkSession, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{place}/{name}")
        return spark.read.parquet(f"{place}/{name}")

    every = stored(texts.mapInArrow(_places(units_of, length, gram), PLACES), "places")
    # Stored first, so that adaptive execution can split a common anchor's side of the join.
    shared = stored(every.groupBy("anchor").count().filter("count > 1").select("anchor"), "anchors")
    places = stored(every.join(shared, "anchor"), "shared")
    _drop(spark, f"{place}/places")

    first = F.min(F.struct("doc_id", "first", "last", "middle")).alias("at")
    firsts = stored(places.groupBy("anchor", "shape").agg(first, F.count("*").alias("copies")), "fragments")
    copied = firsts.filter("copies > 1").select("anchor", "shape", F.struct("at.doc_id", "at.first").alias("at"))
    copies = places.join(copied, ["anchor", "shape"]).filter(F.struct("doc_id", "first") != F.col("at"))
    copies = stored(copies.select("doc_id", "first", "last"), "copies")
    _drop(spark, f"{place}/shared")

    runs = firsts.groupBy("at.doc_id").agg(F.collect_list(F.struct("anchor", "at.first", "at.last", "at.middle", "copies")).alias("runs"))
    fragments = texts.join(runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(_fragments(units_of, length), FRAGMENTS)
    found = fragments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_match(find, kind, length, shard_bytes), SPANS)
    return stored(found, "spans").unionByName(copies)


def _kept(units_of: Callable, digest: Callable, length: int):
    def kept(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                _, _, bounds = units_of(block)
                spans = batch.column(2)[block.first : block.first + len(block)]
                flat, doc = spans.flatten(), np.repeat(np.arange(len(block)), np.diff(spans.offsets.to_numpy()))
                first, last = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(2))
                gone = covered(int(bounds[-1]), bounds[doc] + first, last - first + length)
                before = np.concatenate([[0], np.cumsum(gone)])
                opens = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
                opens[bounds[:-1][bounds[:-1] < len(gone)]] = gone[bounds[:-1][bounds[:-1] < len(gone)]]
                runs = np.concatenate([[0], np.cumsum(opens)])
                yield pa.record_batch(
                    [
                        batch.column(0)[block.first : block.first + len(block)],
                        pa.array(np.diff(bounds)),
                        pa.array(before[bounds[1:]] - before[bounds[:-1]]),
                        pa.array(runs[bounds[1:]] - runs[bounds[:-1]]),
                        pa.array(digest(block, ~gone), pa.string()),
                    ],
                    ["doc_id", "n_units", "n_removed", "n_spans", "kept_sha256"],
                )

    return kept


def without_windows(texts: DataFrame, windows: DataFrame, units_of: Callable, digest: Callable, length: int) -> DataFrame:
    """Per document: n_units, n_removed, n_spans and the digest of what is left without the given windows."""
    spans = windows.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    none = F.array().cast("array<struct<first:int,last:int>>")
    rows = texts.join(spans, "doc_id", "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
    return rows.mapInArrow(_kept(units_of, digest, length), "doc_id bigint, n_units bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
