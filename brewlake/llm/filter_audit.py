"""How text filters act on each other: what each removes, in every order in which they could run.

Documents are first counted per part (a language, say) and set of filters that they
fail; with k filters that is at most 2^k counts a part, however many documents there
are. A Gray-code walk then visits every subset of the filters, adding or taking away
one at a time. Each count keeps the number of active filters that its documents fail,
so a toggle only moves the counts for which that number leaves or reaches zero. The
survivors of all subsets answer every question about orders by differences.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: The filters of the text audit, in the order of their bits. The last one removes copies of earlier documents.
FILTERS = ("A", "B", "C", "D", "E")
COUNTS = ("docs", "good", "toxic")
#: Parts whose results a task builds at once.
PARTS_AT_ONCE = 64

STEPS = (
    "part string, filter_order array<string>, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def _bits(conditions: list[Column]) -> Column:
    """An integer whose bit k is set where condition k holds."""
    return sum((F.when(c, F.lit(1 << k)).otherwise(F.lit(0)) for k, c in enumerate(conditions)), F.lit(0))


def text_failures(documents: DataFrame, part: str = "lang") -> DataFrame:
    """Per document: doc_id, part, the digest of its text, and the filters A to D that it fails as bits.

    A: under 200 words. B: less than half of the words are distinct. C: more than 3% of
    the characters are capitals A-Z. D: it holds one of ``#$%&*|``. A null text is an
    empty one and a null part the empty string.
    """
    texts = documents.select(
        "doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    words = texts.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    measured = words.select(
        "doc_id",
        "part",
        F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
        F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"),
        F.length("text").alias("n_chars"),
        F.col("text").rlike("[#$%&*|]").alias("has_symbols"),
    )
    as_long = lambda c: F.col(c).cast("bigint")
    failed = _bits(
        [
            F.col("n_words") < 200,
            100 * as_long("n_distinct") < 50 * as_long("n_words"),
            100 * as_long("n_capitals") > 3 * as_long("n_chars"),
            F.col("has_symbols"),
        ]
    )
    return measured.select("doc_id", "part", "digest", failed.alias("failed"))


def failure_counts(failures: DataFrame, labels: DataFrame, copy_bit: int) -> DataFrame:
    """Documents per part and set of failed filters: part, failed, docs, good and toxic.

    ``failures`` has doc_id, part, digest and failed. Bit ``copy_bit`` is added for
    documents whose text a smaller doc_id has too. Copies are told by counting: all
    documents count as copies at first, then the one with the smallest id of each text is
    moved. So no text, however common, gathers its documents in one task.

    A document without an id is never a copy. Rows that repeat a document stand or fall
    together; where they differ in part, only the smallest part stands. ``labels`` (doc_id,
    quality, toxic) may lack documents; with several rows for one, any 1 counts.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cell = ["part", "failed", "good", "toxic"]
    rows = failures.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = rows.groupBy("doc_id", "digest", *cell).agg(F.count(F.lit(1)).alias("docs"))
    copied = F.col("failed").bitwiseOR(F.lit(1 << copy_bit))
    counted = rows.withColumn("failed", F.when(F.col("doc_id").isNull(), F.col("failed")).otherwise(copied))
    # The null test stays inside the aggregate: as a filter it would reach the scan and part this branch from the other.
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", *cell, "docs"))
    first = rows.groupBy("digest").agg(F.min(known).alias("first")).filter("first is not null").select("first.*")
    moved = first.select(
        "part", "good", "toxic", F.inline(F.array(F.struct("failed", "docs"), F.struct(copied.alias("failed"), (-F.col("docs")).alias("docs"))))
    )
    counts = counted.select(*cell, "docs").unionByName(moved.select(*cell, "docs"))
    return counts.groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.col("docs") * F.col("good")).alias("good"),
        F.sum(F.col("docs") * F.col("toxic")).alias("toxic"),
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """Totals of what passes each subset of the filters.

    ``cells[p, s]`` holds the totals of part p for documents that fail exactly the filters
    in the bits of s. Row ``a`` of the result holds, per part, what is left with the
    filters in the bits of a applied.
    """
    size = cells.shape[1]
    subset, failing = np.arange(size), np.zeros(size, np.int64)
    left = cells.sum(1)
    kept = np.empty((size, *left.shape), np.int64)
    kept[0], applied = left, 0
    for visit in range(1, size):
        toggled = visit & -visit
        applied ^= toggled
        fails = (subset & toggled) != 0
        if applied & toggled:
            left = left - cells[:, fails & (failing == 0)].sum(1)
            failing += fails
        else:
            failing -= fails
            left = left + cells[:, fails & (failing == 0)].sum(1)
        kept[applied] = left
    return kept


def order_steps(cells: np.ndarray) -> dict[str, np.ndarray]:
    """What every filter does at every step of every order; each array is indexed by part, order and step."""
    kept = survivors(cells)
    k = int(cells.shape[1]).bit_length() - 1
    orders = np.array(list(permutations(range(k))))
    bits = 1 << orders
    after = np.cumsum(bits, 1)
    lost = (kept[after - bits] - kept[after]).transpose(2, 0, 1, 3)
    single, everything = 1 << np.arange(k), (1 << k) - 1
    fails = (kept[0] - kept[single])[:, :, 0].T[:, orders]
    alone = (kept[everything - single] - kept[everything])[:, :, 0].T[:, orders]
    removed = lost[..., 0]
    shapley = np.stack([np.where(orders == f, removed, 0).sum((1, 2)) for f in range(k)], 1)[:, orders]
    return {
        "kept": kept[after][..., 0].transpose(2, 0, 1),
        "removed": removed,
        "redundant": fails - removed,
        "unique_fails": alone,
        "good_lost": lost[..., 1],
        "toxic_lost": lost[..., 2],
        "shapley": shapley,
    }


def _walk(filters: tuple[str, ...]):
    k = len(filters)
    orders = [list(order) for order in permutations(filters)]

    def walk(batches):
        for whole in batches:
            for batch in (whole.slice(at, PARTS_AT_ONCE) for at in range(0, len(whole), PARTS_AT_ONCE)):
                cells = np.zeros((len(batch), 1 << k, len(COUNTS)), np.int64)
                for p, found in enumerate(batch.column("cells").to_pylist()):
                    for cell in found:
                        cells[p, cell["failed"]] = [cell[name] for name in COUNTS]
                steps = order_steps(cells)
                rows = len(orders) * k
                names = pa.array([order for order in orders for _ in range(k)], pa.list_(pa.string()))
                part = batch.column("part").take(pa.array(np.repeat(np.arange(len(batch)), rows)))
                order = names.take(pa.array(np.tile(np.arange(rows), len(batch))))
                step = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch) * len(orders)))
                yield pa.record_batch(
                    [part, order, step, *[pa.array(column.ravel()) for column in steps.values()]],
                    ["part", "filter_order", "step", *steps],
                )

    return walk


def audit_orders(counts: DataFrame, filters: tuple[str, ...] = FILTERS) -> DataFrame:
    """Follow every order of the filters through the counts of :func:`failure_counts`.

    One row per part, order and step (from 1; its filter is that entry of filter_order):
    documents kept after it and removed by it, redundant (they fail it, but an earlier
    filter took them), unique_fails (they fail nothing else), good and toxic documents
    lost at the step, and shapley, what the filter removes summed over all orders. The
    number of orders grows as the factorial of the filters, so keep those to about six.
    No counts give no rows.
    """
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))
    return cells.mapInArrow(_walk(filters), STEPS)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five text filters over all ``documents``, per language; ``labels`` says which are good or toxic."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    counts = failure_counts(text_failures(documents), labels, copy_bit=len(FILTERS) - 1)
    return audit_orders(counts).withColumn("filter_order", F.array_join("filter_order", ""))
