"""Keeping silver and gold counts current while bronze files land.

The bronze area is read as a file stream: each new file is picked up once, whole,
and its lines parsed once, as the batch jobs parse them. The parsed rows are kept in a
few plain files per batch, and a second stream takes all that are waiting at once: so
the costly steps, state and one file per silver directory, do not grow with the number
of small batches in which files were picked up.

A streaming deduplication
keeps a digest of every stored row in the state store, so a row that arrives again in a
later batch, in the same or another file, is never added twice. The Parquet
sinks commit each batch through their metadata logs, so readers never see the
files of a batch that was cut off midway, and a restart resumes from the last
committed batch in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from brewlake.functions.text import row_digest
from brewlake.operators.cleaning import require_not_null
from brewlake.schema import CORRUPT_COLUMN, COUNT_COLUMN, FULL_RECORD_SCHEMA, GOLD_KEYS, LOCATION_COLUMNS
from brewlake.sinks.storage import make_dir
from brewlake.sources.bronze import parse_bronze_lines


_SIDE_COLUMNS = ("file_path", CORRUPT_COLUMN)
# A file counts as new however old its modification time is beside the newest one seen.
_ANY_AGE = "36500d"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# State is dealt over this many partitions, or one per core of a larger cluster.
_STATE_PARTITIONS = 16


def landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files landing under ``landing``, with the path of the file each came from."""
    reader = spark.readStream.format("text").option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.load(landing)
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line"),
    )


def streamed_rows(lines: DataFrame, schema: T.StructType = FULL_RECORD_SCHEMA) -> DataFrame:
    """Bronze rows of streamed lines, parsed with a declared schema (a stream cannot infer one)."""
    return parse_bronze_lines(lines, schema, keep=("file_path",))


def new_silver_rows(rows: DataFrame, partition_cols: tuple[str, ...] = LOCATION_COLUMNS) -> DataFrame:
    """Distinct located rows across all batches so far.

    The state store keeps a digest of every row that was stored, so a copy is dropped
    however late it lands, and the state does not grow with the width of the rows.
    """
    record_cols = [c for c in rows.columns if c not in _SIDE_COLUMNS]
    located = require_not_null(rows, partition_cols)
    digested = located.select(*record_cols, F.unhex(row_digest(record_cols)).alias("_digest"))
    return digested.dropDuplicates(["_digest"]).drop("_digest")


@dataclass
class LandingStream:
    """The running stream that parses landing files, and those that follow it."""

    arrivals: StreamingQuery
    followers: tuple[StreamingQuery, ...]

    def awaitTermination(self) -> None:
        for q in (self.arrivals, *self.followers):
            q.awaitTermination()

    wait = awaitTermination

    def stop(self) -> None:
        for q in (self.arrivals, *self.followers):
            if q.isActive:
                q.stop()


def _start_arrivals(
    spark: SparkSession, landing: str, checkpoint: str, schema: T.StructType, max_files_per_trigger: int | None, trigger: dict
) -> tuple[StreamingQuery, DataFrame]:
    """Start parsing landing files into ``<checkpoint>/parsed``; the query, and a stream of the parsed rows.

    A stream that processes what is there and stops sees only what was there when it
    started, so in that case the files present are parsed before this returns.
    """
    rows = streamed_rows(landed_lines(spark, landing, max_files_per_trigger), schema)
    parsed = f"{checkpoint}/parsed"
    make_dir(spark, parsed)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/arrivals")
    arrivals = writer.trigger(**trigger).start(parsed)
    if "availableNow" in trigger:
        arrivals.awaitTermination()
    return arrivals, spark.readStream.schema(rows.schema).option("maxFileAge", _ANY_AGE).parquet(parsed)


@contextmanager
def _compact_state(spark: SparkSession) -> Iterator[None]:
    """A stream started inside keeps its state in few partitions.

    Every batch writes several small files for each partition of the state, however few
    rows it brings. The number is fixed in the checkpoint when a stream first starts; a
    session that asks for fewer shuffle partitions gets those.
    """
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    wanted = max(_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(min(int(previous), wanted)))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def _trigger(available_now: bool, processing_time: str | None) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}


def start_silver_stream(
    spark: SparkSession,
    landing: str,
    silver_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    schema: T.StructType = FULL_RECORD_SCHEMA,
    partition_cols: tuple[str, ...] = LOCATION_COLUMNS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_directory: int = 2,
) -> LandingStream:
    """Start maintaining silver at ``silver_path`` from files landing under ``landing``.

    With ``available_now`` the stream processes every file present and stops;
    otherwise it runs on ``processing_time`` triggers. ``max_files_per_trigger`` bounds how
    many files are picked up and parsed in one batch. Progress, the parsed rows and the set of
    stored rows live under ``checkpoint``; starting again with the same
    checkpoint carries on where the last committed batch ended. Bad lines go to
    ``quarantine_path`` with the file they came from. Streaming into a
    partitioned layout still adds files whenever rows are filed; compact the layer
    from time to time with :func:`brewlake.sinks.silver.compact_silver`.
    """
    trigger = _trigger(available_now, processing_time)
    arrivals, rows = _start_arrivals(spark, landing, checkpoint, schema, max_files_per_trigger, trigger)
    fresh = new_silver_rows(rows, partition_cols)
    # Each batch is grouped by directory before writing, so a directory gets at
    # most ``files_per_directory`` files per batch; the salt keeps one very large
    # city spread over that many tasks instead of one. Making files takes far longer
    # than updating the state, so it is dealt over all of the session's shuffle partitions.
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in fresh.columns]), F.lit(files_per_directory))
    grouped = fresh.repartition(int(spark.conf.get(_SHUFFLE_PARTITIONS)), *[F.col(c) for c in partition_cols], salt)
    silver_writer = (
        grouped
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*partition_cols)
        .option("checkpointLocation", f"{checkpoint}/silver")
    )
    with _compact_state(spark):
        followers = [silver_writer.trigger(**trigger).start(silver_path)]
    if quarantine_path is not None:
        bad = rows.where(F.col(CORRUPT_COLUMN).isNotNull()).select("file_path", F.col(CORRUPT_COLUMN).alias("line"))
        q_writer = bad.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/quarantine")
        followers.append(q_writer.trigger(**trigger).start(quarantine_path))
    return LandingStream(arrivals, tuple(followers))


def start_gold_count_stream(
    spark: SparkSession,
    landing: str,
    counts_path: str,
    checkpoint: str,
    schema: T.StructType = FULL_RECORD_SCHEMA,
    keys: tuple[str, ...] = GOLD_KEYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> LandingStream:
    """Keep per-(brewery_type, state) counts of distinct located rows current at ``counts_path``.

    The running counts and the set of rows already counted are both state in
    ``checkpoint``, so a row arriving again is not counted twice. After each
    batch the complete counts replace the table at ``counts_path``; rewriting a
    batch after a restart writes the same table again. Empty location strings
    count as NULL, as they read back from a partitioned silver layer.
    """
    trigger = _trigger(available_now, processing_time)
    arrivals, rows = _start_arrivals(spark, landing, checkpoint, schema, max_files_per_trigger, trigger)
    located = new_silver_rows(rows)
    normalized = located.select(
        *[F.nullif(F.col(k), F.lit("")).alias(k) if k in LOCATION_COLUMNS else F.col(k) for k in keys]
    )
    counts = normalized.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT_COLUMN))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint}/gold-counts")
    )
    with _compact_state(spark):
        return LandingStream(arrivals, (writer.trigger(**trigger).start(),))
