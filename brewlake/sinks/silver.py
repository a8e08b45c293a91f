"""Writing the silver layer: Parquet partitioned by location."""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.text import row_digest
from brewlake.operators.cleaning import empty_as_null
from brewlake.schema import LOCATION_COLUMNS
from brewlake.sinks.storage import COMMITTED_BY_TASKS, beside, cut_lineage, exists, publish, rename_files
from brewlake.sources.silver import read_silver, silver_schema
from brewlake.streaming.commit_log import carry_commit_log


class MissingPartitionColumn(ValueError):
    """The rows lack a column the layer is partitioned by."""


def write_silver(df: DataFrame, path: str, partition_cols: tuple[str, ...] = LOCATION_COLUMNS) -> str | None:
    """Replace the whole silver layer at ``path`` with ``df``, one directory level per partition column.

    The new layer is written completely beside the old one and only then moved into
    its place, so a write that fails leaves the old layer as it was, and ``df`` may read
    the layer that it replaces. Every earlier partition goes, including those the new
    rows do not touch. A missing partition column fails before anything is written.
    Returns where the old layer was moved.
    """
    _check_partition_columns(df, partition_cols)
    staged = beside(path)
    _write_partitions(df, staged, partition_cols, "static")
    return publish(df.sparkSession, staged, path)


def _check_partition_columns(df: DataFrame, partition_cols: tuple[str, ...]) -> None:
    missing = [c for c in partition_cols if c not in df.columns]
    if missing:
        raise MissingPartitionColumn(f"cannot partition silver by missing column(s): {missing}")


def _write_partitions(df: DataFrame, path: str, partition_cols: tuple[str, ...], overwrite: str) -> None:
    """Write ``df`` with one directory level per partition column, each directory in few files.

    Rows are rebalanced on all partition columns but the last, so that a task makes each of the
    upper directory levels once for all that it holds below. Adaptive execution splits a partition
    that one very large city would make too big, so a hot city is written by several tasks.
    """
    spark = df.sparkSession
    # Rebalancing sizes write tasks by bytes. With many small directories that
    # would leave one task creating every file in turn, so small shuffle
    # partitions are not merged for this write; large ones are still split.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        (
            df.hint("rebalance", *[F.col(c) for c in partition_cols[:-1] or partition_cols])
            .write.mode("overwrite")
            .options(partitionOverwriteMode=overwrite, **COMMITTED_BY_TASKS)
            .partitionBy(*partition_cols)
            .parquet(path)
        )
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def refresh_silver(rows: DataFrame, path: str, partition_cols: tuple[str, ...] = LOCATION_COLUMNS) -> DataFrame:
    """Bring the silver layer at ``path`` in line with ``rows``, rewriting only partitions whose rows differ.

    ``rows`` are the distinct rows that the layer should hold; they must not be read from
    the layer itself. Both sides are compared by a digest of each row, so whole rows move
    only for partitions that changed. Files of unchanged partitions are not touched. A
    partition without rows is moved to the layer's ``_superseded`` folder, which readers skip.

    The comparison looks at what the layer really holds, so after a stop midway the next
    call finishes the work. Returns one row per changed partition: its columns, n_added
    and n_removed. A row that changed counts in both; an empty location is a NULL one.
    """
    _check_partition_columns(rows, partition_cols)
    spark = rows.sparkSession
    rows = empty_as_null(rows, partition_cols)
    wanted = rows.select(*partition_cols, row_digest(rows.columns).alias("digest"), F.lit(None).cast("string").alias("file"))
    if exists(spark, path):
        stored = read_silver(spark, path, silver_schema(rows.schema, partition_cols), keep=(F.col("_metadata.file_path").alias("file"),))
        wanted = wanted.unionByName(stored.select(*partition_cols, row_digest(rows.columns).alias("digest"), "file"))
    is_new, is_old = F.max(F.col("file").isNull()).alias("is_new"), F.max(F.col("file").isNotNull()).alias("is_old")
    compared = wanted.groupBy(*partition_cols, "digest").agg(is_new, is_old, F.min("file").alias("file"))
    changes = cut_lineage(
        compared.groupBy(*partition_cols)
        .agg(
            F.count_if(F.col("is_new") & ~F.col("is_old")).alias("n_added"),
            F.count_if(F.col("is_old") & ~F.col("is_new")).alias("n_removed"),
            F.max("is_new").alias("has_rows"),
            F.min("file").alias("file"),
        )
        .where((F.col("n_added") > 0) | (F.col("n_removed") > 0))
    )
    changed = changes.where("has_rows").select(*[F.col(c).alias(f"_{c}") for c in partition_cols])
    same_place = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_cols])
    _write_partitions(rows.join(changed, same_place, "left_semi"), path, partition_cols, "dynamic")
    superseded = f"{path}/_superseded/{uuid.uuid4().hex}"
    gone = (unquote(row["file"]).rsplit("/", len(partition_cols) + 1) for row in changes.where(~F.col("has_rows")).toLocalIterator())
    rename_files(spark, (("/".join(parts[:-1]), "/".join([superseded, *parts[1:-1]])) for parts in gone))
    return changes.select(*partition_cols, "n_added", "n_removed")


def compact_silver(spark: SparkSession, path: str, schema: T.StructType, partition_cols: tuple[str, ...] = LOCATION_COLUMNS) -> DataFrame:
    """Rewrite a silver layer in place with one file per directory, and measure the files before and after.

    A layer that a stream appends to gains files with every batch. Its committed rows are
    written anew beside it, each directory by one task, and the complete copy then takes
    the layer's place; if the rewrite fails, the old files stay as they were. The stream's
    commit log is carried over, so the stream goes on from its checkpoint afterwards. Stop
    it for the time of the rewrite.

    Returns one row per directory: the partition columns, n_rows, files_before and files_after.
    """
    file = F.col("_metadata.file_path").alias("file")

    def measured(name: str) -> DataFrame:
        rows = read_silver(spark, path, schema, keep=(file,))
        per_file = rows.groupBy(*partition_cols, "file").agg(F.count(F.lit(1)).alias("n_rows"))
        return per_file.groupBy(*partition_cols).agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias(name))

    before = cut_lineage(measured("files_before").withColumnRenamed("n_rows", "rows_before"))
    staged = beside(path)
    read_silver(spark, path, schema).repartition(*partition_cols).write.options(**COMMITTED_BY_TASKS).partitionBy(*partition_cols).parquet(staged)
    carry_commit_log(spark, path, staged)
    publish(spark, staged, path)
    after = measured("files_after")
    same = reduce(lambda a, b: a & b, [before[c].eqNullSafe(after[c]) for c in partition_cols])
    return after.join(before, same).select(*[after[c] for c in partition_cols], "n_rows", "files_before", "files_after")
