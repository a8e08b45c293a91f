"""Writing bronze: JSON lines, one object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.sinks.storage import beside, make_dir, publish


def write_json_lines(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as JSON lines, keeping fields that are null and non-ASCII text as is."""
    writer = df.write.mode(mode).option("ignoreNullFields", "false").option("compression", "none")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_bronze(df: DataFrame, path: str) -> str | None:
    """Replace the bronze data at ``path`` with ``df`` as JSON lines.

    The rows are first written completely beside the target, in a fresh
    folder, and only then moved into place; a failed write leaves the previous
    bronze untouched. Returns where the previous version was moved.
    """
    spark = df.sparkSession
    staged = beside(path)
    write_json_lines(df, staged)
    return publish(spark, staged, path)


def write_bronze_text(records, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Land raw record texts (one JSON object per row, column ``value``) as JSON lines.

    With ``partition_by``, only the partitions present in ``records`` are
    replaced: Spark stages the output and swaps those directories in when the job
    commits, so a partition without rows keeps its earlier files. Rows are brought
    together by partition first, so each gets few files however many tasks landed it.
    """
    if partition_by:
        records = records.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "none")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_empty_run(spark: SparkSession, path: str, run_id: int) -> str | None:
    """Replace a run's bronze by an empty directory, for an extract that found no records.

    Returns where its earlier bronze was moved.
    """
    staged, target = beside(f"{path}/run"), f"{path}/run_id={run_id}"
    make_dir(spark, staged)
    return publish(spark, staged, target)
