"""The lake's jobs: pages to bronze, bronze to silver, silver to gold, and whole runs.

Each job takes DataFrames or paths and the session the caller owns; none
creates or stops a session. Intermediate results that later steps read twice
are written under the session's checkpoint folder instead of being recomputed.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.dates import check_run_date, resolve_run_date, run_date_is_valid
from brewlake.operators.aggregates import count_by, log_preview
from brewlake.operators.arrivals import newest_holders
from brewlake.operators.cleaning import clean, empty_as_null
from brewlake.operators.pages import (
    COMPLETE,
    explode_records,
    landed_pages,
    outcomes_of,
    page_counts,
    record_fields,
    run_outcomes,
    stored_page_facts,
)
from brewlake.schema import CORRUPT_COLUMN, COUNT_COLUMN, DATE_COLUMN, GOLD_KEYS, LOCATION_COLUMNS, with_record_fields
from brewlake.sinks.bronze import write_bronze_text, write_empty_run
from brewlake.sinks.gold import write_snapshot
from brewlake.sinks.silver import write_silver
from brewlake.sinks.storage import cut_lineage, exists, move_files, new_work_dir, observed_rows
from brewlake.sources.bronze import infer_line_schema, parse_bronze_lines, read_bronze
from brewlake.sources.catalog import FIXED_EXTRACT_FILE
from brewlake.sources.gold import read_gold, read_snapshot
from brewlake.sources.pages import PageSource, fetch_pages
from brewlake.sources.silver import read_silver, silver_schema

log = logging.getLogger("brewlake")


# ---------------------------------------------------------------- bronze


@dataclass
class IngestResult:
    """What an ingest did: each run's outcome and the records it landed (run_id, page, pos, fields)."""

    outcomes: DataFrame
    landed: DataFrame
    bronze_path: str


def ingest_to_bronze(
    spark: SparkSession, pages: DataFrame, bronze_path: str, run_ids: list[int] | None = None, facts: DataFrame | None = None
) -> IngestResult:
    """Land the records of every complete run of captured pages as JSON lines, all or nothing per run.

    Each record of each page before the run's end becomes one line under
    ``<bronze_path>/run_id=<id>/``, as the JSON text of the record, nulls and
    non-ASCII text kept. Records per page, the empty page with 0, go to
    ``<bronze_path>/_page_counts/run_id=<id>/``. Only runs that completed are written, and each one
    replaces only its own earlier directory when the write commits; a run that
    failed or never finished keeps whatever bronze it had. ``run_ids`` limits
    the runs considered. ``facts`` may hand over the stored facts of the pages.
    """
    facts = facts if facts is not None else stored_page_facts(pages)
    if run_ids is not None:
        pages, facts = (df.where(F.col("run_id").isin([int(r) for r in run_ids])) for df in (pages, facts))
    outcomes = outcomes_of(facts)
    staged = new_work_dir(spark, "ingest-landed")
    explode_records(landed_pages(pages, outcomes)).write.parquet(staged)
    landed = spark.read.parquet(staged)
    write_bronze_text(landed.select("run_id", F.col("record").alias("value")), bronze_path, ("run_id",))
    # Records per page, the empty page included, are kept as a small table beside
    # bronze (one directory per run, replaced with the run); one line per run is logged.
    (
        page_counts(facts, outcomes)
        .repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{bronze_path}/{PAGE_COUNTS_DIR}")
    )
    for row in outcomes.where(F.col("outcome") == COMPLETE).select("run_id", "end_page", "n_records").collect():
        if not row["n_records"]:
            write_empty_run(spark, bronze_path, row["run_id"])
        log.info("run %s: %s records on %s pages before the empty page", row["run_id"], row["n_records"], row["end_page"] - 1)
    return IngestResult(outcomes, record_fields(landed), bronze_path)


# Where an ingest keeps its records-per-page table, beside the runs' bronze;
# the leading underscore keeps it out of bronze reads.
PAGE_COUNTS_DIR = "_page_counts"


def ingest_in_waves(
    spark: SparkSession,
    source: PageSource,
    runs: DataFrame | list[int],
    bronze_path: str,
    work_dir: str,
    wave_size: int = 64,
    max_pages: int | None = None,
    max_waves: int | None = None,
) -> DataFrame | None:
    """Ingest runs from a page source in waves, resumable after a stop.

    Pages as received and per-run progress are kept under ``work_dir``; calling
    again with the same ``work_dir`` goes on after the last saved page
    rather than starting over, so a listing that changes meanwhile is landed as first
    received (see :func:`brewlake.sources.pages.fetch_pages`). ``max_waves`` stops this call after that many
    waves, as a stopped job would. A run's bronze is published only once the
    run has reached its end page, replacing only that run's directory; runs
    that fail publish nothing. Returns the landed records (run_id, page, pos,
    fields) of all complete runs once every run is settled, else ``None``.
    """
    result = fetch_pages(spark, source, runs, work_dir, wave_size, max_pages, max_waves, raise_on_failure=False)
    if not result.finished:
        return None
    published = f"{work_dir}/published"
    records = explode_records(result.pages.where(F.col("n_records") > 0).select("run_id", "page", "body"))
    landed_dir = f"{work_dir}/landed"
    if not _has_success(spark, landed_dir):
        records.write.mode("overwrite").parquet(landed_dir)
    landed = spark.read.parquet(landed_dir)
    if not _has_success(spark, published):
        write_bronze_text(landed.select("run_id", F.col("record").alias("value")), bronze_path, ("run_id",))
        ended = result.runs.where(F.col("failed").isNull()).join(landed, "run_id", "left_anti")
        for row in ended.select("run_id").toLocalIterator():
            write_empty_run(spark, bronze_path, row["run_id"])
        spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(published)
    return record_fields(landed)


def _has_success(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


# ---------------------------------------------------------------- silver


@dataclass
class SilverResult:
    """A written silver layer: where, with which schema, and how many bronze rows went in."""

    path: str
    schema: T.StructType
    bronze_rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        return read_silver(spark, self.path, self.schema)


def bronze_to_silver(bronze: DataFrame, silver_path: str, partition_cols: tuple[str, ...] = LOCATION_COLUMNS) -> SilverResult:
    """Clean bronze rows into the silver layer at ``silver_path``, replacing it whole.

    Distinct rows (all columns) whose location columns are all non-null, stored
    as Parquet partitioned by ``partition_cols``. The number of bronze rows read
    is counted while the write runs, without another pass. A missing partition
    column fails before the old layer is touched.
    """
    obs = Observation("bronze_read")
    counted = bronze.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_silver(clean(counted, partition_cols), silver_path, partition_cols)
    rows = observed_rows(obs)
    if rows is None:
        rows = bronze.count()
    log.info("bronze rows read: %s", rows)
    return SilverResult(silver_path, silver_schema(bronze.schema, partition_cols), rows)


def bronze_files_to_silver(spark: SparkSession, bronze_paths: str | list[str], silver_path: str, schema: T.StructType | None = None) -> SilverResult:
    """The file-based flow: read JSON-lines files (schema inferred unless given), clean, write silver."""
    return bronze_to_silver(read_bronze(spark, bronze_paths, schema), silver_path)


def bronze_lines_to_silver(lines: DataFrame, silver_path: str, schema: T.StructType | None = None) -> SilverResult:
    """Clean a table of bronze lines (column ``line``) into silver, inferring the schema unless given."""
    return bronze_to_silver(parse_bronze_lines(lines, schema), silver_path)


def guarded_refresh(rows: DataFrame, silver_path: str, least_share: float = 0.5) -> tuple[bool, int, int]:
    """Replace silver by ``rows``, unless they are suspiciously few: an API fault must not empty the layer.

    ``rows`` are refused, and silver stays as it is, if they are fewer than ``least_share``
    of the rows in place. Without a layer in place they are always taken. Returns whether
    they were published, the rows in place before, and the new ones.
    """
    spark = rows.sparkSession
    rows = cut_lineage(rows)  # counted, then written
    in_place = exists(spark, silver_path)
    n_before = read_silver(spark, silver_path, silver_schema(rows.schema)).count() if in_place else 0
    n_rows = rows.count()
    published = not in_place or n_rows >= least_share * n_before
    if published:
        write_silver(rows, silver_path)
    log.info("silver refresh %s: %s rows after %s", "published" if published else "refused", n_rows, n_before)
    return published, n_before, n_rows


# ---------------------------------------------------------------- gold


def _today(spark: SparkSession) -> _dt.date:
    """The current date in the session's time zone."""
    return spark.range(1).select(F.current_date()).first()[0]


def silver_to_gold(
    spark: SparkSession,
    silver: SilverResult | str,
    gold_root: str,
    execution_date: str | _dt.date | None = None,
    keys: tuple[str, ...] = GOLD_KEYS,
    preview_rows: int = 5,
) -> DataFrame:
    """Count silver rows per (brewery_type, state) and store them as the snapshot of one date.

    The date (the session's current one if not given) is checked before anything runs. The
    snapshot is written first and the preview is taken from what was written,
    so the counts are computed once. Returns the stored snapshot.
    """
    date = check_run_date(execution_date, _today(spark))
    df = silver.read(spark) if isinstance(silver, SilverResult) else read_silver(spark, silver)
    write_snapshot(count_by(df, keys), gold_root, date)
    stored = read_snapshot(spark, gold_root, date)
    log_preview(stored, preview_rows)
    return stored


# ---------------------------------------------------------------- whole runs


class RunRejected(RuntimeError):
    """A run cannot be refreshed: its pages failed or its date is invalid."""


def full_refresh(spark: SparkSession, runs: DataFrame, pages: DataFrame, lake_root: str, run_id: int | None = None) -> DataFrame:
    """One extract end to end: its pages to bronze, bronze to silver, silver to its date's gold snapshot.

    Without ``run_id`` the lowest run whose pages complete is taken. The run's
    date (its execution_date, or the UTC date of its start) is checked before
    any write. Each stage reads what the previous one wrote, and a failing stage
    stops the run before later layers are touched. Returns the gold snapshot.
    """
    facts = stored_page_facts(pages)
    outcomes = outcomes_of(facts)
    if run_id is None:
        first = outcomes.where(F.col("outcome") == COMPLETE).agg(F.min("run_id").alias("r")).first()
        if first is None or first["r"] is None:
            raise RunRejected("no run has a complete listing")
        run_id = int(first["r"])
    info = runs.where(F.col("run_id") == run_id).select(
        "execution_date", run_date_is_valid("execution_date").alias("ok"), resolve_run_date("execution_date", "started_at").alias("d")
    ).first()
    if info is None or not info["ok"]:
        raise RunRejected(f"run {run_id} has no valid execution date: {None if info is None else info['execution_date']!r}")
    date = check_run_date(info["d"])
    status = outcomes.where(F.col("run_id") == run_id).select("outcome").first()
    if status is None or status["outcome"] != COMPLETE:
        raise RunRejected(f"run {run_id} did not complete its listing")
    root = lake_root.rstrip("/")
    bronze = f"{root}/bronze/breweries"
    ingest_to_bronze(spark, pages, bronze, [run_id], facts)
    silver = bronze_files_to_silver(spark, f"{bronze}/run_id={run_id}", f"{root}/silver")
    return silver_to_gold(spark, silver, f"{root}/gold", date).select(*GOLD_KEYS, COUNT_COLUMN, DATE_COLUMN)


def extract_to_bronze(
    spark: SparkSession,
    source: PageSource,
    bronze_path: str,
    run_id: int = 0,
    wave_size: int = 64,
    max_pages: int | None = None,
) -> int:
    """Fetch one listing from a page source and land its records; how many there were.

    Pages are fetched in waves until the first empty page; any failed page or a missing
    end raises before bronze is touched. The records then replace the run's directory
    under ``bronze_path``. Records per page and their total are logged.
    """
    work = new_work_dir(spark, "extract")
    pages = fetch_pages(spark, source, [run_id], work, wave_size, max_pages, raise_on_failure=True).pages
    total = 0
    for page in pages.select("page", "n_records").orderBy("page").toLocalIterator():
        log.info("page %s: %s records", page["page"], page["n_records"])
        total += page["n_records"]
    log.info("records in total: %s", total)
    if total:
        landed = explode_records(pages.where(F.col("n_records") > 0).select("run_id", "page", "body"))
        write_bronze_text(landed.select("run_id", F.col("record").alias("value")), bronze_path, ("run_id",))
    else:
        write_empty_run(spark, bronze_path, run_id)
    return total


def extract_to_gold(
    spark: SparkSession,
    source: PageSource,
    lake_root: str,
    execution_date: str | _dt.date | None = None,
    run_id: int = 0,
    wave_size: int = 64,
    max_pages: int | None = None,
) -> DataFrame:
    """One extract from a page source end to end, as a scheduled run does it.

    The date is checked first. The listing is landed in bronze (see
    :func:`extract_to_bronze`), silver is rebuilt from that bronze, and the counts
    replace the date's gold snapshot. Each stage reads what the previous one wrote.
    Returns the stored snapshot.
    """
    date = check_run_date(execution_date, _today(spark))
    root = lake_root.rstrip("/")
    bronze = f"{root}/bronze/breweries"
    extract_to_bronze(spark, source, bronze, run_id, wave_size, max_pages)
    silver = bronze_files_to_silver(spark, f"{bronze}/run_id={run_id}", f"{root}/silver")
    return silver_to_gold(spark, silver, f"{root}/gold", date).select(*GOLD_KEYS, COUNT_COLUMN, DATE_COLUMN)


def archive_redundant(
    spark: SparkSession, lines: DataFrame, files: DataFrame, lake_root: str, archive_root: str, keep: tuple[str, ...] = (FIXED_EXTRACT_FILE,)
) -> DataFrame:
    """Move bronze files whose every row a newer file holds from the lake to an archive.

    ``lines`` has the lines of all bronze files and ``files`` when each landed; paths are
    relative to ``lake_root``. The newest file with a row stays, as do the files in
    ``keep``, so silver built from what remains is the same, also if the job stops midway.
    Each call moves into a folder of its own under ``archive_root``, below which a file
    keeps its path; so a later file of the same name replaces none.

    Returns one row per file: file_path, n_rows (distinct rows), n_newest (those that no
    newer file holds) and archived.
    """
    known = files.select("file_path", "landed_at").unionByName(lines.select("file_path").distinct(), allowMissingColumns=True)
    counted = newest_holders(parse_bronze_lines(lines, keep=("file_path",)), known)
    report = cut_lineage(counted.withColumn("archived", (F.col("n_newest") == 0) & ~F.col("file_path").isin(*keep)))
    move_files(spark, report.where("archived").select("file_path"), lake_root, f"{archive_root.rstrip('/')}/{uuid.uuid4().hex}")
    return report


def run_texts(runs: DataFrame, pages: DataFrame, files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The JSON text of every record of every run (run_id, line), and each run's source.

    A run with captured pages has the records of its landed pages, if it
    completed; a run without pages has the lines of its bronze files. The second frame
    has one row per run: run_id, source ('pages', 'files' or 'none') and page_ok.
    """
    outcomes = run_outcomes(pages)
    page_runs = outcomes.select("run_id", F.lit("pages").alias("source"), (F.col("outcome") == COMPLETE).alias("page_ok"))
    file_runs = files.where(F.col("run_id").isNotNull()).select("run_id").distinct()
    sources = (
        runs.select("run_id")
        .join(page_runs, "run_id", "left")
        .join(file_runs.withColumn("has_files", F.lit(True)), "run_id", "left")
        .select(
            "run_id",
            F.when(F.col("source").isNotNull(), "pages").when(F.col("has_files"), "files").otherwise("none").alias("source"),
            F.coalesce("page_ok", F.lit(True)).alias("page_ok"),
        )
    )
    texts_from_pages = explode_records(landed_pages(pages, outcomes)).select("run_id", F.col("record").alias("line"))
    file_owner = files.where(F.col("run_id").isNotNull()).select("file_path", "run_id")
    file_only_runs = sources.where(F.col("source") == "files").select("run_id")
    texts_from_files = lines.join(file_owner.join(file_only_runs, "run_id"), "file_path").select("run_id", "line")
    return texts_from_pages.unionByName(texts_from_files), sources


def run_bronze_rows(
    runs: DataFrame, pages: DataFrame, files: DataFrame, lines: DataFrame, schema: T.StructType | None = None
) -> tuple[DataFrame, DataFrame]:
    """Every run's bronze rows at once, and each run's source (see :func:`run_texts`).

    Rows carry ``run_id`` and all record fields (the union of keys over both
    kinds of text) plus the corrupt-record column.
    """
    texts, sources = run_texts(runs, pages, files, lines)
    # Inferring the schema costs one more pass over the texts; a declared schema skips it.
    schema = with_record_fields(schema if schema is not None else infer_line_schema(texts))
    rows = parse_bronze_lines(texts, schema, keep=("run_id",))
    return rows, sources


def _run_silver(rows: DataFrame) -> DataFrame:
    """Per run: distinct rows with a full location, empty location strings as NULL (as silver reads them)."""
    return empty_as_null(clean(rows))


def _replayed_counts(
    spark: SparkSession, runs: DataFrame, pages: DataFrame, files: DataFrame, lines: DataFrame, schema: T.StructType | None
) -> tuple[DataFrame, DataFrame]:
    """The dates that a replay of all runs stores a snapshot for, and the counts of all those snapshots.

    Both are small and stored, so that what follows does not compute them again.
    """
    rows, sources = run_bronze_rows(runs, pages, files, lines, schema)
    eligible = (
        runs.join(sources, "run_id")
        .where(F.col("page_ok") & run_date_is_valid("execution_date"))
        .select("run_id", "started_at", resolve_run_date("execution_date", "started_at").alias(DATE_COLUMN))
    )
    winners = eligible.groupBy(DATE_COLUMN).agg(F.max(F.struct("started_at", "run_id"))["run_id"].alias("run_id"))
    staged = new_work_dir(spark, "replay-winners")
    winners.write.parquet(staged)
    winners = spark.read.parquet(staged)
    silver = _run_silver(rows.join(winners, "run_id"))
    counts_dir = new_work_dir(spark, "replay-counts")
    count_by(silver, (DATE_COLUMN, *GOLD_KEYS)).write.parquet(counts_dir)
    return winners.select(DATE_COLUMN), spark.read.parquet(counts_dir).select(*GOLD_KEYS, COUNT_COLUMN, DATE_COLUMN)


def _store_snapshots(spark: SparkSession, dates: DataFrame, counts: DataFrame, gold_root: str) -> None:
    """Replace the snapshots of ``dates``; a date without counts is left empty."""
    (
        counts.repartition(DATE_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COLUMN)
        .parquet(gold_root)
    )
    empty = spark.createDataFrame([], "brewery_type string, state string, brewery_count long")
    for row in dates.join(counts, DATE_COLUMN, "left_anti").collect():
        write_snapshot(empty, gold_root, row[DATE_COLUMN])


def replay_run_history(
    spark: SparkSession,
    runs: DataFrame,
    pages: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    gold_root: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rebuild the gold history as if every run had been replayed in start order.

    Each run builds silver from its own bronze only and its counts replace its
    date's snapshot, so a date ends up with the counts of the last run (by
    started_at, then run_id) that used it. Runs whose pages failed or whose date
    is invalid write nothing. All runs are computed together in one job, not one
    job per run; a winning run without rows leaves its date empty.
    """
    dates, counts = _replayed_counts(spark, runs, pages, files, lines, schema)
    _store_snapshots(spark, dates, counts, gold_root)
    return read_gold(spark, gold_root)


def correct_snapshots(
    spark: SparkSession,
    runs: DataFrame,
    pages: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    gold_root: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Bring stored snapshots up to date with all of bronze, rewriting only those whose counts change.

    Afterwards gold equals a full :func:`replay_run_history`; snapshots of dates that no
    run uses are left alone. Returns every count that changed: execution_date,
    brewery_type, state, count_before and count_after, 0 where the group was or is absent.

    The report is stored before any snapshot is replaced. A call after one that stopped
    midway corrects, and reports, what that one had left.
    """
    dates, counts = _replayed_counts(spark, runs, pages, files, lines, schema)
    keys, zero = (DATE_COLUMN, *GOLD_KEYS), F.lit(0).cast("long")
    stored = read_gold(spark, gold_root).join(dates, DATE_COLUMN, "left_semi")
    before = stored.select(*keys, F.col(COUNT_COLUMN).alias("count_before"), zero.alias("count_after"))
    after = counts.select(*keys, zero.alias("count_before"), F.col(COUNT_COLUMN).alias("count_after"))
    compared = before.unionByName(after).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("count_before", "count_after")])
    report = new_work_dir(spark, "gold-corrections")
    compared.where(F.col("count_before") != F.col("count_after")).write.parquet(report)
    changes = spark.read.parquet(report)
    changed = changes.select(DATE_COLUMN).distinct()
    _store_snapshots(spark, changed, counts.join(changed, DATE_COLUMN, "left_semi"), gold_root)
    return changes


def run_audit(
    runs: DataFrame, pages: DataFrame, files: DataFrame, lines: DataFrame, schema: T.StructType | None = None
) -> DataFrame:
    """Per extract run, the row counts through the layers: bronze, bad, distinct, silver, gold groups.

    A run whose pages failed has NULL counts; a run with neither pages nor files
    has zeros. Bronze rows are grouped once into distinct rows with their number
    of copies; that smaller table is stored and every count is read from it.
    """
    rows, sources = run_bronze_rows(runs, pages, files, lines, schema)
    distinct = cut_lineage(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")))
    located = F.col("country").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull()
    per_run = distinct.groupBy("run_id").agg(
        F.sum("_copies").alias("n_bronze"),
        F.sum(F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.col("_copies")).otherwise(0)).alias("n_bad"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(located, F.lit(1))).alias("n_silver"),
    )
    groups = (
        empty_as_null(distinct.where(located).select("run_id", *GOLD_KEYS))
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_groups"))
    )
    out = sources.join(per_run, "run_id", "left").join(groups, "run_id", "left")
    counts = ["n_bronze", "n_bad", "n_distinct", "n_silver", "n_groups"]
    return out.select(
        "run_id",
        "source",
        *[
            F.when(~F.col("page_ok"), F.lit(None)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
            for c in counts
        ],
    )


__all__ = [
    "IngestResult",
    "SilverResult",
    "RunRejected",
    "ingest_to_bronze",
    "ingest_in_waves",
    "bronze_to_silver",
    "bronze_files_to_silver",
    "bronze_lines_to_silver",
    "guarded_refresh",
    "silver_to_gold",
    "full_refresh",
    "extract_to_bronze",
    "extract_to_gold",
    "archive_redundant",
    "replay_run_history",
    "correct_snapshots",
    "run_audit",
    "run_bronze_rows",
    "run_texts",
]
