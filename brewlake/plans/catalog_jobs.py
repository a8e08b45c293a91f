"""Jobs over a lake's raw capture tables, each a function of (spark, catalog_dir).

``catalog_dir`` holds the capture tables as Parquet (see
:mod:`brewlake.sources.catalog`). Jobs that write layers write them into a fresh
folder under the session's checkpoint folder and return what they read back,
so every result comes through the layer it describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.dates import resolve_run_date, run_date_is_valid
from brewlake.operators import arrivals, history, pages as page_ops, profiling, quarantine
from brewlake.operators.aggregates import count_by, preview, type_trends, with_run_date
from brewlake.operators.cleaning import dedup_rows, require_not_null
from brewlake.operators.neighbours import nearest_neighbours
from brewlake.plans import medallion
from brewlake.schema import LANDED_SCHEMA, RECORD_SCHEMA, conform_records
from brewlake.sinks.gold import write_snapshot
from brewlake.sinks.storage import new_work_dir
from brewlake.sources import gold as gold_source
from brewlake.sources.bronze import infer_line_schema, parse_bronze_lines
from brewlake.sources.catalog import FIXED_EXTRACT_FILE, read_table
from brewlake.sources.pages import CapturedPages, captured_runs, fetch_pages
from brewlake.sources.silver import read_silver

# The run date the single-date jobs label their snapshot with.
DEFAULT_RUN_DATE = "2026-12-31"


def _lines(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return read_table(spark, catalog_dir, "bronze_lines")


def _silver_columns(df: DataFrame) -> DataFrame:
    return conform_records(df, keep_corrupt=False)


def build_silver(spark: SparkSession, catalog_dir: str, only_file: str | None = None) -> medallion.SilverResult:
    """Silver from every line of the bronze area (or of one file), written to a fresh folder."""
    lines = _lines(spark, catalog_dir)
    if only_file is not None:
        lines = lines.where(F.col("file_path") == only_file)
    return medallion.bronze_lines_to_silver(lines, new_work_dir(spark, "silver"))


def _silver(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return build_silver(spark, catalog_dir).read(spark)


# ---------------------------------------------------------------- bronze rows


def bronze_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every non-blank line of the bronze area as a bronze row, schema inferred from all lines."""
    return conform_records(parse_bronze_lines(_lines(spark, catalog_dir)))


def distinct_bronze_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Bronze rows with repeats removed, every column compared."""
    return dedup_rows(bronze_rows(spark, catalog_dir))


def located_bronze_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Bronze rows whose country, state and city are all present; repeats kept."""
    return require_not_null(bronze_rows(spark, catalog_dir))


# ---------------------------------------------------------------- silver


def fixed_extract_to_silver(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Silver from the fixed extract file only, as stored and read back.

    The fixed file is written by the API extract, whose records have the
    sixteen fields; fields only other writers use appear only if its lines carry them.
    """
    silver = build_silver(spark, catalog_dir, FIXED_EXTRACT_FILE).read(spark)
    return conform_records(silver, keep_corrupt=False, fields=RECORD_SCHEMA)


def bronze_area_to_silver(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Silver from every file of the bronze area, as stored and read back."""
    return _silver_columns(_silver(spark, catalog_dir))


def silver_for_state(spark: SparkSession, catalog_dir: str, country: str = "Arvenland", state: str = "Vellmora") -> DataFrame:
    """The silver rows of one country and state, read from only that state's partitions."""
    built = build_silver(spark, catalog_dir)
    return _silver_columns(read_silver(spark, built.path, built.schema, where={"country": country, "state": state}))


def silver_partition_sizes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Rows per silver partition (country, state, city)."""
    return profiling.partition_sizes(_silver(spark, catalog_dir))


def state_name_variants(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """State names of silver written several ways."""
    return profiling.state_name_variants(_silver(spark, catalog_dir))


def approx_distinct_ids_by_state(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Estimated distinct ids per state of silver."""
    return profiling.approx_distinct_ids(_silver(spark, catalog_dir))


# ---------------------------------------------------------------- gold


def gold_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Silver rows per (brewery_type, state)."""
    return count_by(_silver(spark, catalog_dir))


def location_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Silver rows per (country, state)."""
    return profiling.count_by_location(_silver(spark, catalog_dir))


def gold_preview(spark: SparkSession, catalog_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` gold rows, for a manual check."""
    return preview(count_by(_silver(spark, catalog_dir)), n)


def dated_gold_counts(spark: SparkSession, catalog_dir: str, execution_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Gold counts labeled with a run date."""
    return with_run_date(count_by(_silver(spark, catalog_dir)), execution_date)


def fixed_extract_to_gold(spark: SparkSession, catalog_dir: str, execution_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver from the fixed extract file, then its counts stored as one date's gold snapshot."""
    silver = build_silver(spark, catalog_dir, FIXED_EXTRACT_FILE)
    stored = medallion.silver_to_gold(spark, silver, new_work_dir(spark, "gold"), execution_date)
    return stored.select("brewery_type", "state", "brewery_count", "execution_date")


def snapshot_rewrites(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Store all-area counts for two dates, then rewrite the later date with the fixed file's counts."""
    root = new_work_dir(spark, "gold")
    area = count_by(_silver(spark, catalog_dir))
    fixed = count_by(build_silver(spark, catalog_dir, FIXED_EXTRACT_FILE).read(spark))
    write_snapshot(area, root, "2026-06-30")
    write_snapshot(area, root, "2026-12-31")
    write_snapshot(fixed, root, "2026-12-31")
    return gold_source.read_gold(spark, root)


# ---------------------------------------------------------------- pages and runs


def extract_run_outcomes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every captured run classified as complete, failed or unfinished."""
    return page_ops.run_outcomes(read_table(spark, catalog_dir, "api_pages"))


def flattened_pages(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One row per record of every well-formed, non-empty page."""
    return page_ops.flatten_pages(read_table(spark, catalog_dir, "api_pages"))


def fetched_pages(spark: SparkSession, catalog_dir: str, wave_size: int = 64) -> DataFrame:
    """Every captured run's pages fetched in waves up to its end; failed runs give no rows."""
    pages = read_table(spark, catalog_dir, "api_pages")
    result = fetch_pages(
        spark, CapturedPages(pages), captured_runs(pages), new_work_dir(spark, "fetch"), wave_size, raise_on_failure=False
    )
    return result.pages.select("run_id", "page", "status", "body", "n_records")


def landed_records(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Land every complete run's page records in bronze; the landed records."""
    pages = read_table(spark, catalog_dir, "api_pages")
    result = medallion.ingest_to_bronze(spark, pages, new_work_dir(spark, "bronze"))
    return result.landed.select(*LANDED_SCHEMA.fieldNames())


def bronze_round_trip(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Land every complete run in a place of its own in bronze, then read all of bronze back with the run of each line."""
    bronze = new_work_dir(spark, "bronze")
    medallion.ingest_to_bronze(spark, read_table(spark, catalog_dir, "api_pages"), bronze)
    fields = RECORD_SCHEMA.fieldNames()
    return spark.read.schema(T.StructType([*RECORD_SCHEMA.fields, T.StructField("run_id", T.LongType())])).json(bronze).select("run_id", *fields)


def record_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Audit counts: records per page of each complete run, per run, and bronze lines read."""
    facts = page_ops.stored_page_facts(read_table(spark, catalog_dir, "api_pages"))
    outcomes = page_ops.outcomes_of(facts)
    per_page = page_ops.page_counts(facts, outcomes).select(F.lit("page").alias("stage"), "run_id", "page", "n_records")
    per_run = outcomes.where(F.col("outcome") == page_ops.COMPLETE).select(
        F.lit("extract").alias("stage"), "run_id", F.lit(None).cast("long").alias("page"), "n_records"
    )
    lines = _lines(spark, catalog_dir)
    bronze = lines.where(~F.col("line").rlike("^[ \\t\\r\\n]*$")).agg(F.count(F.lit(1)).alias("n_records")).select(
        F.lit("bronze").alias("stage"), F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("long").alias("page"), "n_records"
    )
    return per_page.unionByName(per_run).unionByName(bronze)


def validate_run_dates(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every run's date argument: whether it is valid and the date its snapshot goes under."""
    runs = read_table(spark, catalog_dir, "extract_runs")
    return runs.select(
        "run_id",
        "execution_date",
        resolve_run_date("execution_date", "started_at").alias("resolved_date"),
        run_date_is_valid("execution_date").alias("valid"),
    )


def _replay(spark: SparkSession, catalog_dir: str) -> tuple[str, DataFrame]:
    root = new_work_dir(spark, "gold-history")
    df = medallion.replay_run_history(
        spark,
        read_table(spark, catalog_dir, "extract_runs"),
        read_table(spark, catalog_dir, "api_pages"),
        read_table(spark, catalog_dir, "bronze_files"),
        _lines(spark, catalog_dir),
        root,
    )
    return root, df


def replay_run_history(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The gold history rebuilt by replaying every run in start order."""
    return _replay(spark, catalog_dir)[1]


def corrected_snapshots(spark: SparkSession, catalog_dir: str, within: str = "24 hours") -> DataFrame:
    """Every gold count that changes once files count that landed later than ``within`` after their run's start.

    Gold is first built without those files, as it was at the time, then corrected in place.
    """
    runs, pages, files, lines = (read_table(spark, catalog_dir, t) for t in ("extract_runs", "api_pages", "bronze_files", "bronze_lines"))
    root = new_work_dir(spark, "gold-history")
    # Both builds parse by one schema, or a row could count as two in one of them.
    schema = infer_line_schema(medallion.run_texts(runs, pages, files, lines)[0])
    medallion.replay_run_history(spark, runs, pages, arrivals.files_on_time(files, runs, within), lines, root, schema)
    changes = medallion.correct_snapshots(spark, runs, pages, files, lines, root, schema)
    return changes.select("execution_date", "brewery_type", "state", "count_before", "count_after")


def gold_history(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every stored gold snapshot at once, read from the gold root."""
    root, _ = _replay(spark, catalog_dir)
    return gold_source.read_gold(spark, root)


def gold_latest(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The newest non-empty gold snapshot."""
    root, _ = _replay(spark, catalog_dir)
    return gold_source.latest_snapshot(spark, root)


def gold_snapshot_diff(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The two newest non-empty snapshots compared per (brewery_type, state)."""
    root, _ = _replay(spark, catalog_dir)
    return gold_source.snapshot_diff(spark, root)


def full_refresh(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The lowest complete run taken end to end into its date's gold snapshot."""
    return medallion.full_refresh(
        spark,
        read_table(spark, catalog_dir, "extract_runs"),
        read_table(spark, catalog_dir, "api_pages"),
        new_work_dir(spark, "lake"),
    )


def run_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per run, counts through the layers."""
    return medallion.run_audit(
        read_table(spark, catalog_dir, "extract_runs"),
        read_table(spark, catalog_dir, "api_pages"),
        read_table(spark, catalog_dir, "bronze_files"),
        _lines(spark, catalog_dir),
    )


def late_files(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Extract files that landed after files of a later run."""
    return arrivals.late_files(read_table(spark, catalog_dir, "bronze_files"), read_table(spark, catalog_dir, "extract_runs"))


# ---------------------------------------------------------------- bronze profiles


def bronze_quarantine(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Bad bronze lines, written as their own table beside silver and read back."""
    path = new_work_dir(spark, "quarantine")
    quarantine.bad_lines(_lines(spark, catalog_dir)).write.parquet(path)
    return spark.read.parquet(path)


def rejected_locations(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Records dropped for a missing location, written beside silver and read back."""
    path = new_work_dir(spark, "rejected")
    quarantine.rejected_locations(_lines(spark, catalog_dir)).write.parquet(path)
    return spark.read.parquet(path)


def bronze_field_profile(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """How often each top-level key is present, null or absent."""
    return profiling.field_profile(_lines(spark, catalog_dir))


def id_versions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per id: lines, versions and files."""
    return profiling.id_versions(_lines(spark, catalog_dir))


def conflicting_versions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per id with differing versions, the fields they disagree on."""
    return profiling.conflicting_versions(_lines(spark, catalog_dir))


def silver_read_back(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The silver layer of the whole bronze area, read back with the schema it was written with."""
    built = build_silver(spark, catalog_dir)
    return _silver_columns(read_silver(spark, built.path, built.schema))


def field_profile_by_writer(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Field presence per writer of the bronze area, to see which writer changed the record shape."""
    lines = _lines(spark, catalog_dir)
    writers = read_table(spark, catalog_dir, "bronze_files").select("file_path", "writer")
    return profiling.field_profile(lines.join(writers, "file_path", "left"), by=("writer",))


def extract_page_latency(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per extract run and response status: pages and response-time percentiles."""
    return page_ops.page_latency(read_table(spark, catalog_dir, "api_pages"))


def current_breweries(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The newest record of every brewery anywhere in bronze."""
    return history.current_records(_lines(spark, catalog_dir), read_table(spark, catalog_dir, "bronze_files"))


def nearest_breweries(spark: SparkSession, catalog_dir: str, k: int = 5) -> DataFrame:
    """The nearest other breweries of every current brewery whose record gives its position."""
    return nearest_neighbours(current_breweries(spark, catalog_dir), k)


def silver_file_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Files and rows per silver directory after a full rebuild."""
    return profiling.file_counts(_silver(spark, catalog_dir))


def gold_type_trends(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Breweries per type over all states for each date of the replayed gold history, with the change."""
    root, _ = _replay(spark, catalog_dir)
    return type_trends(gold_source.read_gold(spark, root))
