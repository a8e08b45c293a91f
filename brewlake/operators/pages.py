"""Paged API responses: where a run's listing ends, whether it failed, and its records.

A run requests pages 1, 2, ... The listing ends at the first page with status
200 whose body is an empty array, ``{}`` or ``null``. The run fails if a page
before that end is missing, has another status, or has a body that is not a JSON
array; a run with no ending page never finished. Everything here is computed
with aggregates and joins keyed by run and page, so no run's pages are ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.json import array_elements, array_size, is_empty_listing
from brewlake.schema import RECORD_SCHEMA
from brewlake.sinks.storage import cut_lineage

COMPLETE = "complete"
FAILED = "failed"
UNFINISHED = "unfinished"


def page_facts(pages: DataFrame) -> DataFrame:
    """One small row per distinct (run_id, page): status, whether it ends the listing, its array size.

    Copies of a page count once. Only these small facts are shuffled, never bodies.
    """
    facts = pages.select(
        "run_id",
        "page",
        "status",
        ((F.col("status") == 200) & is_empty_listing("body")).alias("is_end"),
        array_size("body").alias("n_elements"),
    )
    return facts.groupBy("run_id", "page").agg(
        F.first("status").alias("status"),
        F.max("is_end").alias("is_end"),
        F.first("n_elements").alias("n_elements"),
    )


def stored_page_facts(pages: DataFrame) -> DataFrame:
    """:func:`page_facts`, computed once and stored, so that no later step scans or parses a body again for them."""
    return cut_lineage(page_facts(pages))


def run_outcomes(pages: DataFrame) -> DataFrame:
    """Classify every run of ``pages``; see :func:`outcomes_of`."""
    return outcomes_of(stored_page_facts(pages))


def outcomes_of(facts: DataFrame) -> DataFrame:
    """Classify every run as complete, failed or unfinished from its stored page facts.

    Columns: run_id, outcome, end_page, failed_page, failed_status, n_pages,
    n_records. ``end_page`` is the lowest ending page. A bad page lies below it
    (anywhere, without one) and has a status other than 200 or a body that is
    not a JSON array; a page number missing below the end is bad with a NULL
    status, while without an end it may still be to come. ``failed_page`` is the lowest
    bad page. For complete runs ``n_pages`` and ``n_records`` count the pages
    before the end and their array elements; otherwise both are 0.
    """
    per_run = facts.groupBy("run_id").agg(
        F.min(F.when(F.col("is_end"), F.col("page"))).alias("end_page"),
        F.max("page").alias("max_page"),
    )
    limits = per_run.select(
        "run_id", "end_page", F.coalesce("end_page", F.col("max_page") + 1).alias("limit")
    )
    scoped = facts.join(limits, "run_id")
    bad_present = (
        scoped.where(
            (F.col("page") < F.col("limit"))
            & ((F.col("status") != 200) | F.col("n_elements").isNull())
        )
        .groupBy("run_id")
        .agg(F.min("page").alias("bad_page"), F.min_by("status", "page").alias("bad_status"))
    )
    # The lowest missing page number is 1 or follows a present page.
    present = facts.select("run_id", "page")
    candidates = present.select("run_id", (F.col("page") + 1).alias("page")).unionByName(
        per_run.select("run_id", F.lit(1).cast("long").alias("page"))
    )
    missing = (
        candidates.join(present, ["run_id", "page"], "left_anti")
        .join(limits, "run_id")
        .where(F.col("page") < F.col("end_page"))
        .groupBy("run_id")
        .agg(F.min("page").alias("missing_page"))
    )
    sizes = (
        scoped.where(F.col("end_page").isNotNull() & (F.col("page") < F.col("end_page")))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_pages"), F.sum("n_elements").alias("n_records"))
    )
    joined = limits.join(bad_present, "run_id", "left").join(missing, "run_id", "left").join(sizes, "run_id", "left")
    bad_page = F.col("bad_page")
    failed_page = F.least(bad_page, F.col("missing_page"))
    failed_status = F.when(
        bad_page.isNotNull() & ((F.col("missing_page").isNull()) | (bad_page < F.col("missing_page"))),
        F.col("bad_status"),
    )
    outcome = (
        F.when(failed_page.isNotNull(), F.lit(FAILED))
        .when(F.col("end_page").isNull(), F.lit(UNFINISHED))
        .otherwise(F.lit(COMPLETE))
    )
    complete = outcome == COMPLETE
    return joined.select(
        "run_id",
        outcome.alias("outcome"),
        F.col("end_page").cast("long").alias("end_page"),
        failed_page.cast("long").alias("failed_page"),
        failed_status.cast("int").alias("failed_status"),
        F.when(complete, F.coalesce("n_pages", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_pages"),
        F.when(complete, F.coalesce("n_records", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_records"),
    )


def page_counts(facts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Records on each page of the complete runs, the ending page included with 0."""
    done = outcomes.where(F.col("outcome") == COMPLETE).select("run_id", "end_page")
    n_records = F.when(F.col("page") == F.col("end_page"), 0).otherwise(F.col("n_elements")).cast("long").alias("n_records")
    return facts.join(done, "run_id").where(F.col("page") <= F.col("end_page")).select("run_id", "page", n_records)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page); copies of a page row are equal, so any one stands for all."""
    return pages.dropDuplicates(["run_id", "page"])


def landed_pages(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The pages whose records a run lands: every page before the end of a complete run."""
    done = outcomes.where(F.col("outcome") == COMPLETE).select("run_id", "end_page")
    return distinct_pages(pages.join(done, "run_id").where(F.col("page") < F.col("end_page")).drop("end_page"))


def explode_records(pages: DataFrame) -> DataFrame:
    """One row per array element of each page: run_id, page, pos (0-based) and the element's JSON text."""
    return pages.select(
        "run_id", "page", F.posexplode(array_elements("body")).alias("pos", "record")
    ).withColumn("pos", F.col("pos").cast("int"))


def record_fields(records: DataFrame, schema: T.StructType = RECORD_SCHEMA, text_col: str = "record") -> DataFrame:
    """Parse each record text into the record fields as strings, a missing key read as NULL."""
    keep = [c for c in records.columns if c != text_col]
    return records.select(*keep, F.inline(F.array(F.from_json(F.col(text_col), schema))))


def flatten_pages(pages: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """One row per record of every well-formed, non-empty status-200 page, whatever its run's outcome.

    Copies of a page count once; a record on two pages gives two rows; ``pos`` keeps the source order.
    """
    # A body that is not an array, or an empty one, explodes to no rows.
    ok = pages.where(F.col("status") == 200)
    return record_fields(explode_records(distinct_pages(ok)), schema)


def page_latency(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per run and response status: pages, response-time percentiles and pages without a time.

    Copies of a page count once. The percentiles come from mergeable sketches
    (``percentile_approx``), so a run with very many pages is summarized
    without gathering its times in one place; with ``accuracy`` 10,000 the rank
    error is at most 1/10,000 of the run's pages.
    """
    distinct = pages.select("run_id", "page", "status", "elapsed_ms").dropDuplicates(["run_id", "page"])
    times = F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy)
    return distinct.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("n_pages"),
        times.alias("_p"),
        F.max("elapsed_ms").alias("max_ms"),
        F.count(F.when(F.col("elapsed_ms").isNull(), F.lit(1))).alias("n_untimed"),
    ).select(
        "run_id",
        "status",
        F.col("n_pages").cast("long"),
        F.col("_p")[0].alias("p50_ms"),
        F.col("_p")[1].alias("p95_ms"),
        "max_ms",
        F.col("n_untimed").cast("long"),
    )
