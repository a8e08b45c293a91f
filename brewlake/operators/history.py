"""How records change over successive extracts, and which version of each is current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.json import STRICT, is_one_object
from brewlake.schema import FULL_RECORD_SCHEMA, RECORD_FIELDS


def validity_periods(records: DataFrame, extracts: DataFrame, key: str = "id", fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """The periods over which each key's record stayed the same, from extract to extract.

    ``extracts`` lists the successful extracts by run_id, which is also their order;
    ``records`` holds what they found (run_id, page, pos and ``fields``). If an extract
    has a key several times, the last by page and place counts. Records without a key are
    left out. Returns one row per key and period: the fields, valid_from (the run_id of the
    period's first extract) and valid_to (that of the next extract after it, NULL if there
    is none). A record that vanishes and returns starts a new period.

    Equal versions are brought together by one aggregate that combines before its
    shuffle; the extracts that hold one, a number each, then fall into unbroken runs. So
    no task gathers the records of a key, only the numbers of its extracts.
    """
    # One small row per extract, so a single sorted window numbers them.
    in_order = Window.orderBy("run_id")
    numbered = extracts.select(
        "run_id", F.row_number().over(in_order).alias("number"), F.lead("run_id").over(in_order).alias("next_run")
    )
    latest = (
        records.where(F.col(key).isNotNull())
        .groupBy("run_id", key)
        .agg(F.max_by(F.struct(*fields), F.struct("page", "pos")).alias("record"))
    )
    held = F.array_sort(F.collect_list(F.struct("number", "run_id", "next_run")))
    versions = latest.join(numbered, "run_id").groupBy("record").agg(held.alias("held"))

    def breaks(step: int):
        """True for an entry whose neighbour on one side is not the extract next to it."""

        def test(entry, at):
            neighbour = F.get(F.col("held"), at + step)["number"]
            return neighbour.isNull() | (neighbour != entry["number"] + step)

        return test

    def neighbour_free(step: int):
        return F.filter("held", lambda entry, at: breaks(step)(entry, at))

    periods = F.arrays_zip(neighbour_free(-1).alias("first"), neighbour_free(1).alias("last"))
    return versions.select("record.*", F.explode(periods).alias("period")).select(
        *fields, F.col("period.first.run_id").alias("valid_from"), F.col("period.last.next_run").alias("valid_to")
    )


def current_records(lines: DataFrame, files: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: its newest record anywhere in bronze, taken whole.

    ``lines`` has file_path, line_no and line, ``files`` the landed_at of each file. The
    newest line is the one whose file landed last; then the greater file_path, then the
    greater line_no decides. Files that ``files`` lacks are older than all others. Lines
    that are not one JSON object, or lack the key, are left out.

    The newest version is a combinable aggregate, so of a key that fills a large part of
    bronze only one candidate per task is shuffled.
    """
    landed = files.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    record = F.from_json("line", FULL_RECORD_SCHEMA, STRICT)
    # The parse is a generator's output, so the test of the key does not become a second parse.
    rows = lines.where(is_one_object("line")).select("file_path", "line_no", F.explode(F.array(record)).alias("record"))
    rows = rows.where(F.col(f"record.{key}").isNotNull()).join(landed, "file_path", "left")
    newest = F.max_by("record", F.struct("landed_at", "file_path", "line_no")).alias("newest")
    return rows.groupBy(F.col(f"record.{key}").alias("_key")).agg(newest).select("newest.*")
