"""The catalog jobs agree with plain SQL over the same tables, run in DuckDB."""

import pytest

from brewlake.plans import catalog_jobs as jobs
from brewlake.plans.expected_sql import load_sql
from tests.helpers import duck_connection, duck_rows, rows_of

CASES = [
    ("brewery_counts", jobs.gold_counts),
    ("location_counts", jobs.location_counts),
    ("partition_sizes", jobs.silver_partition_sizes),
    ("quarantined_lines", jobs.bronze_quarantine),
    ("rejected_records", jobs.rejected_locations),
    ("field_presence", jobs.bronze_field_profile),
    ("id_version_counts", jobs.id_versions),
    ("run_outcomes", jobs.extract_run_outcomes),
    ("run_dates", jobs.validate_run_dates),
    ("late_arrivals", jobs.late_files),
    ("flattened_records", jobs.flattened_pages),
    ("landed_records", jobs.landed_records),
    ("fetched_pages", jobs.fetched_pages),
    ("record_audit", jobs.record_counts),
    ("writer_field_presence", jobs.field_profile_by_writer),
    ("dated_brewery_counts", jobs.dated_gold_counts),
    ("fixed_extract_gold", jobs.fixed_extract_to_gold),
    ("rewritten_snapshots", jobs.snapshot_rewrites),
    ("replayed_gold", jobs.replay_run_history),
    ("replayed_gold", jobs.gold_history),
    ("latest_gold", jobs.gold_latest),
    ("gold_change", jobs.gold_snapshot_diff),
    ("run_layer_counts", jobs.run_audit),
]


@pytest.mark.parametrize(
    "job,wrap",
    [
        (jobs.bronze_rows, "SELECT * FROM ({sql})"),
        (jobs.distinct_bronze_rows, "SELECT DISTINCT * FROM ({sql})"),
        (jobs.located_bronze_rows, "SELECT * FROM ({sql}) WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL"),
    ],
    ids=["bronze_rows", "distinct_bronze_rows", "located_bronze_rows"],
)
def test_bronze_rows_match_sql(spark, data_root, job, wrap):
    catalog = str(data_root / "sf0.01")
    df = job(spark, catalog)
    plain = [c for c in df.columns if c != "tags"]
    got = rows_of(df.selectExpr(*plain, "to_json(tags) AS tags_json"))
    sql = wrap.format(sql=load_sql("bronze_records"))
    assert got == duck_rows(duck_connection(catalog), sql, plain + ["tags_json"])
