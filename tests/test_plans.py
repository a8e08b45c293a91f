"""Physical plans: pruning, pushdown, partial aggregation, one parse per line, no pairwise joins."""

import contextlib
import io
import re

import pyarrow as pa
import pytest
from brewlake.operators.cleaning import clean
from brewlake.operators.pages import run_outcomes
from brewlake.operators.quarantine import bad_lines, rejected_locations
from brewlake.plans import catalog_jobs as jobs
from brewlake.plans.medallion import run_audit
from brewlake.schema import FULL_RECORD_SCHEMA
from brewlake.sources.bronze import parse_bronze_lines
from brewlake.sources.catalog import read_table
from brewlake.sources.silver import read_silver


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def catalog(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def built_silver(spark, catalog):
    return jobs.build_silver(spark, catalog)


def test_one_parse_per_line_under_location_filter(spark, catalog):
    lines = read_table(spark, catalog, "bronze_lines")
    text = plan(clean(parse_bronze_lines(lines, FULL_RECORD_SCHEMA)))
    assert text.count("from_json(") == 1


def operators(text: str) -> list[str]:
    """Operator names of a formatted plan, leaves first, in the order Spark numbers them."""
    found = re.findall(r"^\((\d+)\) (\w+)", text, flags=re.M)
    return [name for _, name in sorted(((int(n), name) for n, name in found))]


def test_dedup_filters_then_combines_before_the_shuffle(spark, catalog):
    lines = read_table(spark, catalog, "bronze_lines")
    ops = operators(plan(clean(parse_bronze_lines(lines, FULL_RECORD_SCHEMA))))
    first_agg = ops.index("HashAggregate")
    assert "Filter" in ops[:first_agg]
    assert ops[first_agg + 1] == "Exchange" and ops[first_agg + 2] == "HashAggregate"


def _plant_garbage(folder: str) -> None:
    """Put a file that is not Parquet into ``folder``: reading it would fail the query."""
    import pathlib

    target = pathlib.Path(folder)
    target.mkdir(parents=True, exist_ok=True)
    (target / "part-99999-not-parquet.parquet").write_bytes(b"this is not a parquet file")


def test_state_read_opens_only_that_state(spark, scratch):
    from brewlake.sinks.silver import write_silver
    from brewlake.sources.silver import silver_schema

    rows = spark.createDataFrame(
        [("1", "Arvenland", "Vellmora", "A"), ("2", "Arvenland", "Other", "B"), ("3", "Elsewhere", "Vellmora", "C")],
        "id string, country string, state string, city string",
    )
    path = f"{scratch}/silver"
    write_silver(rows, path)
    _plant_garbage(f"{path}/country=Arvenland/state=Other/city=B")
    _plant_garbage(f"{path}/country=Elsewhere/state=Vellmora/city=C")
    df = read_silver(spark, path, silver_schema(rows.schema), where={"country": "Arvenland", "state": "Vellmora"})
    text = plan(df)
    assert "PartitionFilters: [isnotnull(country" in text and "Vellmora" in text.split("PartitionFilters:")[1]
    assert [r["id"] for r in df.collect()] == ["1"]


def test_declared_schema_reads_without_an_inference_job(spark, scratch):
    from brewlake.sources.bronze import read_bronze

    spark.createDataFrame([('{"id":"1"}',)], "value string").write.text(f"{scratch}/b")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("declared-read", "declared read")
    read_bronze(spark, f"{scratch}/b", FULL_RECORD_SCHEMA)
    assert list(tracker.getJobIdsForGroup("declared-read")) == []
    spark.sparkContext.setJobGroup("inferred-read", "inferred read")
    read_bronze(spark, f"{scratch}/b")
    assert list(tracker.getJobIdsForGroup("inferred-read")) != []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_run_outcomes_never_windows_a_run(spark, catalog):
    text = plan(run_outcomes(read_table(spark, catalog, "api_pages")))
    assert "Window" not in text


def test_page_bodies_parse_once_when_flattened(spark, catalog):
    from brewlake.operators.pages import flatten_pages

    text = plan(flatten_pages(read_table(spark, catalog, "api_pages")))
    # One parse of the body into elements, one of each element into fields.
    assert text.count("from_json(") == 2
    assert text.count("json_array_length(") == 0
