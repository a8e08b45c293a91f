"""Layers that change in place: what stays untouched, what goes, and what survives a failed write."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from brewlake.operators.history import current_records
from brewlake.plans import catalog_jobs
from brewlake.schema import FULL_RECORD_SCHEMA
from brewlake.sinks.silver import refresh_silver, write_silver
from brewlake.sources.silver import read_silver, silver_schema
from tests.helpers import rows_of

SCHEMA = "id string, country string, state string, city string, tags array<string>"


def files(path):
    found = [p for p in Path(path).rglob("*.parquet") if "_superseded" not in p.parts]
    return {(str(p.relative_to(path)), p.stat().st_mtime_ns) for p in found}


def test_refresh_rewrites_only_changed_partitions(spark, scratch):
    silver = f"{scratch}/silver"
    steps = [
        [("1", "A", "B", "C", ["x"]), ("2", "A", "B", "é/=% ", None), ("3", "A", "", "D", None), ("4", "E", "F", "G", None)],
        [("1", "A", "B", "C", ["y"]), ("2", "A", "B", "é/=% ", None), ("3", "A", "", "D", None), ("5", "E", "F", "H", None)],
        [],
        [("2", "A", "B", "é/=% ", None)],
    ]
    before = set()
    for rows in steps:
        df = spark.createDataFrame(rows, SCHEMA)
        changes = {tuple(r[:3]): tuple(r[3:]) for r in refresh_silver(df, silver).collect()}
        stored = rows_of(read_silver(spark, silver, silver_schema(df.schema)), df.columns)
        assert stored == sorted([(*[None if v == "" else tuple(v) if isinstance(v, list) else v for v in r],) for r in rows], key=repr)
        now = files(silver)
        if rows is steps[1]:
            assert changes == {("A", "B", "C"): (1, 1), ("E", "F", "G"): (0, 1), ("E", "F", "H"): (1, 0)}
            assert {f for f, _ in before & now} == {f for f, _ in now if "state=B/city=%C3" in f or "city=é" in f or "city=D" in f}
            assert not any("city=G" in f for f, _ in now)
        before = now
    assert refresh_silver(df, silver).count() == 0 and files(silver) == before


def test_removed_partitions_keep_their_place_below_the_superseded_folder(spark, scratch):
    silver = f"{scratch}/silver"
    gone = [("1", "A", "B", "C%/", None), ("2", "A", "B", "D", None), ("3", "E", "", "F", None)]
    refresh_silver(spark.createDataFrame(gone, SCHEMA), silver)
    refresh_silver(spark.createDataFrame([], SCHEMA), silver)
    (moved,) = Path(silver, "_superseded").iterdir()
    stored = rows_of(read_silver(spark, str(moved), silver_schema(spark.createDataFrame([], SCHEMA).schema)), SCHEMA.replace(",", "").split()[::2][:4])
    assert stored == [("1", "A", "B", "C%/"), ("2", "A", "B", "D"), ("3", "E", None, "F")]


def test_cities_of_one_state_are_written_by_one_task(spark, scratch):
    rows = [(str(i), "A", f"S{i % 3}", f"city {i}", None) for i in range(60)]
    write_silver(spark.createDataFrame(rows, SCHEMA).repartition(8), f"{scratch}/silver")
    for state in range(3):
        written = list(Path(scratch, "silver", "country=A", f"state=S{state}").rglob("*.parquet"))
        assert len(written) == 20 and len({p.name.split("-")[1] for p in written}) == 1


def test_a_failed_silver_write_keeps_the_old_layer(spark, scratch):
    silver = f"{scratch}/silver"
    old = spark.createDataFrame([("1", "A", "B", "C", None)], SCHEMA)
    write_silver(old, silver)
    failing = spark.range(100).select(
        F.when(F.col("id") < 99, "x").otherwise(F.raise_error(F.lit("stop"))).alias("id"), *[F.lit("Z").alias(c) for c in ("country", "state", "city")]
    )
    with pytest.raises(Exception, match="stop"):
        write_silver(failing, silver)
    assert read_silver(spark, silver, silver_schema(old.schema)).count() == 1
    # The new layer may be made from the old one.
    write_silver(read_silver(spark, silver, silver_schema(old.schema)).withColumn("id", F.lit("2")), silver)
    assert read_silver(spark, silver, silver_schema(old.schema)).first().id == "2"


def newest(lines, landed):
    """The current record of every id, line by line."""
    best = {}
    for path, number, line in lines:
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if isinstance(record, dict) and record.get("id") is not None:
            at = landed.get(path)
            order = (at is not None, at or 0, path.encode(), number)
            if record["id"] not in best or order > best[record["id"]][0]:
                best[record["id"]] = (order, record)
    fields = FULL_RECORD_SCHEMA.fieldNames()
    return sorted((tuple(tuple(v) if isinstance(v := r.get(f), list) else v for f in fields) for _, r in best.values()), key=repr)


def test_current_records_on_ties_and_unknown_files(spark):
    rows = [
        ("a", 1, {"id": "1", "name": "old", "phone": "5"}), ("b", 1, {"id": "1", "name": "new"}), ("b", 3, {"id": "1", "name": "newest", "tags": ["z", "a"]}),
        ("b", 2, {"id": "2"}), ("zz", 9, {"id": "1", "name": "unknown file"}), ("zz", 9, {"id": "3", "state": "only here"}), ("é", 1, {"id": "2", "city": "tie"}),
        ("b", 4, {"id": None}), ("b", 5, {"name": "no id"}),
    ]
    lines = [(f, n, json.dumps(r)) for f, n, r in rows] + [("é", 9, '{"id":"1"}]'), ("é", 9, ""), ("é", 9, '[{"id":"1"}]')]
    landed = {"a": 1, "b": 2, "é": 2}
    df = current_records(
        spark.createDataFrame(lines, "file_path string, line_no long, line string"),
        spark.createDataFrame(list(landed.items()), "file_path string, landed_at long"),
    )
    assert rows_of(df) == newest(lines, landed)


def test_current_breweries_equal_a_replay(spark, data_root):
    catalog = str(data_root / "sf0.01")
    lines = [tuple(r) for r in spark.read.parquet(f"{catalog}/bronze_lines.parquet").select("file_path", "line_no", "line").collect()]
    landed = {r[0]: r[1].timestamp() for r in spark.read.parquet(f"{catalog}/bronze_files.parquet").select("file_path", "landed_at").collect()}
    assert rows_of(catalog_jobs.current_breweries(spark, catalog)) == newest(lines, landed)
