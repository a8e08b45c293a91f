"""Streams over landing files: dedup across batches, restarts, uncommitted files, running counts."""

import json
import pathlib

import pytest
from pyspark.sql import functions as F

from brewlake.schema import FULL_RECORD_SCHEMA
from brewlake.sinks.silver import compact_silver
from brewlake.sources.silver import read_silver, silver_schema
from brewlake.streaming.silver_stream import start_gold_count_stream, start_silver_stream
from tests.helpers import rows_of

# Made-up records; some repeat within and across files, one has no city, one line is broken.
FILES = [
    [{"id": "1", "brewery_type": "micro", "country": "C", "state": "S", "city": "a"}, {"id": "2", "brewery_type": "pub", "country": "C", "state": "", "city": "b"}],
    [{"id": "1", "brewery_type": "micro", "country": "C", "state": "S", "city": "a"}, {"id": "3", "country": "C", "state": "S"}],
    [{"city": "a", "state": "S", "country": "C", "brewery_type": "micro", "id": "1"}, "not json"],
    [{"id": "4", "brewery_type": "micro", "country": "D", "state": "S", "city": "a/b"}],
]


def _land(folder: pathlib.Path, index: int) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    lines = [r if isinstance(r, str) else json.dumps(r) for r in FILES[index]]
    (folder / f"file-{index:03d}.json").write_text("\n".join(lines) + "\n", encoding="utf-8")


def _silver(spark, path):
    return read_silver(spark, path, silver_schema(FULL_RECORD_SCHEMA))


EXPECTED_IDS = ["1", "2", "4"]


def test_stream_dedups_across_files_and_batches(spark, tmp_path):
    landing = tmp_path / "landing"
    for i in range(len(FILES)):
        _land(landing, i)
    stream = start_silver_stream(
        spark,
        str(landing),
        str(tmp_path / "silver"),
        str(tmp_path / "cp"),
        str(tmp_path / "bad"),
        max_files_per_trigger=1,
    )
    stream.wait()
    silver = _silver(spark, str(tmp_path / "silver"))
    assert sorted(r["id"] for r in silver.collect()) == EXPECTED_IDS
    assert silver.where(F.col("id") == "2").first()["state"] is None
    assert [r["line"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["not json"]


def test_small_batches_do_not_multiply_silver_files(spark, tmp_path):
    landing, silver, cp = tmp_path / "landing", tmp_path / "silver", str(tmp_path / "cp")
    for round_ in range(2):
        landing.mkdir(exist_ok=True)
        for i in range(6):  # made-up records of one city
            record = {"id": f"{round_}-{i}", "country": "C", "state": "S", "city": "a"}
            (landing / f"{round_}-{i}.json").write_text(json.dumps(record))
        start_silver_stream(spark, str(landing), str(silver), cp, max_files_per_trigger=1, files_per_directory=1).wait()
        assert len(list(silver.rglob("*.parquet"))) == round_ + 1
    assert _silver(spark, str(silver)).count() == 12


def test_counts_are_published_once_for_many_small_batches(spark, tmp_path):
    landing, counts, cp = tmp_path / "landing", str(tmp_path / "counts"), tmp_path / "cp"
    for i in range(len(FILES)):
        _land(landing, i)
    start_gold_count_stream(spark, str(landing), counts, str(cp), max_files_per_trigger=1).wait()
    assert sorted(p.name for p in (cp / "gold-counts" / "commits").iterdir() if p.name.isdigit()) == ["0"]
    assert rows_of(spark.read.parquet(counts)) == sorted([("micro", "S", 2), ("pub", None, 1)], key=repr)


def test_restart_carries_on_from_the_checkpoint(spark, tmp_path):
    landing, silver, cp = tmp_path / "landing", str(tmp_path / "silver"), str(tmp_path / "cp")
    for i in range(len(FILES)):
        _land(landing, i)
        start_silver_stream(spark, str(landing), silver, cp).wait()
    assert sorted(r["id"] for r in _silver(spark, silver).collect()) == EXPECTED_IDS


def test_files_outside_the_commit_log_are_not_read(spark, tmp_path):
    landing, silver = tmp_path / "landing", tmp_path / "silver"
    _land(landing, 0)
    start_silver_stream(spark, str(landing), str(silver), str(tmp_path / "cp")).wait()
    # What a task cut off mid-write could leave behind: a file no batch committed.
    stray = silver / "country=C" / "state=S" / "city=a" / "part-99999-cut-off.parquet"
    stray.write_bytes(b"half a file")
    assert sorted(r["id"] for r in _silver(spark, str(silver)).collect()) == ["1", "2"]


def test_running_counts_end_equal_to_batch_counts(spark, tmp_path):
    landing, counts, cp = tmp_path / "landing", str(tmp_path / "counts"), str(tmp_path / "cp")
    for i in range(len(FILES)):
        _land(landing, i)
        start_gold_count_stream(
            spark, str(landing), counts, cp, max_files_per_trigger=1
        ).awaitTermination()
    got = rows_of(spark.read.parquet(counts))
    assert got == sorted([("micro", "S", 2), ("pub", None, 1)], key=repr)


def test_compaction_merges_files_and_the_stream_goes_on(spark, tmp_path):
    landing, silver, cp = tmp_path / "landing", str(tmp_path / "silver"), str(tmp_path / "cp")
    schema = silver_schema(FULL_RECORD_SCHEMA)

    def stream():
        start_silver_stream(spark, str(landing), silver, cp, max_files_per_trigger=1).wait()

    for i in range(len(FILES)):
        _land(landing, i)
    # A made-up record for each of 14 more batches, so that the commit log is merged on the way.
    for i in range(14):
        record = {"id": f"m{i}", "country": "C", "state": "S", "city": "a%/ é"}
        (landing / f"more-{i}.json").write_text(json.dumps(record))
    stream()
    rows = rows_of(_silver(spark, silver))
    measured = {r["city"]: (r["n_rows"], r["files_before"], r["files_after"]) for r in compact_silver(spark, silver, schema).collect()}
    assert measured == {"a": (1, 1, 1), "b": (1, 1, 1), "a/b": (1, 1, 1), "a%/ é": (14, 2, 1)}
    assert rows_of(_silver(spark, silver)) == rows
    for i in range(10):
        record = {"id": f"n{i}", "country": "C", "state": "S", "city": "a"}
        (landing / f"new-{i}.json").write_text(json.dumps([record, {**record, "id": "m0", "city": "a%/ é"}][i % 2]))
    stream()
    assert len(rows_of(_silver(spark, silver))) == len(rows) + 5
    assert {r["files_after"] for r in compact_silver(spark, silver, schema).collect()} == {1}
    assert len(rows_of(_silver(spark, silver))) == len(rows) + 5


def test_each_restart_files_its_rows_in_one_batch(spark, tmp_path):
    landing, silver, cp = tmp_path / "landing", str(tmp_path / "silver"), tmp_path / "cp"
    for stop in range(2):
        for i in (2 * stop, 2 * stop + 1):
            _land(landing, i)
        start_silver_stream(spark, str(landing), silver, str(cp), max_files_per_trigger=1).wait()
        done = {name: sum(p.name.isdigit() for p in (cp / name / "commits").iterdir()) for name in ("arrivals", "silver")}
        assert done == {"arrivals": 2 * (stop + 1), "silver": stop + 1}
    assert sorted(r["id"] for r in _silver(spark, silver).collect()) == EXPECTED_IDS


def test_state_stays_in_few_partitions_over_restarts(spark, tmp_path):
    landing, silver, counts, cp = tmp_path / "landing", tmp_path / "silver", tmp_path / "counts", tmp_path / "cp"
    setting = "spark.sql.shuffle.partitions"
    before, few = spark.conf.get(setting), max(16, spark.sparkContext.defaultParallelism)
    try:
        for i, asked in enumerate([few + 5, few + 9]):
            _land(landing, 2 * i)
            _land(landing, 2 * i + 1)
            spark.conf.set(setting, asked)
            start_silver_stream(spark, str(landing), str(silver), str(cp / "s")).wait()
            start_gold_count_stream(spark, str(landing), str(counts), str(cp / "g")).wait()
            assert spark.conf.get(setting) == str(asked)
            for state in (cp / "s" / "silver" / "state", cp / "g" / "gold-counts" / "state"):
                assert len([p for p in (state / "0").iterdir() if p.name.isdigit()]) == few
    finally:
        spark.conf.set(setting, before)
    assert sorted(r["id"] for r in _silver(spark, str(silver)).collect()) == EXPECTED_IDS
    assert rows_of(spark.read.parquet(str(counts))) == sorted([("micro", "S", 2), ("pub", None, 1)], key=repr)


def test_a_failed_compaction_keeps_the_layer(spark, tmp_path, monkeypatch):
    landing, silver = tmp_path / "landing", str(tmp_path / "silver")
    _land(landing, 0)
    start_silver_stream(spark, str(landing), silver, str(tmp_path / "cp")).wait()
    rows = rows_of(_silver(spark, silver))
    monkeypatch.setattr("brewlake.sinks.silver.beside", lambda path: "file:///proc/none")
    with pytest.raises(Exception):
        compact_silver(spark, silver, silver_schema(FULL_RECORD_SCHEMA))
    assert rows_of(_silver(spark, silver)) == rows
