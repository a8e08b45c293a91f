"""Files that land late or repeat newer ones: gold corrections and the bronze archive, against plain Python."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from brewlake.plans import catalog_jobs as jobs
from brewlake.plans.medallion import archive_redundant, correct_snapshots, replay_run_history
from brewlake.sinks.storage import rename_files
from brewlake.sources.catalog import FIXED_EXTRACT_FILE, read_table
from tests.helpers import rows_of
from tests.test_replay_bruteforce import _per_run, _row, _silver, _table, _valid_date


def replayed(catalog, in_time):
    """Gold counts by date, type and state from the files for which ``in_time(file, run)`` holds."""
    files, lines, gold = _table(catalog, "bronze_files"), _table(catalog, "bronze_lines"), {}
    for run, source, rows in _per_run(catalog):
        date = _valid_date(run["execution_date"], run["started_at"])
        if rows is None or date is None:
            continue
        if source == "files":
            owned = {f["file_path"] for f in files if f["run_id"] == run["run_id"] and in_time(f, run)}
            rows = [_row(x["line"]) for x in lines if x["file_path"] in owned and x["line"].strip(" \t\r\n")]
        gold[date] = Counter((t, s) for t, s, _ in _silver(rows))
    return {(d.isoformat(), t, s): n for d, c in gold.items() for (t, s), n in c.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_equal_two_replays(spark, data_root, scale):
    catalog = str(data_root / scale)
    for hours in (24, 1):
        before = replayed(catalog, lambda f, r: f["landed_at"] <= r["started_at"] + dt.timedelta(hours=hours))
        after = replayed(catalog, lambda f, r: True)
        expected = sorted(((*k, before.get(k, 0), n) for k, n in after.items() if before.get(k, 0) != n), key=repr)
        assert rows_of(jobs.corrected_snapshots(spark, catalog, f"{hours} hours")) == expected
    assert expected


def snapshot_files(root):
    return {f"{d}/{f}" for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def lay_out(root, lines, files):
    for name in {path for path, _, _ in lines} | {path for path, _ in files}:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as out:
            out.writelines(line + "\n" for path, _, line in sorted(lines) if path == name)


def test_archived_files_hold_nothing_of_their_own(spark, scratch):
    day = lambda n: dt.datetime(2026, 1, n)
    a, b, c = '{"id":"a"}', '{"id":"b","name":null}', '{"id":"c"}'
    texts = {
        "bronze/unlisted.json": [a, a, "not json"],
        "bronze/old.json": [a, b],
        "bronze/older twin.json": ['{"id": "b"}', c],
        "bronze/twin.json": [b, c, "not json"],
        FIXED_EXTRACT_FILE: [a],
        "bronze/new.json": [a],
        "bronze/blank.json": ["", "  "],
    }
    lines = [(path, n, line) for path, held in texts.items() for n, line in enumerate(held)]
    files = [("bronze/old.json", day(1)), ("bronze/older twin.json", day(2)), ("bronze/twin.json", day(2)), (FIXED_EXTRACT_FILE, day(3)), ("bronze/new.json", day(4)), ("bronze/empty.json", day(5))]
    lay_out(scratch, lines, files)
    frames = spark.createDataFrame(lines, "file_path string, line_no long, line string"), spark.createDataFrame(files, "file_path string, landed_at timestamp")
    got = {r.file_path: (r.n_rows, r.n_newest, r.archived) for r in archive_redundant(spark, *frames, scratch, f"{scratch}/archive").collect()}
    assert got == {
        "bronze/unlisted.json": (2, 0, True),
        "bronze/old.json": (2, 0, True),
        "bronze/older twin.json": (2, 0, True),
        "bronze/twin.json": (3, 3, False),
        FIXED_EXTRACT_FILE: (1, 0, False),
        "bronze/new.json": (1, 1, False),
        "bronze/blank.json": (0, 0, True),
        "bronze/empty.json": (0, 0, True),
    }
    (run,) = os.listdir(f"{scratch}/archive")
    for name, (_, _, archived) in got.items():
        assert os.path.exists(f"{scratch}/{name}") != archived
        if archived:
            with open(f"{scratch}/archive/{run}/{name}") as moved:
                assert moved.read().splitlines() == texts.get(name, [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_is_the_same_without_archived_files(spark, data_root, scale, scratch):
    lines, files = (read_table(spark, str(data_root / scale), t) for t in ("bronze_lines", "bronze_files"))
    report = archive_redundant(spark, lines, files, scratch, f"{scratch}/archive")
    rows = {}
    for x in _table(str(data_root / scale), "bronze_lines"):
        if x["line"].strip(" \t\r\n"):
            rows.setdefault(_row(x["line"]), set()).add(x["file_path"])
    kept = {r.file_path for r in report.where(~F.col("archived")).collect()}
    assert all(held & kept for held in rows.values())
    assert report.agg(F.sum("n_newest")).first()[0] == len(rows)


def test_many_files_move_at_once_and_none_is_replaced(spark, tmp_path):
    (tmp_path / "from").mkdir()
    for n in range(40):
        (tmp_path / "from" / f"{n} %20é").write_text(str(n))
    moves = [(f"{tmp_path}/from/{n} %20é", f"{tmp_path}/to/{n % 3}/{n}") for n in range(41)]
    rename_files(spark, moves)
    assert {int(p.name): p.read_text() for p in (tmp_path / "to").glob("*/*") if p.name.isdigit()} == {n: str(n) for n in range(40)}
    (tmp_path / "from" / "0 %20é").write_text("another")
    with pytest.raises(OSError):
        rename_files(spark, moves)
    assert (tmp_path / "to" / "0" / "0").read_text() == "0" and (tmp_path / "from" / "0 %20é").read_text() == "another"
