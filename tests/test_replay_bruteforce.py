"""Gold history and run audit against a plain-Python replay of every run, one at a time."""

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from brewlake.plans import catalog_jobs as jobs
from brewlake.schema import RECORD_FIELDS
from tests.helpers import rows_of

FIELDS = list(RECORD_FIELDS) + ["updated_at", "tags"]
END = re.compile(r"[ \t\r\n]*(\[[ \t\r\n]*\]|\{[ \t\r\n]*\}|null)[ \t\r\n]*")


def _table(catalog, name):
    return pq.read_table(f"{catalog}/{name}.parquet").to_pylist()


def _parse(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _row(text):
    rec = _parse(text)
    if rec is None:
        return tuple([None] * len(FIELDS)) + (text,)
    vals = []
    for f in FIELDS:
        v = rec.get(f)
        vals.append(tuple(v) if isinstance(v, list) else v)
    return tuple(vals) + (None,)


def _page_records(pages):
    """Records of a run's pages, or None when the run fails."""
    by_page = {}
    for p in pages:
        by_page.setdefault(p["page"], p)
    ends = [n for n, p in by_page.items() if p["status"] == 200 and p["body"] is not None and END.fullmatch(p["body"])]
    if not ends:
        return None
    end = min(ends)
    records = []
    for n in range(1, end):
        p = by_page.get(n)
        if p is None or p["status"] != 200 or p["body"] is None:
            return None
        try:
            items = json.loads(p["body"])
        except ValueError:
            return None
        if not isinstance(items, list):
            return None
        records += [json.dumps(i) for i in items]
    return records


def _valid_date(text, started):
    if text is None:
        return started.astimezone(dt.timezone.utc).date()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _per_run(catalog):
    runs = sorted(_table(catalog, "extract_runs"), key=lambda r: (r["started_at"], r["run_id"]))
    pages = _table(catalog, "api_pages")
    files = _table(catalog, "bronze_files")
    lines = _table(catalog, "bronze_lines")
    out = []
    for run in runs:
        rid = run["run_id"]
        mine = [p for p in pages if p["run_id"] == rid]
        if mine:
            texts = _page_records(mine)
            source = "pages"
        else:
            owned = {f["file_path"] for f in files if f["run_id"] == rid}
            texts = [l["line"] for l in lines if l["file_path"] in owned and l["line"].strip(" \t\r\n")]
            source = "files" if owned else "none"
        out.append((run, source, None if texts is None else [_row(t) for t in texts]))
    return out


def _silver(rows):
    idx = {f: i for i, f in enumerate(FIELDS)}
    kept = {r for r in set(rows) if all(r[idx[c]] is not None for c in ("country", "state", "city"))}
    return [(r[idx["brewery_type"]], None if r[idx["state"]] == "" else r[idx["state"]], r) for r in kept]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_bruteforce(spark, data_root, scale):
    catalog = str(data_root / scale)
    gold = {}
    for run, source, rows in _per_run(catalog):
        date = _valid_date(run["execution_date"], run["started_at"])
        if rows is None or date is None:
            continue
        gold[date] = Counter((t, s) for t, s, _ in _silver(rows))
    expected = sorted(((d.isoformat(), t, s, n) for d, c in gold.items() for (t, s), n in c.items()), key=repr)
    got = rows_of(jobs.replay_run_history(spark, catalog), ["execution_date", "brewery_type", "state", "brewery_count"])
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_audit_matches_bruteforce(spark, data_root, scale):
    catalog = str(data_root / scale)
    expected = []
    for run, source, rows in _per_run(catalog):
        if rows is None:
            expected.append((run["run_id"], source, None, None, None, None, None))
            continue
        silver = _silver(rows)
        expected.append(
            (
                run["run_id"],
                source,
                len(rows),
                sum(1 for r in rows if r[-1] is not None),
                len(set(rows)),
                len(silver),
                len({(t, s) for t, s, _ in silver}),
            )
        )
    got = rows_of(jobs.run_audit(spark, catalog))
    assert got == sorted(expected, key=repr)


def test_declared_schema_gives_the_same_history(spark, data_root, tmp_path):
    from brewlake.plans.medallion import replay_run_history
    from brewlake.schema import FULL_RECORD_SCHEMA
    from brewlake.sources.catalog import read_table

    catalog = str(data_root / "sf0.01")
    tables = [read_table(spark, catalog, n) for n in ("extract_runs", "api_pages", "bronze_files", "bronze_lines")]
    inferred = replay_run_history(spark, *tables, str(tmp_path / "a"))
    declared = replay_run_history(spark, *tables, str(tmp_path / "b"), schema=FULL_RECORD_SCHEMA)
    assert rows_of(declared) == rows_of(inferred)


def test_run_dates_ignore_the_session_time_zone(spark, data_root):
    catalog = str(data_root / "sf0.1")
    in_utc = rows_of(jobs.validate_run_dates(spark, catalog))
    # A run started shortly after midnight UTC is still on the previous day in this zone.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = rows_of(jobs.validate_run_dates(spark, catalog))
        replayed = rows_of(jobs.replay_run_history(spark, catalog))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
    assert any(r[1] is None for r in in_utc), "a run without a date falls back to its start"
    assert replayed == rows_of(jobs.replay_run_history(spark, catalog))


def test_type_trends_match_python(spark, data_root):
    from collections import defaultdict

    catalog = str(data_root / "sf0.1")
    history = jobs.replay_run_history(spark, catalog).collect()
    totals = defaultdict(int)
    for r in history:
        totals[(r["execution_date"], r["brewery_type"])] += r["brewery_count"]
    expected = []
    for btype in {t for _, t in totals}:
        dates = sorted(d for d, t in totals if t == btype)
        for i, d in enumerate(dates):
            change = None if i == 0 else totals[(d, btype)] - totals[(dates[i - 1], btype)]
            expected.append((d.isoformat(), btype, totals[(d, btype)], change))
    got = rows_of(jobs.gold_type_trends(spark, catalog))
    assert got == sorted(expected, key=repr)
