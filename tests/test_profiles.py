"""Profiles without an exact SQL form, against plain Python over the same silver."""

import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F
from brewlake.plans import catalog_jobs as jobs
from tests.helpers import rows_of


def test_page_latency_matches_python(spark, data_root):
    import numpy as np
    import pyarrow.parquet as pq

    from brewlake.operators.pages import page_latency

    catalog = str(data_root / "odd")
    rows = pq.read_table(f"{catalog}/api_pages.parquet").to_pylist()
    distinct = {(r["run_id"], r["page"]): r for r in rows}
    groups = defaultdict(list)
    for r in distinct.values():
        groups[(r["run_id"], r["status"])].append(r["elapsed_ms"])
    got = {(r["run_id"], r["status"]): r for r in page_latency(spark.read.parquet(f"{catalog}/api_pages.parquet")).collect()}
    assert set(got) == set(groups)
    for key, times in groups.items():
        timed = sorted(t for t in times if t is not None)
        row = got[key]
        assert row["n_pages"] == len(times) and row["n_untimed"] == len(times) - len(timed)
        if timed:
            assert row["max_ms"] == max(timed)
            # The sketch returns an observed value whose rank is within one of the exact one here.
            for q, value in ((0.5, row["p50_ms"]), (0.95, row["p95_ms"])):
                assert value in timed
                exact_rank = int(np.ceil(q * len(timed))) - 1
                assert abs(timed.index(value) - max(exact_rank, 0)) <= 1


def _good_records(catalog):
    import json

    import pyarrow.parquet as pq

    out = []
    for row in pq.read_table(f"{catalog}/bronze_lines.parquet").to_pylist():
        try:
            value = json.loads(row["line"])
        except ValueError:
            continue
        if isinstance(value, dict):
            out.append((row, value))
    return out


def test_conflicting_versions_match_python(spark, data_root):
    import json

    catalog = str(data_root / "sf0.01")
    versions = defaultdict(set)
    for _, rec in _good_records(catalog):
        if rec.get("id") is None:
            continue
        canon = tuple(sorted((k, json.dumps(v, sort_keys=True)) for k, v in rec.items() if v is not None))
        versions[rec["id"]].add(canon)
    expected = []
    for rid, vs in versions.items():
        if len(vs) < 2:
            continue
        as_dicts = [dict(v) for v in vs]
        for field in set().union(*as_dicts):
            n = len({d.get(field) for d in as_dicts})
            if n >= 2:
                expected.append((rid, field, n))
    got = rows_of(jobs.conflicting_versions(spark, catalog))
    assert got == sorted(expected, key=repr)
    assert got


def test_silver_for_state_is_exactly_that_state(spark, data_root):
    catalog = str(data_root / "sf0.01")
    whole = jobs.bronze_area_to_silver(spark, catalog)
    expected = rows_of(whole.where((F.col("country") == "Arvenland") & (F.col("state") == "Vellmora")))
    got = rows_of(jobs.silver_for_state(spark, catalog))
    assert got == expected and got
