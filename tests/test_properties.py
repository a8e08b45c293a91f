"""Properties of cleaning and counting over generated records."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from brewlake.operators.cleaning import clean
from brewlake.operators.pages import  run_outcomes
from brewlake.schema import RECORD_SCHEMA
from brewlake.sources.bronze import parse_bronze_lines
from tests.helpers import rows_of

# Invented values; small alphabets make repeats and collisions likely.
RECORDS = st.fixed_dictionaries(
    {
        "id": st.sampled_from(["1", "2", "3"]),
        "name": st.sampled_from(["Alder", "Birch"]),
        "brewery_type": st.sampled_from([None, "micro", "pub"]),
        "country": st.sampled_from([None, "", "A", "B"]),
        "state": st.sampled_from([None, "", "s", "S", " s", "São", "São"]),
        "city": st.sampled_from([None, "", "c", "a/b=c"]),
    }
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _encode(rec: dict, rng: random.Random) -> str:
    """One JSON line for ``rec``, in one of the ways a bronze area writes the same record."""
    items = list(rec.items())
    rng.shuffle(items)
    if rng.random() < 0.5:
        items = [(k, v) for k, v in items if v is not None]
    return json.dumps(dict(items), ensure_ascii=rng.random() < 0.5, separators=(",", ":") if rng.random() < 0.5 else None)


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


@SETTINGS
@given(records=st.lists(RECORDS, max_size=25), seed=st.integers(0, 1000))
def test_cleaning_is_idempotent(spark, records, seed):
    rng = random.Random(seed)
    rows = parse_bronze_lines(_lines(spark, [_encode(r, rng) for r in records]), RECORD_SCHEMA)
    once = clean(rows)
    assert rows_of(clean(once)) == rows_of(once)


# Page answers a source can give, by kind; bodies are made up for the test.
ANSWERS = {
    "records": (200, '[{"id": "a"}, {"id": "b"}]'),
    "one": (200, '[{"id": "c"}]'),
    "empty": (200, "[]"),
    "spaced": (200, " [ \n ] "),
    "object": (200, "{}"),
    "null": (200, "null"),
    "error_object": (200, '{"error": "x"}'),
    "cut": (200, '[{"id": "a"'),
    "no_body": (200, None),
    "server": (500, '{"message": "Internal Server Error"}'),
    "slow": (429, "slow down"),
    "no_content": (204, None),
}
ENDS = {"empty", "spaced", "object", "null"}
ARRAYS = {"records": 2, "one": 1, "empty": 0, "spaced": 0}


def _expected_outcome(pages: dict[int, str]):
    """The rules, read directly: pages maps page number to answer kind."""
    ends = [p for p, kind in pages.items() if kind in ENDS]
    end = min(ends) if ends else None
    # Without an end, a missing page may still be to come.
    asked = range(1, end) if end is not None else pages
    bad = [p for p in asked if p not in pages or pages[p] not in ARRAYS]
    if bad:
        first = min(bad)
        status = ANSWERS[pages[first]][0] if first in pages else None
        return ("failed", end, first, status, 0, 0)
    if end is None:
        return ("unfinished", None, None, None, 0, 0)
    return ("complete", end, None, None, end - 1, sum(ARRAYS[pages[p]] for p in range(1, end)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    runs=st.lists(
        st.dictionaries(st.integers(1, 8), st.sampled_from(sorted(ANSWERS)), min_size=1, max_size=8),
        min_size=1,
        max_size=6,
    ),
    copies=st.integers(1, 2),
)
def test_run_outcomes_follow_the_rules(spark, runs, copies):
    rows = [
        (run_id, page, *ANSWERS[kind]) for run_id, pages in enumerate(runs) for page, kind in pages.items() for _ in range(copies)
    ]
    captured = spark.createDataFrame(rows, "run_id long, page long, status int, body string")
    got = {r["run_id"]: tuple(r)[1:] for r in run_outcomes(captured).collect()}
    assert got == {run_id: _expected_outcome(pages) for run_id, pages in enumerate(runs)}
