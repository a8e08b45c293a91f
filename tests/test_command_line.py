"""The command line runs the file-based flow end to end in its own process."""

import json
import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def _run(*args, cwd):
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    out = subprocess.run(
        [sys.executable, "-m", "brewlake", *args], cwd=cwd, env=env, capture_output=True, text=True, timeout=600
    )
    assert out.returncode == 0, out.stderr[-2000:]
    return json.loads(out.stdout.strip().splitlines()[-1])


def test_bronze_to_silver_to_gold(tmp_path):
    bronze = tmp_path / "bronze" / "data.json"
    bronze.parent.mkdir()
    # Made-up records: a repeat, a record without a city, and a broken line.
    bronze.write_text(
        '{"id":"1","brewery_type":"micro","country":"C","state":"S","city":"a"}\n'
        '{"id":"1","brewery_type":"micro","country":"C","state":"S","city":"a"}\n'
        '{"id":"2","brewery_type":"pub","country":"C","state":"S"}\n'
        "not json\n",
        encoding="utf-8",
    )
    silver = _run("bronze-to-silver", "--bronze", str(bronze), "--silver", str(tmp_path / "silver"), cwd=tmp_path)
    assert silver["bronze_rows"] == 4
    gold = _run("silver-to-gold", "--silver", str(tmp_path / "silver"), "--gold", str(tmp_path / "gold"), "--date", "2026-01-02", cwd=tmp_path)
    assert gold["groups"] == 1
    assert (tmp_path / "gold" / "execution_date=2026-01-02").is_dir()
