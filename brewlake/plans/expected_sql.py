"""SQL statements, kept beside the jobs, that state what some catalog jobs return.

They are plain SQL over the capture tables (registered as views under their
table names) and serve as an independent check of the DataFrame jobs.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The text of ``<name>.sql`` beside the catalog jobs."""
    return resources.files("brewlake.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
