"""The raw capture tables of a lake, stored as Parquet in one folder.

``extract_runs`` lists extract runs, ``api_pages`` the page responses they
captured, ``bronze_files`` the files of the bronze area, ``bronze_lines`` the
lines of those files with their position, and ``live_pages`` the answers of an API
whose listing changes while it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("extract_runs", "api_pages", "bronze_files", "bronze_lines", "live_pages")

# The file that every full extract replaces.
FIXED_EXTRACT_FILE = "bronze/data.json"


def read_table(spark: SparkSession, catalog_dir: str, name: str) -> DataFrame:
    """Read one capture table, ``<catalog_dir>/<name>.parquet``."""
    if name not in TABLES:
        raise ValueError(f"unknown capture table {name!r}; expected one of {TABLES}")
    return spark.read.parquet(f"{catalog_dir.rstrip('/')}/{name}.parquet")
