"""Cleaning bronze rows into silver rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.schema import LOCATION_COLUMNS


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove repeated rows, comparing every column, NULL equal to NULL. There is no key.

    Runs as a partial aggregate before the shuffle, so even a row repeated in a
    large share of the input crosses the network at most once per input task.
    """
    return df.distinct()


def require_not_null(df: DataFrame, columns: tuple[str, ...] = LOCATION_COLUMNS) -> DataFrame:
    """Keep rows where every listed column is non-null; a listed column the rows lack is not tested.

    An empty string is not null and passes. Nothing is trimmed or case-folded.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in present]))


def empty_as_null(df: DataFrame, columns: tuple[str, ...] = LOCATION_COLUMNS) -> DataFrame:
    """Turn empty strings into NULL in ``columns``, as a partitioned silver layer reads them back."""
    return df.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def clean(df: DataFrame, required: tuple[str, ...] = LOCATION_COLUMNS) -> DataFrame:
    """Silver rows from bronze rows: distinct rows whose required columns are all present.

    The filter is written after the dedup, as the rule reads, and Spark moves it
    below the aggregate so filtered rows are never shuffled.
    """
    return require_not_null(dedup_rows(df), required)
