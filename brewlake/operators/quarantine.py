"""Lines and records that cleaning sets aside, with where they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.json import is_blank, is_record, object_map
from brewlake.schema import LOCATION_COLUMNS


def bad_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Every non-blank line that is not one JSON object, exactly as stored, with its place.

    Repeated bad text in several places gives one row per place.
    """
    return lines.where(~is_blank(line_col) & ~is_record(line_col)).select(*keep, line_col)


def good_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Lines that are one JSON object, as ``keep`` columns plus the record map ``rec``."""
    # A generator output: the null test below does not become a second parse of the line.
    parsed = lines.select(*keep, F.explode(F.array(object_map(line_col))).alias("rec"))
    return parsed.where(F.col("rec").isNotNull())


def rejected_locations(
    lines: DataFrame,
    required: tuple[str, ...] = LOCATION_COLUMNS,
    line_col: str = "line",
    keep: tuple[str, ...] = ("file_path", "line_no"),
) -> DataFrame:
    """Records dropped for lacking a required field, and which they lack.

    ``missing`` names the null or absent fields among ``required``, in that
    order, joined by ``,``. An empty string is present. One row per line.
    """
    recs = good_records(lines, line_col, keep)
    missing = F.concat_ws(",", *[F.when(F.col("rec")[c].isNull(), F.lit(c)) for c in required])
    return recs.select(*keep, F.col("rec")["id"].alias("id"), missing.alias("missing")).where(F.col("missing") != "")
