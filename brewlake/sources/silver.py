"""Reading the silver layer back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.schema import LOCATION_COLUMNS


def read_silver(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    where: dict[str, str] | None = None,
    keep: tuple[Column, ...] = (),
) -> DataFrame:
    """Read a silver layer, rebuilding the partition columns from directory names.

    Pass the schema the layer was written with: partition values are then kept
    as the declared strings, so ``01`` and ``1`` stay apart, and no inference
    pass is needed. A value written as the empty string reads back as NULL.
    ``where`` maps partition columns to exact values; the filters are on
    partition columns, so only the matching directories are listed and read.
    ``keep`` adds columns, such as a row's file from ``_metadata``.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for column, value in (where or {}).items():
        df = df.where(F.col(column) == F.lit(value))
    if schema is not None:
        return df.select(*schema.fieldNames(), *keep)
    return df.select("*", *keep) if keep else df


def silver_schema(records_schema: T.StructType, partition_cols=LOCATION_COLUMNS) -> T.StructType:
    """The schema a silver layer has on read: data columns then partition columns, all as written."""
    by_name = {f.name: f for f in records_schema.fields}
    data = [f for f in records_schema.fields if f.name not in partition_cols]
    parts = [T.StructField(c, by_name[c].dataType if c in by_name else T.StringType()) for c in partition_cols]
    return T.StructType(data + parts)
