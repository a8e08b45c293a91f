"""Reading bronze: JSON-lines files, or a table of raw lines with their provenance.

Both readers give one row per non-blank line. A line holding one JSON object
gives its fields, a missing key reading as NULL. Any other line gives a row whose
fields are NULL and whose corrupt-record column holds the line, so that nothing
is dropped silently.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.json import STRICT, is_blank, is_one_object
from brewlake.schema import CORRUPT_COLUMN, FULL_RECORD_SCHEMA, RECORD_SCHEMA, ordered_record_columns, with_corrupt_column
from brewlake.sinks.storage import observed_rows

log = logging.getLogger("brewlake")


def _permissive(corrupt: str) -> dict[str, str]:
    return {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt, **STRICT}


def read_bronze(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | None = None,
    corrupt_column: str = CORRUPT_COLUMN,
) -> DataFrame:
    """Read JSON-lines files (a file, a directory or a glob) as bronze rows.

    Without ``schema`` one is inferred from all lines, one extra pass over the
    input, which also counts the rows and logs their number; the result has the union of
    all keys, or the record fields if no line holds a record. With ``schema`` the input is read once and undeclared keys are
    ignored. Either way the corrupt-record column is present and the columns come
    in the lake's usual order.
    """
    lines = spark.read.text(paths).select(F.col("value").alias("line"))
    if schema is None:
        counted = Observation("bronze_rows")
        schema = infer_line_schema(lines.observe(counted, F.count_if(~is_blank("line")).alias("rows")))
        rows = observed_rows(counted)
        log.info("bronze rows read: %s", lines.where(~is_blank("line")).count() if rows is None else rows)
    return parse_bronze_lines(lines, schema if len(schema) else RECORD_SCHEMA, corrupt_column=corrupt_column)


# How the per-key type that a variant aggregate reports maps onto the type the
# JSON reader would infer for that key.
_SCALAR_TYPES = {
    "STRING": T.StringType(),
    "VOID": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "BIGINT": T.LongType(),
    "INT": T.LongType(),
    "SMALLINT": T.LongType(),
    "TINYINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "FLOAT": T.DoubleType(),
}


def _reader_type(variant_type: str) -> T.DataType:
    t = variant_type.strip()
    if t in _SCALAR_TYPES:
        return _SCALAR_TYPES[t]
    if t.startswith("DECIMAL("):
        precision, scale = (int(x) for x in t[len("DECIMAL(") : -1].split(","))
        if scale > 0:
            return T.DoubleType()
        return T.LongType() if precision <= 18 else T.DecimalType(precision, 0)
    if t.startswith("ARRAY<") and t.endswith(">"):
        return T.ArrayType(_reader_type(t[len("ARRAY<") : -1]))
    # Objects and mixed kinds stay as JSON text.
    return T.StringType()


# In the metadata of a column that could not be named like its key: the key.
JSON_KEY = "json_key"


def column_names(keys: list[str]) -> dict[str, str]:
    """A column name for each key. Names are compared without case, so of keys that differ only in case all but one get a number.

    A record field of the lake keeps its name; otherwise the last in code point order does.
    """
    names: dict[str, str] = {}
    taken = {key.lower() for key in keys}
    seen: set[str] = set()
    for key in sorted(keys, key=lambda k: (k in FULL_RECORD_SCHEMA.fieldNames(), k), reverse=True):
        name, number = key, 2
        if key.lower() in seen:
            while (name := f"{key}_{number}").lower() in taken:
                number += 1
        names[key] = name
        taken.add(name.lower())
        seen.add(key.lower())
    return names


def infer_line_schema(lines: DataFrame, line_col: str = "line") -> T.StructType:
    """Infer the record schema of a table of JSON lines: the union of top-level keys.

    One distributed aggregate over all lines merges the type seen under each key;
    only the merged (key, type) pairs reach the Spark driver. Strings, arrays of
    scalars, numbers and booleans get the types a JSON reader would infer; a key
    that is always null is a string; objects and keys of mixed kinds are kept as
    JSON text.
    """
    per_key = (
        lines.select(
            F.explode(F.when(is_one_object(line_col), F.from_json(F.col(line_col), "map<string,variant>"))).alias(
                "key", "value"
            )
        )
        .groupBy("key")
        .agg(F.expr("schema_of_variant_agg(value)").alias("type"))
        .collect()
    )
    keys = {name: key for key, name in column_names([r["key"] for r in per_key]).items()}
    types = {r["key"]: _reader_type(r["type"]) for r in per_key}
    fields = [(name, keys[name]) for name in ordered_record_columns(list(keys))]
    return T.StructType([T.StructField(name, types[key], metadata={JSON_KEY: key} if key != name else None) for name, key in fields])


def parse_bronze_lines(
    lines: DataFrame,
    schema: T.StructType | None = None,
    line_col: str = "line",
    keep: Iterable[str] = (),
    corrupt_column: str = CORRUPT_COLUMN,
) -> DataFrame:
    """Parse a table of raw JSON lines into bronze rows, keeping the ``keep`` columns.

    Blank lines give no row. With ``schema`` None the union of keys is inferred
    first (see :func:`infer_line_schema`). The result has the ``keep`` columns,
    then the record columns in the lake's order, then the corrupt-record column.
    """
    if schema is None:
        schema = infer_line_schema(lines, line_col)
    full = with_corrupt_column(schema, corrupt_column)
    keep = list(keep)
    # The parse is the output of a generator, so a later filter on a record field
    # stays above it instead of being pushed down as a second parse of the line.
    keyed = T.StructType([T.StructField(f.metadata.get(JSON_KEY, f.name), f.dataType) for f in full.fields])
    parsed = F.from_json(F.col(line_col), keyed, _permissive(corrupt_column))
    if keyed.fieldNames() != full.fieldNames():
        parsed = parsed.cast(full)
    # Text after a complete object makes the line bad, as any other malformed line.
    bad = F.struct(
        *[
            F.col(line_col).alias(f.name) if f.name == corrupt_column else F.lit(None).cast(f.dataType).alias(f.name)
            for f in full.fields
        ]
    )
    checked = F.when(is_one_object(line_col), parsed).otherwise(bad)
    flat = lines.where(~is_blank(line_col)).select(*keep, F.inline(F.array(checked)))
    return flat.select(*keep, *ordered_record_columns([f.name for f in full.fields], corrupt_column))
