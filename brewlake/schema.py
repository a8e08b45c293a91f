"""Column names and schemas shared by the lake layers."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sixteen top-level fields of a brewery record, in the order the lake keeps them.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Fields that only the newer export writes: an ISO-8601 text and a list of tags.
EXTRA_FIELDS = (
    T.StructField("updated_at", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
)

CORRUPT_COLUMN = "_corrupt_record"
LOCATION_COLUMNS = ("country", "state", "city")
GOLD_KEYS = ("brewery_type", "state")
COUNT_COLUMN = "brewery_count"
DATE_COLUMN = "execution_date"

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
FULL_RECORD_SCHEMA = T.StructType(list(RECORD_SCHEMA.fields) + list(EXTRA_FIELDS))

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("brewery_type", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField(COUNT_COLUMN, T.LongType()),
    ]
)
GOLD_TABLE_SCHEMA = T.StructType(list(GOLD_SCHEMA.fields) + [T.StructField(DATE_COLUMN, T.DateType())])

# Landed page records: where a record came from, then the record itself.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
    + list(RECORD_SCHEMA.fields)
)


def with_corrupt_column(schema: T.StructType, name: str = CORRUPT_COLUMN) -> T.StructType:
    """Return ``schema`` with a trailing string column that holds unparseable lines."""
    if name in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(name, T.StringType())])


def ordered_record_columns(columns: list[str], corrupt: str = CORRUPT_COLUMN) -> list[str]:
    """Order record columns as the lake shows them.

    The sixteen record fields first, in their usual order, then the newer
    export's fields, then any other field by name, and the corrupt-record column
    last. A JSON reader sorts inferred fields by name; this restores the order.
    """
    present = set(columns)
    head = [c for c in RECORD_FIELDS if c in present]
    extra = [f.name for f in EXTRA_FIELDS if f.name in present]
    known = set(head) | set(extra) | {corrupt}
    rest = sorted(c for c in columns if c not in known)
    tail = [corrupt] if corrupt in present else []
    return head + extra + rest + tail


def conform_records(df, keep_corrupt: bool = True, leading: tuple[str, ...] = (), fields: T.StructType = FULL_RECORD_SCHEMA):
    """Give record rows the record columns of ``fields``, in order, whatever the input held.

    A field no line carried becomes a typed NULL column, so results keep one
    schema whichever files were read. Other fields follow by name, and the
    corrupt-record column comes last when ``keep_corrupt``.
    """
    present = set(df.columns)
    cols = [F.col(c) for c in leading]
    for f in fields.fields:
        cols.append(F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name))
    known = set(leading) | set(fields.fieldNames()) | {CORRUPT_COLUMN}
    cols += [F.col(c) for c in sorted(present - known)]
    if keep_corrupt:
        cols.append(F.col(CORRUPT_COLUMN) if CORRUPT_COLUMN in present else F.lit(None).cast("string").alias(CORRUPT_COLUMN))
    return df.select(*cols)


def with_record_fields(schema: T.StructType) -> T.StructType:
    """``schema`` plus any of the lake's record fields it lacks, in the lake's column order.

    For jobs over many runs at once: a run whose lines never carry a field still
    has that column, as NULL, and the other runs' types are kept.
    """
    by_name = {f.name: f for f in schema.fields}
    for f in FULL_RECORD_SCHEMA.fields:
        by_name.setdefault(f.name, f)
    return T.StructType([by_name[n] for n in ordered_record_columns(list(by_name))])
