"""Cleaning and counting on hand-made edge rows: repeats, nulls, empty strings, odd names, bad lines."""

import json

import pytest
from pyspark.sql import functions as F
from brewlake.operators.cleaning import clean, dedup_rows, require_not_null
from brewlake.plans.medallion import bronze_files_to_silver, bronze_lines_to_silver, silver_to_gold
from brewlake.sinks.silver import MissingPartitionColumn, write_silver
from brewlake.sources.bronze import parse_bronze_lines
from brewlake.sources.silver import read_silver, silver_schema
from tests.helpers import rows_of

# Invented records for the test; every name is made up.
EDGE_LINES = [
    '{"id":"1","name":"Alder","brewery_type":"micro","country":"US","state":"Oregon","city":"Bend"}',
    '{"id":"1","name":"Alder","brewery_type":"micro","country":"US","state":"Oregon","city":"Bend"}',
    '{"city":"Bend","state":"Oregon","country":"US","brewery_type":"micro","name":"Alder","id":"1"}',
    '{"id":"1","name":"Alder II","brewery_type":"micro","country":"US","state":"Oregon","city":"Bend"}',
    '{"id":"2","name":"Birch","brewery_type":"pub","country":"US","state":"Oregon","city":"Salem"}',
    '{"id":"3","name":"Cedar","brewery_type":null,"country":"US","state":"Oregon","city":"Bend"}',
    '{"id":"3","name":"Cedar","country":"US","state":"Oregon","city":"Bend"}',
    '{"id":"4","name":"Dogwood","brewery_type":"micro","country":null,"state":"Oregon","city":"Bend"}',
    '{"id":"5","name":"Elm","brewery_type":"micro","country":"US","state":null,"city":"Bend"}',
    '{"id":"6","name":"Fir","brewery_type":"micro","country":"US","state":"Oregon"}',
    '{"id":"7","name":"Gum","brewery_type":"micro","country":"SG","state":"","city":"Singapore"}',
    '{"id":"8","name":"Hazel","brewery_type":"micro","country":"NL","state":"Limburg","city":"Venlo"}',
    '{"id":"9","name":"Ivy","brewery_type":"micro","country":"BE","state":"Limburg","city":"Genk"}',
    '{"id":"10","name":"Juniper","brewery_type":"micro","country":"US","state":"oregon","city":"Bend"}',
    '{"id":"11","name":"Kapok","brewery_type":"pub","country":"BR","state":"S\\u00e3o Paulo","city":"A/B=C"}',
    "this line is not JSON",
    "",
]

EXPECTED_GOLD = sorted(
    [
        ("micro", "Oregon", 2),
        ("micro", "Limburg", 2),
        ("micro", "oregon", 1),
        ("micro", None, 1),
        ("pub", "Oregon", 1),
        ("pub", "São Paulo", 1),
        (None, "Oregon", 1),
    ],
    key=repr,
)


def _lines(spark):
    return spark.createDataFrame(
        [("f.json", i + 1, line) for i, line in enumerate(EDGE_LINES)], "file_path string, line_no long, line string"
    )


def test_parse_counts_bad_line_and_skips_blank(spark):
    rows = parse_bronze_lines(_lines(spark))
    assert rows.count() == 16
    bad = rows.where(F.col("_corrupt_record").isNotNull()).collect()
    assert [r["_corrupt_record"] for r in bad] == ["this line is not JSON"]
    assert all(r["id"] is None for r in bad)


def test_dedup_ignores_key_order_and_null_versus_missing(spark):
    assert dedup_rows(parse_bronze_lines(_lines(spark))).count() == 13


def test_require_not_null_keeps_empty_strings_and_skips_missing_columns(spark):
    rows = parse_bronze_lines(_lines(spark))
    kept = require_not_null(rows)
    assert kept.where(F.col("state") == "").count() == 1
    assert require_not_null(rows.drop("city")).count() == rows.where(F.col("country").isNotNull() & F.col("state").isNotNull()).count()


def test_silver_round_trip_and_gold(spark, scratch):
    result = bronze_lines_to_silver(_lines(spark), f"{scratch}/silver")
    assert result.bronze_rows == 16
    silver = result.read(spark)
    assert silver.count() == 9
    assert silver.where(F.col("state").isNull()).count() == 1
    assert silver.where(F.col("city") == "A/B=C").count() == 1
    assert silver.where(F.col("state") == "São Paulo").count() == 1
    gold = silver_to_gold(spark, result, f"{scratch}/gold", "2024-01-01")
    assert rows_of(gold, ["brewery_type", "state", "brewery_count"]) == EXPECTED_GOLD
    assert {r["execution_date"].isoformat() for r in gold.collect()} == {"2024-01-01"}


def test_digit_only_states_stay_distinct_with_written_schema(spark, scratch):
    rows = spark.createDataFrame(
        [("a", "X", "01", "c"), ("b", "X", "1", "c")], "id string, country string, state string, city string"
    )
    write_silver(rows, f"{scratch}/silver")
    back = read_silver(spark, f"{scratch}/silver", silver_schema(rows.schema))
    assert sorted(r["state"] for r in back.collect()) == ["01", "1"]


def test_missing_partition_column_fails_before_touching_old_silver(spark, scratch):
    rows = spark.createDataFrame([("a", "X", "S", "c")], "id string, country string, state string, city string")
    write_silver(rows, f"{scratch}/silver")
    try:
        write_silver(rows.drop("city"), f"{scratch}/silver")
        raise AssertionError("expected a failure")
    except MissingPartitionColumn:
        pass
    assert read_silver(spark, f"{scratch}/silver").count() == 1


def test_silver_write_removes_other_partitions(spark, scratch):
    rows = parse_bronze_lines(_lines(spark))
    write_silver(clean(rows), f"{scratch}/silver")
    write_silver(clean(rows).where(F.col("country") == "NL"), f"{scratch}/silver")
    back = read_silver(spark, f"{scratch}/silver")
    assert {r["country"] for r in back.collect()} == {"NL"}


def test_non_ascii_survives_json_lines(spark):
    text = json.loads(EDGE_LINES[14])["state"]
    rows = parse_bronze_lines(_lines(spark)).where(F.col("id") == "11").collect()
    assert rows[0]["state"] == text == "São Paulo"


def test_declared_schema_with_its_own_corrupt_column(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("_corrupt_record", T.StringType()), T.StructField("id", T.StringType())])
    # A made-up line with text after the object.
    lines = spark.createDataFrame([('{"id":"1"} x',)], "line string")
    row = parse_bronze_lines(lines, schema).first()
    assert row["id"] is None and row["_corrupt_record"] == '{"id":"1"} x'
