"""Sources and sinks: exact round trips through parquet."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.sources import (
    append_table,
    date_range,
    literal_rows,
    open_source,
    refresh_table,
    scan_table,
    transfer,
)
from tallyhouse.sources.sinks import apply_transform, conform


def test_scan_table_reads_declared_schema_and_prunes(spark, sf001):
    df = scan_table(open_source(spark, sf001), "sale_records", ["sale_id", "unit_price"])
    assert df.schema.simpleString() == "struct<sale_id:bigint,unit_price:decimal(12,4)>"
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sale_id:bigint,unit_price:decimal(12,4)>" in plan


def test_date_range_inclusive_and_validated(spark):
    days = [r["date"] for r in date_range(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 1)).collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    with pytest.raises(ValueError):
        date_range(spark, dt.date(2024, 3, 1), dt.date(2024, 2, 1))


def test_append_refresh_transfer_round_trip(spark, scratch):
    rows = literal_rows(spark, [(1, "a"), (2, None)], "id long, name string")
    append_table(rows, scratch, "t")
    append_table(rows, scratch, "t")
    assert spark.read.parquet(f"{scratch}/t").count() == 4
    refresh_table(rows, scratch, "t")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect()), key=repr) == [(1, "a"), (2, None)]
    out = transfer(rows, scratch, "u", transform=lambda d: d.withColumn("name", F.upper("name")), mode="overwrite")
    assert {r["name"] for r in spark.read.parquet(f"{scratch}/u").collect()} == {"A", None}
    assert apply_transform(out, lambda d: d.where("id = 1")).count() == 1


def test_conform_rounds_half_away_and_rejects_overflow(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),)], "v decimal(12,4)")
    got = [r["v"] for r in conform(df, T.StructType([T.StructField("v", T.DecimalType(18, 2))])).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01")]
    big = spark.createDataFrame([(Decimal("123456.7"),)], "v decimal(12,4)")
    with pytest.raises(Exception):
        conform(big, T.StructType([T.StructField("v", T.DecimalType(5, 2))])).collect()


def test_declared_schemas_cover_sources(spark, sf001):
    for name, schema in SOURCE_SCHEMAS.items():
        stored = spark.read.parquet(f"{sf001}/{name}.parquet").schema
        assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in schema.fields], name
