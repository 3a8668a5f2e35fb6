"""Telling document rows apart, so that stages can drop rows whatever their ids are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.config import new_location
from tallyhouse.operators.joins import join_small


def free_name(columns: list[str], name: str) -> str:
    """The name, with underscores before it until no column has it; upper and lower case are one."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_numbers(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows written with a number of their own, and the name of its column.

    Repeated rows and rows without an id get different numbers, which stay the
    same however often the table is read.
    """
    spark, row = docs.sparkSession, free_name(docs.columns, "row")
    path = new_location(spark, "numbered-rows")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.schema(T.StructType([*docs.schema.fields, T.StructField(row, T.LongType())])).parquet(path), row


def without_rows(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The rows whose number is not among those dropped, without the number.

    Only numbers travel while they are few enough to broadcast; texts are
    shuffled only beyond that.
    """
    return join_small(docs, dropped, row, "left_anti").drop(row)
