"""Source scans.

A `Source` hands out the operational tables as DataFrames read with their
declared schema, from a folder of parquet files (`<name>.parquet`) or from a
database over JDBC.  Reads are lazy, so Catalyst prunes columns and pushes
filters into the parquet scan or the JDBC query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import SOURCE_SCHEMAS


@dataclass
class Source:
    """Where the operational tables live.

    kind "parquet": `location` is a folder holding `<table>.parquet`.
    kind "jdbc": `location` is a JDBC URL; `options` are passed to the reader
    (user, password, driver, fetchsize ...), and `partitioning` maps a table
    to (column, lower, upper, partitions) for parallel reads.
    """

    spark: SparkSession
    location: str
    kind: str = "parquet"
    options: dict = field(default_factory=dict)
    partitioning: dict = field(default_factory=dict)
    table_names: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{self.table_names.get(table, table)}.parquet"

    def stored_types(self, name: str) -> dict[str, T.DataType]:
        """Column types as stored, by lower-case name, before any declared schema applies."""
        df = _jdbc_reader(self, name).load() if self.kind == "jdbc" else self.spark.read.parquet(self.path(name))
        return {f.name.lower(): f.dataType for f in df.schema.fields}

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or SOURCE_SCHEMAS.get(name)
        if self.kind == "parquet":
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self.path(name))
        if self.kind == "jdbc":
            return _jdbc_table(self, name, schema)
        raise ValueError(f"unknown source kind {self.kind!r}")


def open_source(spark: SparkSession, location: str, **kw) -> Source:
    """A parquet source by default; pass kind="jdbc" for a database."""
    return Source(spark, location, **kw)


def _jdbc_reader(src: Source, name: str):
    reader = src.spark.read.format("jdbc").option("url", src.location).option("preferTimestampNTZ", "true")
    for k, v in src.options.items():
        reader = reader.option(k, v)
    reader = reader.option("dbtable", src.table_names.get(name, name))
    if name in src.partitioning:
        col, lo, hi, n = src.partitioning[name]
        reader = (
            reader.option("partitionColumn", col).option("lowerBound", lo)
            .option("upperBound", hi).option("numPartitions", n)
        )
    return reader


def _jdbc_table(src: Source, name: str, schema: T.StructType | None) -> DataFrame:
    df = _jdbc_reader(src, name).load()
    if schema is None:
        return df
    # Column names are case-insensitive in most databases; bind by name.
    lower = {c.lower(): c for c in df.columns}
    return df.select(
        [F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def scan_table(source: Source, table: str, columns=None) -> DataFrame:
    """Chosen columns of a source table."""
    df = source.table(table)
    return df.select(*columns) if columns else df


def scan_query(spark: SparkSession, url: str, sql: str, options: dict | None = None,
               partition: tuple | None = None) -> DataFrame:
    """Result of a query run by the source database.

    With `partition=(column, lower, upper, n)` the query is wrapped as a
    derived table so that Spark reads it in n parallel ranges.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition:
        col, lo, hi, n = partition
        reader = (
            reader.option("dbtable", f"({sql}) q").option("partitionColumn", col)
            .option("lowerBound", lo).option("upperBound", hi).option("numPartitions", n)
        )
    else:
        reader = reader.option("query", sql)
    return reader.load()


def literal_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table from inline values (fixed lookup tables, fixtures)."""
    return spark.createDataFrame(list(rows), schema)


def date_range(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date") -> DataFrame:
    """One row per day from start to end, both included."""
    if start > end:
        raise ValueError(f"date range start {start} is after end {end}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name)
    )
