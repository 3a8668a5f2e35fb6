"""Writing tables: append, full refresh and extract-transform-load."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.config import new_location


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name and cast them to the declared types.

    Decimal casts round half away from zero and fail on overflow (ANSI mode),
    the way a database insert converts values.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, target: str, table: str, fmt: str = "parquet",
                 options: dict | None = None) -> None:
    """Append rows to a table; nothing is deduplicated."""
    _write(df, target, table, "append", fmt, options)


def refresh_table(df: DataFrame, target: str, table: str, schema: T.StructType | None = None,
                  fmt: str = "parquet", options: dict | None = None,
                  partition_by: tuple[str, ...] = ()) -> None:
    """Create a typed table or replace its contents."""
    if schema is not None:
        df = conform(df, schema)
    _write(df, target, table, "overwrite", fmt, options, partition_by)


def store_once(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several later steps read to a new folder, and return them as stored."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def transfer(df: DataFrame, target: str, table: str,
             transform: Callable[[DataFrame], DataFrame] | None = None,
             mode: str = "append", fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Extract, optionally transform (DataFrame to DataFrame), and load."""
    out = df.transform(transform) if transform else df
    _write(out, target, table, mode, fmt, options)
    return out


def apply_transform(df: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Hook for a caller-supplied DataFrame transformation."""
    return df.transform(fn)


def _write(df, target, table, mode, fmt, options, partition_by=()):
    if fmt == "jdbc":
        writer = df.write.format("jdbc").mode(mode).option("url", target).option("dbtable", table)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if mode == "overwrite":
            writer = writer.option("truncate", "true")
        writer.save()
        return
    writer = df.write.mode(mode).format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{target.rstrip('/')}/{table}")
