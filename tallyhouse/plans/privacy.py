"""Sale lines without the customers' tax ids."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lines import sale_lines
from tallyhouse.sources import open_source

BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_token(spark: SparkSession, value: Column, secret: str) -> Column:
    """A text that stands for a value and is the same for the same secret (HMAC-SHA-256).

    Without the secret nobody can tell which value it stands for, not even by
    trying all of them.  The key reaches the tasks as the result of a subquery,
    so plans and event logs do not show it.
    """
    key = secret.encode()
    if not key:
        raise ValueError("the secret must not be empty")
    if len(key) > BLOCK:
        raise ValueError(f"the secret must not exceed {BLOCK} bytes")
    key = key.ljust(BLOCK, b"\0")
    pads = spark.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))], "inner_pad binary, outer_pad binary")
    message = F.coalesce(value.cast("string"), F.lit("")).cast("binary")
    inner = F.unhex(F.sha2(F.concat(pads.select("inner_pad").scalar(), message), 256))
    return F.sha2(F.concat(pads.select("outer_pad").scalar(), inner), 256)


def pseudonymise(lines: DataFrame, secret: str) -> DataFrame:
    """The lines with customer_token in place of customer_id; equal customers keep equal tokens."""
    token = keyed_token(lines.sparkSession, F.col("customer_id"), secret).alias("customer_token")
    return lines.select(*[token if c == "customer_id" else c for c in lines.columns])


def pseudonymise_sales(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Every sale line with a token for its customer.

    Keep the secret to get the same tokens in later runs and on other tables;
    without one a run draws its own, and its tokens link to nothing else.
    """
    lines = sale_lines(open_source(spark, source_dir).table("sale_records"))
    return pseudonymise(lines.select("sale_id", "customer_id", "product_id", "employee_id", "sold_at", "quantity", "unit_price"),
                        secrets.token_hex(BLOCK // 2) if secret is None else secret)
