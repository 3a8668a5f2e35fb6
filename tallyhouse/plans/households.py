"""Households: customers connected through shared phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import WALK_IN_CUSTOMER_ID
from tallyhouse.functions import phone_digits
from tallyhouse.operators.graph import connected_components
from tallyhouse.sources import open_source


def households(customers: DataFrame) -> DataFrame:
    """household_id = smallest customer id of the connected group.

    Customers sharing a phone are linked to that phone's smallest customer
    (a star per phone), which keeps the group connected with one edge per
    customer and phone instead of one per pair.
    """
    people = customers.where(F.col("customer_id") != F.lit(WALK_IN_CUSTOMER_ID))
    phones = people.select(
        "customer_id", F.explode(F.array(phone_digits("home_phone"), phone_digits("mobile_phone"))).alias("phone")
    ).where(F.col("phone").isNotNull()).distinct()
    hub = phones.groupBy("phone").agg(F.min("customer_id").alias("_hub"))
    edges = phones.join(hub, "phone").where(F.col("customer_id") != F.col("_hub")).select(
        F.col("customer_id").alias("a"), F.col("_hub").alias("b"))
    labels = connected_components(people.select(F.col("customer_id").alias("node")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("household_id"), "household_size")


def customer_household_clusters(spark, source_dir):
    return households(open_source(spark, source_dir).table("customers"))


# Equivalent SQL (DuckDB dialect): label propagation to a fixed point ---------

CUSTOMER_HOUSEHOLD_CLUSTERS_SQL = r"""
WITH RECURSIVE ph AS (
  SELECT customer_id, CASE WHEN length(d) > 11 AND d LIKE '55%' THEN substr(d, 3) ELSE d END AS phone
  FROM (SELECT customer_id, regexp_replace(p, '[^0-9]', '', 'g') AS d
        FROM customers, LATERAL (SELECT unnest([home_phone, mobile_phone]) AS p)
        WHERE customer_id <> 99999999999 AND p IS NOT NULL)
),
ed AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM ph a JOIN ph b ON a.phone = b.phone
       WHERE a.phone <> '' AND a.customer_id <> b.customer_id),
reach(node, label) AS (
  SELECT customer_id, customer_id FROM customers WHERE customer_id <> 99999999999
  UNION
  SELECT ed.b, reach.label FROM reach JOIN ed ON ed.a = reach.node
),
lab AS (SELECT node, MIN(label) AS household_id FROM reach GROUP BY node)
SELECT node AS customer_id, household_id, COUNT(*) OVER (PARTITION BY household_id) AS household_size FROM lab
"""
