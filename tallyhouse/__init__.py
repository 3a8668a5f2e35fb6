"""tallyhouse: a retail sales warehouse built on PySpark.

The package reads a retail chain's normalised operational tables (stores, staff,
customers, catalogue, purchases and sale lines), builds a star-schema warehouse
with a multi-grain sales fact, checks it before publishing, and answers
management and analytical reports over it.  Every job is a Spark DataFrame
plan: scans, joins, aggregations and windows that Catalyst optimises and that
scale out with the cluster.
"""

from tallyhouse.config import Calendar, WALK_IN_CUSTOMER_ID

__all__ = ["Calendar", "WALK_IN_CUSTOMER_ID"]
