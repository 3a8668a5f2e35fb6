"""Store hierarchy and households: equivalent SQL and brute-force checks."""

import pytest

from tallyhouse.operators.graph import connected_components, resolve_chains
from tallyhouse.plans import hierarchy as H
from tallyhouse.plans import households as HH
from tests.oracle import assert_same_bag


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_hierarchy_against_sql(spark, data_root, sf):
    src = f"{data_root}/{sf}"
    assert_same_bag(H.store_hierarchy_roots(spark, src), src, H.STORE_HIERARCHY_ROOTS_SQL)
    assert_same_bag(H.store_hierarchy_sales_rollup(spark, src), src, H.STORE_HIERARCHY_SALES_ROLLUP_SQL)


def test_resolve_chains_all_kinds(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10)]
    df = spark.createDataFrame(rows, "node long, parent long")
    got = {r["node"]: (r["kind"], r["end"], r["depth"]) for r in resolve_chains(df).collect()}
    assert got == {
        1: ("root", 1, 0), 2: ("ok", 1, 1), 3: ("ok", 1, 2), 4: ("ok", 1, 3),
        5: ("dangling", 5, 0), 6: ("dangling", 5, 1),
        7: ("cycle", None, None), 8: ("cycle", None, None), 9: ("cycle", None, None), 10: ("cycle", None, None),
    }


def test_long_chain_resolves(spark):
    n = 300
    rows = [(1, None)] + [(i, i - 1) for i in range(2, n + 1)]
    got = {r["node"]: r["depth"] for r in resolve_chains(spark.createDataFrame(rows, "node long, parent long")).collect()}
    assert got[n] == n - 1 and got[1] == 0


def test_components_on_a_path_and_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, 101), (100, 102), (103, 102)]
    nodes = sorted({x for e in edges for x in e} | {500})
    lab = connected_components(spark.createDataFrame([(x,) for x in nodes], "node long"),
                               spark.createDataFrame(edges, "a long, b long"))
    got = {r["node"]: r["label"] for r in lab.collect()}
    assert all(got[i] == 10 for i in range(10, 61))
    assert {got[i] for i in (100, 101, 102, 103)} == {100}
    assert got[500] == 500


@pytest.mark.parametrize("n", [24, 3000])
def test_components_of_a_chain_whose_ids_lie_badly(spark, n):
    ids = [1, *range(n, 1, -1)]
    lab = connected_components(spark.range(1, n + 1).withColumnRenamed("id", "node"),
                               spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert [tuple(r) for r in lab.groupBy("label").count().collect()] == [(1, n)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_households_against_sql(spark, data_root, sf):
    src = f"{data_root}/{sf}"
    assert_same_bag(HH.customer_household_clusters(spark, src), src, HH.CUSTOMER_HOUSEHOLD_CLUSTERS_SQL)
