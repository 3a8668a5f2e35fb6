"""Data-quality jobs against equivalent SQL."""

import datetime as dt

import pytest

from tallyhouse.operators.ranking import assign_identity, count_beyond
from tallyhouse.plans import quality as Q
from tallyhouse.sources import open_source
from tests.oracle import assert_same_bag

CASES = [
    (Q.legacy_customer_reconciliation, Q.LEGACY_RECONCILIATION_SQL),
    (Q.late_arriving_sales, Q.LATE_ARRIVING_SALES_SQL),
    (Q.parse_employee_dates, Q.PARSE_EMPLOYEE_DATES_SQL),
    (Q.sales_after_employee_exit, Q.SALES_AFTER_EMPLOYEE_EXIT_SQL),
    (Q.calendar_coverage, Q.CALENDAR_COVERAGE_SQL),
    (Q.assign_sale_line_numbers, Q.ASSIGN_SALE_LINE_NUMBERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quality_against_sql(spark, data_root, fn, sql, sf):
    src = f"{data_root}/{sf}"
    assert_same_bag(fn(spark, src), src, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_validate_sale_records(spark, data_root, sf, scratch):
    src = f"{data_root}/{sf}"
    out = Q.validate_sale_records(spark, src, target=f"{scratch}/v")
    assert_same_bag(out, src, Q.VALIDATE_SALE_RECORDS_SQL)
    total = sum(r["lines"] for r in out.collect())
    assert total == spark.read.parquet(f"{src}/sale_records.parquet").count()
    again = Q.validate_sale_records(spark, src, target=f"{scratch}/v")
    assert sum(r["lines"] for r in again.collect()) == total


def test_parse_mdy_never_reads_day_first(spark):
    df = spark.createDataFrame([("3/7/2001",), ("03/07/2001",), ("13/05/2001",), ("2/30/2001",),
                                ("2/29/2000",), ("3/7/01",), (None,)], "t string")
    from tallyhouse.functions import parse_mdy
    got = [r[0] for r in df.select(parse_mdy("t")).collect()]
    assert got == [dt.date(2001, 3, 7), dt.date(2001, 3, 7), None, None, dt.date(2000, 2, 29), None, None]


def test_count_beyond_matches_brute_force(spark):
    rows = [(g, v) for g in ("a", "b") for v in [5, 3, 3, None, 9, 1, 3, 7] * 3]
    df = spark.createDataFrame(rows, "g string, v long")
    got = count_beyond(df, "v", ["g"], "below", buckets=3).collect()
    for r in got:
        want = None if r["v"] is None else sum(1 for g, v in rows if g == r["g"] and v is not None and v < r["v"])
        assert r["n_beyond"] == want
    up = count_beyond(df, "v", (), "above", buckets=4).collect()
    for r in up:
        want = None if r["v"] is None else sum(1 for _, v in rows if v is not None and v > r["v"])
        assert r["n_beyond"] == want


def test_assign_identity_start_and_step(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(200)], "id long, t long").repartition(7)
    got = assign_identity(df, ["t", "id"], start=10, step=5).collect()
    order = sorted(((r["t"], r["id"]) for r in got))
    pos = {k: i for i, k in enumerate(order)}
    for r in got:
        assert r["line_no"] == 10 + pos[(r["t"], r["id"])] * 5


def test_validated_lines_are_grouped_once_and_stored(spark, sf0001):
    src = open_source(spark, sf0001)
    accepted, quarantined = Q.split_sale_records(*[src.table(t) for t in ("sale_records", "customers", "products", "employees")])
    for part in (accepted, quarantined):
        assert part.inputFiles() and all("counted-lines" in file for file in part.inputFiles())
