"""A five-sale fixture, built here, covering rounding, ties, a sale outside
the calendar, a sale not at midnight, a legacy-only customer and an unmapped
category.  All rows are made up for the test; expected values are worked out
by hand."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from tallyhouse.plans import reports
from tallyhouse.schemas import SOURCE_SCHEMAS

A, B, C, DD = 11111111111, 22222222222, 3333333333, 44444444444
AS_OF = dt.date(2024, 1, 1)
T = dt.datetime
ADDR1 = "North, Alder, Centre, Main St "
ADDR2 = "South, Birch, Port, Dock Rd Unit 2"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    emp = lambda i, s: (i, s, 1, f"Employee {i}", "1/2/1990", f"{i:011d}", f"ID{i}", "Active", "3/4/2020", None)
    tables = {
        "states": [("N1", "North"), ("S1", "South")],
        "cities": [(1, "N1", "Alder"), (1, "S1", "Birch")],
        "addresses": [(1, "N1", 1, "Main St", "10", None, None, "Centre", "00000-000"),
                      (2, "S1", 1, "Dock Rd", "S/N", "Unit 2", None, "Port", "11111111")],
        "stores": [(1, 1, None, "11.111.111/0001-11", "SR1"), (2, 2, 1, "22.222.222/0001-22", None)],
        "employees": [emp(1, 1), emp(2, 2), emp(3, 2)],
        "customers": [(A, "Ana", "(11) 1111-1111", None), (B, "Bia", "2222", None), (C, "Caio", "3333", None)],
        "legacy_customers": [(A, "ANA OLD"), (DD, "Davi")],
        "categories": [(1, "Staples"), (5, "Discs"), (8, "Kids"), (9, "Garden")],
        "products": [(100, 1, "Rice"), (101, 1, "Beans"), (200, 5, "Disc"), (300, 8, "Shirt"), (900, 9, "Hose")],
        "sale_records": [
            (1, A, 100, 1, T(2023, 3, 1), D("1"), D("1.0050")),
            (2, A, 101, 1, T(2023, 3, 1), D("1"), D("2.0050")),
            (3, B, 200, 2, T(2023, 2, 1), D("2"), D("10.0000")),
            (4, B, 200, 2, T(2023, 6, 15, 14, 30), D("1"), D("10.0000")),
            (5, C, 200, 1, T(2022, 12, 31), D("3"), D("5.0000")),
            (4, B, 200, 2, T(2023, 6, 15, 14, 30), D("1"), D("10.0000")),  # a repeated line
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    for name in ("suppliers", "purchases"):
        spark.createDataFrame([], SOURCE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_report_1_rounds_per_product(spark, golden):
    got = {(r["type_id"], r["category_id"]): (r["total_quantity"], r["total_amount"])
           for r in reports.report_sales_by_type_category(spark, golden).collect()}
    assert got == {(1, 1): (2, D("3.02")), (2, 5): (6, D("45.00"))}


def test_report_2_both_modes(spark, golden):
    base = [(str(A), D("3.01")), (str(B), D("30.00")), (str(C), D("15.00"))]
    assert bag(reports.report_customer_spend(spark, golden)) == Counter(base)
    # By null pattern, C's last purchase (outside the calendar) is admitted too.
    assert bag(reports.report_customer_spend_by_nulls(spark, golden)) == Counter(base + [(str(C), D("15.00"))])


def test_report_3_both_modes(spark, golden):
    base = [(1, 1, ADDR1, D("18.01"), 5), (2, 2, ADDR2, D("30.00"), 3)]
    assert bag(reports.report_sales_by_employee_store(spark, golden)) == Counter(base)
    extra = [(None, 1, ADDR1, None, 1), (None, 2, ADDR2, None, 1)]
    assert bag(reports.report_sales_by_employee_store_by_nulls(spark, golden)) == Counter(base + extra)


def test_report_4_both_modes(spark, golden):
    day = [(ADDR1, 2, dt.date(2023, 3, 1)), (ADDR1, 1, None), (ADDR2, 1, dt.date(2023, 2, 1)),
           (ADDR2, 1, dt.date(2023, 6, 15))]
    assert bag(reports.report_visits_by_store_day(spark, golden)) == Counter(day)
    exact = day[:3] + [(ADDR2, 1, None)]
    assert bag(reports.report_visits_by_store_day_exact(spark, golden)) == Counter(exact)


def test_report_5_both_modes(spark, golden):
    day = [(dt.date(2023, 3, 1), D("1.01"), str(A), 306), (dt.date(2023, 3, 1), D("2.01"), str(A), 306),
           (dt.date(2023, 6, 15), D("10.00"), str(B), 200)]
    assert bag(reports.report_last_purchase_recency(spark, golden, as_of=AS_OF)) == Counter(day)
    assert bag(reports.report_last_purchase_recency_exact(spark, golden, as_of=AS_OF)) == Counter(day[:2])
