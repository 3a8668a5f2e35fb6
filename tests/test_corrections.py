"""Corrections of sale lines applied to the stored fact.  Rows are made up for the test unless read from the test tables."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from tallyhouse.plans import corrections as C
from tallyhouse.plans.facts import fact_sales
from tallyhouse.schemas import SOURCE_SCHEMAS
from tests.oracle import assert_same_bag, rows_of

T = dt.datetime


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, scratch, sf):
    src = f"{data_root}/{sf}"
    assert_same_bag(C.apply_sale_corrections(spark, src, scratch), src, C.APPLY_SALE_CORRECTIONS_SQL)


@pytest.fixture(scope="module")
def small(spark):
    draw = random.Random(8)
    lines = [(n, draw.randint(1, 4), draw.randint(1, 3), draw.randint(1, 3), T(2024, 1, draw.randint(1, 5)), D(draw.randint(1, 5)), D("1.005"))
             for n in range(40)]
    lines += [(100, 9, 1, 1, T(2024, 1, 1), None, D(1)), (101, 9, 1, 1, T(2024, 2, 1), D(1), None), (102, 8, 3, 3, T(2025, 2, 1), D(1), D(7))]
    fixes = [(k, draw.randint(0, 45), draw.random() < 0.3, None, None) for k in range(30)]
    fixes = [f if f[2] else (*f[:3], draw.choice([None, D(-1), D(9)]), draw.choice([None, D("0.0001"), D(3)])) for f in fixes]
    fixes += [(40, 101, True, None, None), (41, 101, False, D(5), D(5)), (42, 102, True, None, None), (43, 100, False, D(2), None)]
    return (spark.createDataFrame(lines, SOURCE_SCHEMAS["sale_records"]), spark.createDataFrame(fixes, SOURCE_SCHEMAS["sale_corrections"]),
            spark.createDataFrame([(1,), (2,)], "product_id long"), spark.createDataFrame([(1, 10), (2, 10), (3, 30)], "employee_id long, store_id long"))


def in_order(df):
    return sorted(rows_of(df), key=repr)


def test_any_split_into_batches_and_a_restart_give_the_same_fact(spark, small, scratch, monkeypatch):
    lines, fixes, products, employees = small
    want = in_order(fact_sales(C.corrected(lines, fixes), products, employees))
    assert not any(r[5] in ("8",) for r in want) and any(r[5] == "9" and r[4] == 20240101 for r in want)
    write = C.write_batch

    def stops_at_the_end(df, root, table, batch):
        if (table, batch) == ("latest", 2):
            raise RuntimeError("stopped")
        write(df, root, table, batch)

    for name, cuts in (("one", []), ("three", [11, 41])):
        root = f"{scratch}/{name}"
        C.start_fact(lines, root)
        parts = [fixes.where(f"correction_id > {low} and correction_id <= {high}") for low, high in zip([-1, *cuts], [*cuts, 99])]
        for number, part in enumerate(parts, 1):
            if number == 2:
                with monkeypatch.context() as patched, pytest.raises(RuntimeError):
                    patched.setattr(C, "write_batch", stops_at_the_end)
                    C.apply_corrections(part, root, number)
            C.apply_corrections(part, root, number)
            C.apply_corrections(part, root, number)
        assert in_order(C.current_fact(spark, root, products, employees)) == want
