"""Commission, stock costing and pseudonyms: rows made up for these tests, worked out by hand."""

import datetime as dt
import hashlib
import hmac
from decimal import Decimal as D

import pytest

from tallyhouse.plans import costing, privacy, staff
from tallyhouse.schemas import SOURCE_SCHEMAS
from tests.oracle import assert_same_bag

T = dt.datetime
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def table(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def sale(n, at, quantity, price, product=1, employee=1, customer=5):
    return (n, customer, product, employee, at, quantity and D(quantity), price and D(price))


def by_key(df):
    return {tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}


@pytest.mark.parametrize("query,sql", [
    (staff.employee_sales_commission, staff.EMPLOYEE_SALES_COMMISSION_SQL),
    (costing.monthly_gross_profit, costing.MONTHLY_GROSS_PROFIT_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, query, sql, sf):
    assert_same_bag(query(spark, f"{data_root}/{sf}"), f"{data_root}/{sf}", sql)


def test_commission_follows_the_role_in_force(spark):
    roles = table(spark, "employee_roles", [
        (1, 1, D(1), D("0.10"), T(2024, 1, 10)), (1, 2, D(1), D("0.20"), T(2024, 1, 20, 12)), (1, 3, D(1), D("0.05"), T(2024, 1, 20, 12)),
        (3, 1, D(1), D("0.50"), T(2025, 1, 1))])
    lines = table(spark, "sale_records", [
        sale(1, T(2024, 1, 9, 23, 59), "1", "100"),  # before the first role
        sale(2, T(2024, 1, 10), "1", "100"),  # from its very start
        sale(3, T(2024, 1, 20, 11, 59), "1", "100"), sale(4, T(2024, 1, 20, 12), "1", "100"),  # the better of two roles
        sale(5, T(2024, 2, 1), "-1", "100"), sale(6, T(2024, 2, 2), None, "100"), sale(7, T(2024, 2, 3), "1", "0.125"),
        sale(8, T(2024, 1, 1), None, "1", employee=2), sale(9, T(2024, 1, 1), "1", "1.005", employee=3)])
    assert by_key(staff.sales_commission(lines, roles)) == {
        (1, JAN): (4, D("400.00"), D("40.00")), (1, FEB): (3, D("-99.88"), D("-19.98")),
        (2, JAN): (1, D("0.00"), D("0.00")), (3, JAN): (1, D("1.01"), D("0.00"))}


def test_oldest_stock_is_sold_first(spark):
    purchases = table(spark, "purchases", [
        (3, 1, 1, None, D(5), D("9.00")),  # undated stock comes last
        (2, 1, 1, T(2024, 3, 1), D(10), D("2.00")), (1, 1, 1, T(2024, 1, 1), D(10), D("1.00")), (1, 1, 1, T(2024, 1, 1), D(10), D("1.00")),
        (4, 1, 1, T(2023, 1, 1), D(-3), D("7.00")), (5, 1, 1, T(2023, 1, 1), D(3), None)])
    lines = table(spark, "sale_records", [
        sale(1, T(2024, 1, 5), "12", "3"), sale(2, T(2024, 2, 5), "-4", "3"), sale(3, T(2024, 3, 5), "20", "3"),
        sale(4, T(2024, 3, 6), "1", None),
        sale(5, T(2024, 1, 5), "-2", "1", product=2), sale(6, T(2024, 2, 5), "3", "1", product=2)])  # never bought
    assert by_key(costing.gross_profit(lines, purchases)) == {
        (1, JAN): (12, D("36.00"), D("14.00"), 0, D("22.00")),
        (1, FEB): (-4, D("-12.00"), D("-6.00"), 0, D("-6.00")),  # two units at 2.00 and two at 1.00 come back
        (1, MAR): (20, D("60.00"), D("67.00"), 3, D("-7.00")),
        (2, JAN): (-2, D("-2.00"), D("0.00"), 0, D("-2.00")), (2, FEB): (3, D("3.00"), D("0.00"), 1, D("3.00"))}


def test_one_busy_hour_of_purchases(spark):
    purchases = table(spark, "purchases", [(k, 1, 1, T(2024, 1, 1, 8, k % 60), D(2), D(k)) for k in range(1, 60)])
    lines = table(spark, "sale_records", [sale(1, T(2024, 1, 1), "5", "1"), sale(2, T(2024, 2, 1), "200", "1")])
    found = by_key(costing.gross_profit(lines, purchases))
    assert found[1, JAN][2:4] == (D(1 + 1 + 2 + 2 + 3), 0) and found[1, FEB][2:4] == (D(59 * 60 - 9), 87)


def test_tokens_need_the_secret(spark):
    lines = table(spark, "sale_records", [sale(1, T(2024, 1, 1), "1", "1"), sale(2, T(2024, 1, 1), "1", "1"),
                                          sale(3, T(2024, 1, 1), "1", "1", customer=99999999999)])
    found = privacy.pseudonymise(lines, "made-up secret")
    assert found.columns == ["sale_id", "customer_token", "product_id", "employee_id", "sold_at", "quantity", "unit_price"]
    tokens = {r.sale_id: r.customer_token for r in found.collect()}
    assert tokens[1] == tokens[2] == hmac.new(b"made-up secret", b"5", hashlib.sha256).hexdigest() != tokens[3]
    plan = found._jdf.queryExecution().toString().lower()
    assert "made-up" not in plan and bytes(b ^ 0x36 for b in b"made-up").hex() not in plan and str([b ^ 0x36 for b in b"made-"])[1:-1] not in plan
    with pytest.raises(ValueError):
        privacy.pseudonymise(lines, "")


def test_a_run_without_a_secret_draws_its_own(spark, sf0001):
    first, second = (privacy.pseudonymise_sales(spark, sf0001) for _ in range(2))
    assert first.count() == first.select("sale_id").distinct().count() > 0
    assert first.select("customer_token").intersect(second.select("customer_token")).isEmpty()
