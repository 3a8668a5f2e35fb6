"""Forecast, segments and category suggestions: held-out accuracy and
invariants."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.operators.lines import sale_lines
from tallyhouse.plans import modeling as M
from tallyhouse.sources import open_source


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, data_root):
    src = open_source(spark, f"{data_root}/sf0.1")
    daily = M.daily_store_visits(sale_lines(src.table("sale_records"), ["employee_id", "sold_at"]),
                                 src.table("employees")).cache()
    end = M.history_end(daily)
    cutoff = end - dt.timedelta(days=28)
    fc = M.forecast_visits(daily.where(F.col("day") <= cutoff), cutoff, horizon=28)
    actual = daily.where((F.col("day") > cutoff) & (F.col("day") <= end))
    scored = fc.join(actual.withColumnRenamed("day", "forecast_date"), ["store_id", "forecast_date"], "left").fillna(0, ["visits"])
    flat = daily.where(F.col("day") <= cutoff).groupBy("store_id").agg((F.sum("visits") / F.countDistinct("day")).alias("flat"))
    scored = scored.join(flat, "store_id", "left").fillna(0.0, ["flat"])
    err = scored.agg(F.avg(F.abs(F.col("forecast_visits") - F.col("visits"))).alias("m"),
                     F.avg(F.abs(F.col("flat") - F.col("visits"))).alias("f")).first()
    assert err["m"] <= err["f"], err
    stores = daily.select("store_id").distinct().count()
    assert fc.count() == fc.select("store_id").distinct().count() * 28 <= stores * 28


def test_forecast_query_shape(spark, sf001):
    out = M.forecast_store_daily_visits(spark, sf001)
    rows = out.collect()
    assert rows and all(r["forecast_visits"] >= 0 for r in rows)
    days = sorted({r["forecast_date"] for r in rows})
    assert len(days) == 28 and days[0] == rows[0]["history_end"] + dt.timedelta(days=1)


def test_segments_cover_identified_customers(spark, sf001):
    out = M.customer_segments(spark, sf001, k=4)
    rows = out.collect()
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids)) and 99999999999 not in ids
    want = spark.read.parquet(f"{sf001}/sale_records.parquet").where("customer_id <> 99999999999").select(
        "customer_id").distinct().count()
    assert len(ids) == want
    assert {r["segment"] for r in rows} <= set(range(4))
    again = {r["customer_id"]: r["segment"] for r in M.customer_segments(spark, sf001, k=4).collect()}
    assert again == {r["customer_id"]: r["segment"] for r in rows}


def test_category_suggestions_learn_from_names(spark):
    # Made-up catalogue whose names describe the category.
    words = {1: "arroz feijao", 2: "suco refrigerante", 3: "liquidificador fogao", 6: "camisa calca"}
    rows, pid = [], 1
    for cat, w in words.items():
        for i in range(30):
            rows.append((pid, cat, f"{w.split()[i % 2]} modelo {i}"))
            pid += 1
    held = [(900 + i, 9, f"{w.split()[0]} novo") for i, w in enumerate(words.values())]
    products = spark.createDataFrame(rows + held, "product_id long, category_id long, product_name string")
    cats = spark.createDataFrame([(c, f"c{c}") for c in (1, 2, 3, 6, 9)], "category_id long, category_name string")
    got = {r["product_id"]: r["suggested_category_id"] for r in M.suggest_categories(products, cats).collect()}
    assert got == {900: 1, 901: 2, 902: 3, 903: 6}


def test_category_suggestions_on_tables(spark, sf001):
    out = M.predict_product_category(spark, sf001).collect()
    products = spark.read.parquet(f"{sf001}/products.parquet")
    unmapped = products.where(~F.col("category_id").between(1, 8)).count()
    assert len(out) == unmapped
    assert all(1 <= r["suggested_category_id"] <= 8 and 0 < r["confidence"] <= 1 for r in out)


def test_segments_are_fitted_on_stored_features(spark, sf0001):
    assert any("customer-features" in file for file in M.customer_segments(spark, sf0001).inputFiles())
