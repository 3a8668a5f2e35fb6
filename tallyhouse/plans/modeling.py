"""Forecasts, customer segments and category suggestions.

Daily counts and customer features are aggregated by Spark; the models are
Spark ML estimators (distributed k-means and naive Bayes) or plain column
arithmetic, so nothing is pulled to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import work_root
from tallyhouse.functions import fold_name, line_amount, product_type, sale_day
from tallyhouse.operators.lines import identified, place_at_store, sale_lines
from tallyhouse.sources import open_source
from tallyhouse.sources.sinks import store_once


# Store visit forecast ------------------------------------------------------

def daily_store_visits(lines: DataFrame, employees: DataFrame) -> DataFrame:
    per_emp = lines.groupBy("employee_id", sale_day("sold_at").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    return place_at_store(per_emp, employees).groupBy("store_id", "day").agg(F.sum("_n").alias("visits"))


def history_end(daily: DataFrame, min_share: float = 0.5) -> dt.date:
    """Last day whose chain-wide line count reaches `min_share` of the median
    day, so a few straggler lines after the real end are not taken as the
    start of a quiet period."""
    totals = daily.groupBy("day").agg(F.sum("visits").alias("n"))
    median = totals.select(F.percentile_approx("n", 0.5)).scalar()
    return totals.where(F.col("n") >= F.lit(min_share) * median).agg(F.max("day")).first()[0]


def forecast_visits(daily: DataFrame, end: dt.date, horizon: int = 28, weeks: int = 52,
                    level_days: int = 182) -> DataFrame:
    """Per store and future day: recent level x weekday profile.

    level = mean daily lines over the last `level_days` days up to `end`;
    the weekday factor = mean lines on that weekday over the last `weeks`
    weeks divided by the mean day over the same weeks (days without lines
    count as zero).  Store-level daily counts are small and noisy, so long
    windows are the default; on held-out weeks they beat a flat mean."""
    end_col = F.lit(end)
    span = 7 * weeks
    recent = daily.where((F.col("day") > F.date_sub(end_col, span)) & (F.col("day") <= end_col))
    level = recent.where(F.col("day") > F.date_sub(end_col, level_days)).groupBy("store_id").agg(
        (F.sum("visits") / F.lit(level_days)).alias("level"))
    mean_day = recent.groupBy("store_id").agg((F.sum("visits") / F.lit(span)).alias("mean_day"))
    by_weekday = recent.groupBy("store_id", F.dayofweek("day").alias("dow")).agg(
        (F.sum("visits") / F.lit(weeks)).alias("dow_mean"))
    stores = mean_day.join(level, "store_id", "left")
    future = stores.select("store_id", "level", "mean_day", F.explode(
        F.sequence(F.date_add(end_col, 1), F.date_add(end_col, horizon))).alias("forecast_date"))
    future = future.withColumn("dow", F.dayofweek("forecast_date")).join(by_weekday, ["store_id", "dow"], "left")
    factor = F.when(F.col("mean_day") > 0, F.coalesce(F.col("dow_mean"), F.lit(0.0)) / F.col("mean_day")).otherwise(1.0)
    return future.select(
        "store_id", "forecast_date", (F.weekday("forecast_date") + 1).cast("int").alias("weekday"),
        (F.coalesce(F.col("level"), F.lit(0.0)) * factor).cast("double").alias("forecast_visits"),
        F.lit(end).alias("history_end"))


def forecast_store_daily_visits(spark, source_dir, horizon: int = 28):
    src = open_source(spark, source_dir)
    daily = daily_store_visits(sale_lines(src.table("sale_records"), ["employee_id", "sold_at"]), src.table("employees"))
    return forecast_visits(daily, history_end(daily), horizon)


# Customer segments ---------------------------------------------------------

SEGMENT_FEATURES = ["recency_days", "frequency", "log_monetary", "food_share", "appliance_share", "apparel_share"]


def customer_features(lines: DataFrame, products: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency, spend and product-type shares per identified customer."""
    people = store_once(identified(lines), "identified-lines")
    day = sale_day("sold_at")
    base = people.groupBy("customer_id").agg(
        F.max(day).alias("last_day"), F.count_distinct(day).alias("frequency"),
        F.sum(line_amount()).alias("_spend"))
    work_root(lines.sparkSession)
    base = base.checkpoint(eager=True)  # one row per customer, read twice
    as_of_col = F.lit(as_of) if as_of else F.date_add(base.select(F.max("last_day")).scalar(), 1)
    typed = products.select("product_id", product_type("category_id").alias("type_id"))
    mix = people.groupBy("customer_id", "product_id").agg(F.sum(line_amount()).alias("_a")).join(
        typed, "product_id", "left").groupBy("customer_id").agg(
        *[F.sum(F.when(F.col("type_id") == t, F.col("_a"))).alias(f"_t{t}") for t in (1, 2, 3)])
    feats = base.join(mix, "customer_id", "left")
    typed_total = sum(F.coalesce(F.col(f"_t{t}"), F.lit(0)) for t in (1, 2, 3))

    def share(t):
        return F.when(typed_total > 0, F.coalesce(F.col(f"_t{t}"), F.lit(0)) / typed_total).otherwise(0.0).cast("double")

    return feats.select(
        "customer_id", F.datediff(as_of_col, F.col("last_day")).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("double").alias("monetary"),
        F.log1p(F.greatest(F.coalesce(F.col("_spend"), F.lit(0)).cast("double"), F.lit(0.0))).alias("log_monetary"),
        share(1).alias("food_share"), share(2).alias("appliance_share"), share(3).alias("apparel_share"))


def segment_customers(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ])
    features = store_once(features, "customer-features")  # read by every step of the fit
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary",
        "food_share", "appliance_share", "apparel_share")


def customer_segments(spark, source_dir, k: int = 5):
    src = open_source(spark, source_dir)
    lines = sale_lines(src.table("sale_records"), ["customer_id", "product_id", "sold_at", "quantity", "unit_price"])
    return segment_customers(customer_features(lines, src.table("products")), k)


# Category suggestions --------------------------------------------------------

def category_classifier(labelled: DataFrame):
    """Naive Bayes over the words of the normalised product name."""
    labels = StringIndexer(inputCol="_category", outputCol="_label", handleInvalid="keep").fit(labelled)
    pipeline = Pipeline(stages=[
        labels,
        RegexTokenizer(inputCol="_name", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 18),
        IDF(inputCol="_tf", outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=1.0),
        IndexToString(inputCol="prediction", outputCol="_suggested", labels=labels.labels),
    ])
    return pipeline.fit(labelled)


def suggest_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Learn from products whose category exists and maps to a type; suggest
    a category for the others (missing, unknown or typeless categories)."""
    named = products.withColumn("_name", F.coalesce(fold_name("product_name"), F.lit("")))
    valid = categories.select("category_id").where(product_type("category_id").isNotNull())
    named = named.withColumn("_category", F.col("category_id").cast("string"))
    known = named.join(valid, "category_id", "left_semi")
    unknown = named.join(valid, "category_id", "left_anti").withColumn("_category", F.lit(None).cast("string"))
    model = category_classifier(known)
    scored = model.transform(unknown)
    return scored.select(
        "product_id", "product_name", "category_id",
        F.col("_suggested").cast("bigint").alias("suggested_category_id"),
        F.array_max(vector_to_array("probability")).alias("confidence"))


def predict_product_category(spark, source_dir):
    src = open_source(spark, source_dir)
    return suggest_categories(src.table("products"), src.table("categories"))
