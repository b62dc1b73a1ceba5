"""Models checked on held-out data and for stable, well-formed output."""

from dataclasses import replace

from pyspark.sql import functions as F

from orderdesk.plans import models
from orderdesk.sources.tables import OrderTables


def _tables(spark, folder):
    return OrderTables.read(spark, folder)


def test_segments_are_stable_and_cover_customers(spark, small_folder):
    tables = _tables(spark, small_folder)
    first = {r.customer_id: r.segment for r in models.customer_segmentation(tables).collect()}
    again = {r.customer_id: r.segment for r in models.customer_segmentation(tables).collect()}
    assert first == again
    customers = tables.purchase_orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    assert set(first) <= {r.customer_id for r in customers.collect()}
    assert set(first.values()) == set(range(models.SEGMENTS))


def test_forecast_beats_the_history_mean_on_held_out_weeks(spark, small_folder):
    tables = _tables(spark, small_folder)
    days = models.daily_values(tables)
    last = days.agg(F.max("day")).first()[0]
    cut = F.date_sub(F.lit(last), models.HORIZON_DAYS)
    history = days.where(F.col("day") <= cut)
    actual = {r.day: r.value for r in days.where(F.col("day") > cut).collect()}
    forecast = {r.day: r.forecast_value for r in models.order_value_forecast(tables, history=history).collect()}
    assert set(forecast) == set(actual)
    # Compared on log scale, where one very large order does not decide the result.
    import math
    mean_log = history.agg(F.avg(F.log1p("value"))).first()[0]
    err_model = sum(abs(math.log1p(forecast[d]) - math.log1p(actual[d])) for d in actual) / len(actual)
    err_mean = sum(abs(mean_log - math.log1p(actual[d])) for d in actual) / len(actual)
    assert err_model <= err_mean * 1.05


def test_shortfall_model_is_calibrated_on_held_out_items(spark, small_folder):
    scored = models.delivery_shortfall_model(_tables(spark, small_folder), holdout=0.2)
    held = scored.where("held_out")
    stats = held.agg(F.avg(F.col("shortfall").cast("double")).alias("rate"),
                     F.avg("shortfall_probability").alias("mean_p"), F.count(F.lit(1)).alias("n")).first()
    assert stats.n > 100
    assert abs(stats.rate - stats.mean_p) < 0.05
    assert scored.where((F.col("shortfall_probability") < 0) | (F.col("shortfall_probability") > 1)).count() == 0


def test_shortfall_model_beats_the_base_rate_on_held_out_items(spark, small_folder):
    # Invented items: two products are mostly delivered short, two mostly in full.
    items = spark.range(2000).select(
        "id", (F.col("id") % 300).alias("order_id"), F.lit("2.5").cast("decimal(18,4)").alias("price_per_unit"),
        F.lit(3).alias("quantity"), F.concat(F.lit("product "), F.col("id") % 4).alias("product"))
    short = (F.col("id") % 4 < 2) != (F.pmod(F.xxhash64("id"), F.lit(10)) == 0)
    deliveries = items.select("id", F.col("id").alias("order_item_id"), F.when(short, 1).otherwise(3).alias("delivered_quantity"))
    orders = spark.range(300).select("id", F.lit("2021-03-01T10:00:00Z").alias("created_at"), F.lit("PO").alias("order_name"),
                                     F.concat(F.lit("c"), F.col("id") % 50).alias("customer_id"))
    tables = replace(_tables(spark, small_folder), purchase_orders=orders, order_items=items, deliveries=deliveries)
    scored = models.delivery_shortfall_model(tables, holdout=0.2)
    rate = scored.where("not held_out").agg(F.avg(F.col("shortfall").cast("double"))).first()[0]

    def log_loss(p):
        return F.avg(-F.log(F.when(F.col("shortfall"), p).otherwise(1 - p)))

    loss = scored.where("held_out").agg(log_loss(F.col("shortfall_probability")).alias("model"),
                                        log_loss(F.lit(rate)).alias("base")).first()
    assert loss.model < 0.8 * loss.base


def test_shortfall_model_trains_on_every_item_by_default(spark, small_folder):
    scored = models.delivery_shortfall_model(_tables(spark, small_folder))
    assert scored.where("held_out").count() == 0
    assert scored.count() == models.shortfall_examples(_tables(spark, small_folder)).count()


def test_fits_read_stored_examples_in_pieces_that_follow_the_cores(spark):
    examples = spark.range(0, 5000, 1, 100).withColumnRenamed("id", "item_id")
    kept = models.stored_examples(examples)
    assert kept.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert sorted(r.item_id for r in kept.collect()) == list(range(5000))
