"""Models over the order history, trained with Spark ML.

* Customer segments: k-means over per-customer order count, value and
  delivery completeness, iterated until the centres stop moving.
* Daily value forecast: a regression of each day's ordered value on trend
  and weekday, projected over the coming weeks.
* Delivery shortfall: a logistic regression on product, customer, price
  and quantity, scoring how likely an item ends up delivered short.

Training data are aggregates or item rows derived by Spark; fitting runs as
distributed Spark ML jobs.  Splits and seeds are fixed, so reruns agree.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdesk.functions.money import AMOUNT
from orderdesk.operators.amounts import item_delivery_totals
from orderdesk.operators.orders import valid_orders
from orderdesk.operators.skew import lookup_join
from orderdesk.plans.summaries import order_totals
from orderdesk.session import job_folder, shared_folder
from orderdesk.sources.tables import OrderTables

#: Fixed seed for every randomised step.
SEED = 7
#: Number of customer segments.
SEGMENTS = 4
#: Days forecast after the last day of history.
HORIZON_DAYS = 28
#: Strengths of regularisation that the shortfall model chooses from.
REGULARISATION = (0.001, 0.01, 0.1)


def customer_features(tables: OrderTables) -> DataFrame:
    """Per customer: orders, exact value, delivered share and complete-order share."""
    complete = (F.col("item_count") > 0) & (F.col("short_items") == 0)
    per = (order_totals(tables).where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum("total_amount").cast(AMOUNT).alias("total_amount"),
                F.sum("delivered_amount").cast(AMOUNT).alias("delivered_amount"),
                F.avg(complete.cast("double")).alias("complete_share")))
    share = F.when(F.col("total_amount") > 0,
                   F.least(F.lit(2.0), F.col("delivered_amount").cast("double") / F.col("total_amount").cast("double")))
    return per.select("customer_id", "orders", "total_amount",
                      F.coalesce(share, F.lit(0.0)).alias("delivered_share"), "complete_share")


def customer_segmentation(tables: OrderTables, k: int = SEGMENTS) -> DataFrame:
    """Each customer's segment from k-means on scaled log order count, log value and completeness.

    Segments are numbered by their centre's mean value, 0 the smallest, so
    the numbering is stable from run to run.

    The features are checkpointed, so scaling, clustering and numbering do
    not total the orders again.
    """
    shared_folder(tables.purchase_orders.sparkSession)
    features = customer_features(tables).select(
        "*",
        F.log1p("orders").alias("_log_orders"),
        F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))).alias("_log_value")).checkpoint()
    assembler = VectorAssembler(inputCols=["_log_orders", "_log_value", "delivered_share", "complete_share"],
                                outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, maxIter=100, tol=1e-6, featuresCol="_features", predictionCol="_cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    clustered = model.transform(features)
    # One row per cluster: this window is small.
    order = (clustered.groupBy("_cluster").agg(F.avg("_log_value").alias("_centre_value"))
             .select("_cluster", (F.row_number().over(Window.orderBy("_centre_value", "_cluster")) - 1)
                     .alias("segment")))
    return (clustered.join(F.broadcast(order), "_cluster")
            .select("customer_id", "orders", "total_amount", "delivered_share", "complete_share",
                    F.col("segment").cast("int")))


def daily_values(tables: OrderTables) -> DataFrame:
    """Ordered value per UTC day of valid orders, with days without orders as 0."""
    per_day = (order_totals(tables).groupBy(F.to_date("created_at").alias("day"))
               .agg(F.sum("total_amount").cast("double").alias("value")))
    span = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(per_day, "day", "left").select("day", F.coalesce("value", F.lit(0.0)).alias("value"))


def _day_features(df: DataFrame, origin: DataFrame) -> DataFrame:
    """Trend (days since the first day) and weekday; ``origin`` is one row."""
    anchored = df.withColumn("_k", F.lit(1)).join(F.broadcast(origin.withColumn("_k", F.lit(1))), "_k").drop("_k")
    return (anchored
            .select("*", F.datediff("day", "_origin").cast("double").alias("_t"),
                    (F.dayofweek("day") - 1).alias("_weekday")))


def order_value_forecast(tables: OrderTables, horizon: int = HORIZON_DAYS,
                         history: DataFrame | None = None) -> DataFrame:
    """Forecast of daily ordered value for ``horizon`` days after the history ends.

    Fits log(1 + value) on a linear trend and weekday indicators, so one
    very large order moves the fit little; forecasts are transformed back.
    ``history`` defaults to :func:`daily_values`.
    """
    history = daily_values(tables) if history is None else history
    origin = history.agg(F.min("day").alias("_origin"), F.max("day").alias("_last"))
    train = _day_features(history, origin.select("_origin")).withColumn("_y", F.log1p(F.greatest("value", F.lit(0.0))))
    encoder = OneHotEncoder(inputCols=["_weekday"], outputCols=["_weekday_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["_t", "_weekday_vec"], outputCol="_features")
    regression = LinearRegression(featuresCol="_features", labelCol="_y", predictionCol="_pred",
                                  regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[encoder, assembler, regression]).fit(train)
    future = origin.select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("day"))
    scored = model.transform(_day_features(future, origin.select("_origin")))
    return scored.select("day", F.greatest(F.expm1("_pred"), F.lit(0.0)).alias("forecast_value"))


def shortfall_examples(tables: OrderTables) -> DataFrame:
    """Distinct items of valid orders with ``shortfall`` = delivered less than ordered."""
    items = item_delivery_totals(tables.order_items, tables.deliveries, extra=("product",))
    orders = valid_orders(tables.purchase_orders, columns=("customer_id",)).select(
        F.col("id").alias("order_id"), "customer_id")
    # One order may hold a large share of all items: salt it rather than shuffle it whole.
    with_orders = lookup_join(items, orders, "order_id", "inner", counts_from=tables.order_items.select("order_id"))
    return (with_orders
            .select("item_id", "order_id", "customer_id", "product", "price_per_unit", "quantity",
                    (F.col("delivered_quantity") < F.col("quantity")).cast("double").alias("shortfall")))


def _is_holdout(share: float, item_id: str = "item_id") -> F.Column:
    return F.pmod(F.xxhash64(item_id), F.lit(1000)) < int(share * 1000)


def stored_examples(examples: DataFrame) -> DataFrame:
    """``examples`` written once and read in a few large pieces, for fitting many times.

    Every step of a fit shuffles one gradient for each piece, so the pieces
    follow the cluster's cores and not the number of examples.
    """
    spark = examples.sparkSession
    path = job_folder(spark, "shortfall_examples", fresh=True)
    examples.write.parquet(path)
    return spark.read.schema(examples.schema).parquet(path).coalesce(2 * spark.sparkContext.defaultParallelism)


def delivery_shortfall_model(tables: OrderTables, holdout: float = 0.0) -> DataFrame:
    """Every item's estimated probability of ending up delivered short.

    Trained on every item by default.  With ``holdout`` > 0 a fixed,
    hash-selected share of items is kept out of training and marked
    ``held_out``, so the model can be checked on items it never saw; all
    items are scored either way.  How strongly rare products and customers
    are drawn to the overall rate is chosen on a fifth of the training items,
    picked by a hash of their id.
    """
    examples = stored_examples(shortfall_examples(tables)).select(
        "*",
        F.coalesce("product", F.lit("")).alias("_product"),
        F.coalesce("customer_id", F.lit("")).alias("_customer"),
        F.log1p(F.greatest(F.coalesce(F.col("price_per_unit").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("_price"),
        F.log1p(F.greatest(F.col("quantity").cast("double"), F.lit(0.0))).alias("_quantity"),
        _is_holdout(holdout).alias("held_out"))
    hasher = FeatureHasher(inputCols=["_product", "_customer", "_price", "_quantity"], outputCol="_features",
                           categoricalCols=["_product", "_customer"], numFeatures=1 << 16)
    logistic = LogisticRegression(featuresCol="_features", labelCol="shortfall", maxIter=50,
                                  standardization=False, probabilityCol="_probability")
    evaluator = MulticlassClassificationEvaluator(labelCol="shortfall", probabilityCol="_probability", metricName="logLoss")
    hashed = hasher.transform(examples)
    known = hashed.where(~F.col("held_out"))
    checked = F.pmod(F.xxhash64("item_id", F.lit(SEED)), F.lit(5)) == 0

    def loss(strength: float) -> float:
        model = logistic.fit(known.where(~checked), {logistic.regParam: strength})
        return evaluator.evaluate(model.transform(known.where(checked)))

    best = min(REGULARISATION, key=loss)
    scored = logistic.fit(known, {logistic.regParam: best}).transform(hashed)
    return scored.select("item_id", "order_id", F.col("shortfall").cast("boolean").alias("shortfall"),
                         vector_to_array("_probability")[1].alias("shortfall_probability"), "held_out")
