"""Behavioural models over the lakehouse: customer segments, checkout propensity, revenue forecast.

Features are built with DataFrame aggregates; the models are Spark ML
estimators, which train over partitions (k-means with parallel
initialisation, logistic regression by distributed gradient steps). The
forecast is a per-currency least-squares trend with weekday effects computed
from grouped sums, so it needs no model library at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.jobs.reports import priced_orders
from shoplake.operators.sessions import sessionize
from shoplake.operators.sizing import with_known_size
from shoplake.plans.clicks import distinct_events, identified_events
from shoplake.sources.tables import feeds

SEGMENTS = 4
SEED = 42
FORECAST_DAYS = 14


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Per id seen in orders or clicks: orders, dollar revenue, average order value, click events, active days."""
    orders = priced_orders(spark, root, ("customer_id",)).groupBy(
        F.col("customer_id").cast("string").alias("customer_id")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("usd"), F.lit(0)).cast("double").alias("revenue_usd"),
    )
    click_events, click_payloads = feeds(spark, root, "click_events", "click_payloads")
    clicks = distinct_events(click_events, click_payloads).where(F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").alias("customer_id")
    ).agg(
        F.count(F.lit(1)).alias("click_events"),
        F.count_distinct(F.to_date("event_time")).alias("active_days"),
    )
    both = orders.join(clicks, "customer_id", "full_outer")
    return both.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"),
        F.coalesce("click_events", F.lit(0)).alias("click_events"),
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
    ).withColumn(
        "avg_order_usd", F.when(F.col("orders") > 0, F.col("revenue_usd") / F.col("orders")).otherwise(0.0)
    )


def segment_customers(features: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """K-means segments on log-scaled, standardised value, frequency and activity features."""
    logged = features.select(
        "*",
        *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in ("orders", "revenue_usd", "avg_order_usd", "click_events", "active_days")],
    )
    cols = [c for c in logged.columns if c.startswith("_l_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select(
        "customer_id", "orders", F.col("revenue_usd").cast("decimal(38,2)").alias("revenue_usd"),
        F.col("avg_order_usd").cast("decimal(38,2)").alias("avg_order_usd"), "click_events", "active_days",
        F.col("segment").cast("int").alias("segment"),
    )


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped into behavioural segments by order value, order frequency and click activity."""
    return segment_customers(with_known_size(customer_features(spark, root), "customer-features"))


def session_features(spark: SparkSession, root: str) -> DataFrame:
    """Per user session: activity before any checkout, device, start hour and weekday, and whether it checked out.

    Checkout events are not counted among the features, so the label does not
    leak into them.
    """
    click_events, click_payloads = feeds(spark, root, "click_events", "click_payloads")
    ev = sessionize(identified_events(click_events, click_payloads).checkpoint())
    t = F.col("event_type")
    return ev.groupBy("user_id", "session_start").agg(
        F.count_if(t != "checkout").alias("events"),
        F.count_if(t == "page_view").alias("page_views"),
        F.count_if(t == "add_to_cart").alias("carts"),
        F.count_if(t == "remove_from_cart").alias("removals"),
        F.count_if(t == "login").alias("logins"),
        F.min(F.when(F.col("event_time") == F.col("session_start"), F.lower("device"))).alias("device"),
        F.max(t == "checkout").cast("int").alias("label"),
    ).withColumn("device", F.coalesce("device", F.lit("unknown"))).withColumn(
        "start_hour", F.hour("session_start")
    ).withColumn("weekday", F.dayofweek("session_start"))


def train_propensity(sessions: DataFrame, cutoff: dt.date):
    """Fit logistic regression on sessions starting before ``cutoff``; returns (model, scored sessions, held-out AUC)."""
    numeric = ["events", "page_views", "carts", "removals", "logins", "start_hour"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="device", outputCol="_device_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_device_ix", "weekday"], outputCols=["_device_vec", "_weekday_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["_device_vec", "_weekday_vec"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    split = F.when(F.to_date("session_start") < F.lit(cutoff), "train").otherwise("test")
    data = sessions.withColumn("split", split)
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    test = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    return model, scored, auc


def checkout_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each user session ends in checkout, learnt from earlier sessions and scored on all.

    Sessions before the last fifth of the day span train the model; later
    sessions are held out, and the held-out area under the ROC curve is
    attached to every row.
    """
    sessions = with_known_size(session_features(spark, root), "session-features")  # training and scoring read them many times
    bounds = sessions.agg(F.min(F.to_date("session_start")).alias("lo"), F.max(F.to_date("session_start")).alias("hi")).first()
    cutoff = bounds["lo"] + dt.timedelta(days=int((bounds["hi"] - bounds["lo"]).days * 0.8))
    _, scored, auc = train_propensity(sessions, cutoff)
    return scored.select(
        "user_id", "session_start", "device", "events", "carts", F.col("label").cast("boolean").alias("checked_out"),
        vector_to_array("probability")[1].alias("checkout_probability"), "split",
        F.lit(float(auc)).alias("holdout_auc"),
    )


def daily_currency_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Dollar revenue per currency and order day, with zero on days without orders from its first day to the last day of all."""
    priced = priced_orders(spark, root).where(F.col("order_day").isNotNull())
    daily = priced.groupBy("currency", F.col("order_day").alias("day")).agg(
        F.coalesce(F.sum("usd"), F.lit(0)).cast("double").alias("revenue_usd")
    )
    last = daily.agg(F.max("day")).first()[0]
    spans = daily.groupBy("currency").agg(F.min("day").alias("lo"), F.lit(last).cast("date").alias("hi"))
    grid = spans.select("currency", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return grid.join(daily, ["currency", "day"], "left").withColumn("revenue_usd", F.coalesce("revenue_usd", F.lit(0.0)))


def forecast_revenue(daily: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Per-currency linear trend plus weekday effect, fitted by least squares from grouped sums, for ``horizon`` days.

    ``t`` counts days from each currency's first day; the weekday effect is the
    mean residual of that weekday. Every aggregate is per currency, so the fit
    is one grouped pass however long the history.
    """
    first = daily.groupBy("currency").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    x = daily.join(first, "currency").withColumn("t", F.datediff("day", "d0").cast("double"))
    fit = x.groupBy("currency", "d0", "d1").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("mt"),
        F.avg("revenue_usd").alias("my"),
        F.covar_pop("t", "revenue_usd").alias("cty"),
        F.var_pop("t").alias("vt"),
    ).withColumn("slope", F.when(F.col("vt") > 0, F.col("cty") / F.col("vt")).otherwise(0.0)).withColumn(
        "intercept", F.col("my") - F.col("slope") * F.col("mt")
    )
    resid = x.join(fit.select("currency", "slope", "intercept"), "currency").withColumn(
        "r", F.col("revenue_usd") - (F.col("intercept") + F.col("slope") * F.col("t"))
    )
    weekday = resid.groupBy("currency", F.dayofweek("day").alias("wd")).agg(F.avg("r").alias("effect"))
    future = fit.select(
        "currency", "d0", "slope", "intercept",
        F.explode(F.sequence(F.date_add("d1", 1), F.date_add("d1", horizon), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    out = future.join(weekday, (future["currency"] == weekday["currency"]) & (F.dayofweek(future["day"]) == weekday["wd"]), "left").drop(weekday["currency"])
    pred = F.col("intercept") + F.col("slope") * F.datediff("day", "d0").cast("double") + F.coalesce("effect", F.lit(0.0))
    return out.select("currency", "day", F.greatest(pred, F.lit(0.0)).alias("forecast_usd"), F.col("slope").alias("trend_per_day"))


def daily_revenue_forecast(spark: SparkSession, root: str, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Next ``horizon`` days of dollar revenue per currency, all starting after the last day of the whole history."""
    return forecast_revenue(daily_currency_revenue(spark, root), horizon)

