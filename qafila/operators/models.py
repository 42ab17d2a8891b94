"""Learned models: customer churn classification and per-pair demand trends.

Churn: a logistic regression (Spark ML) on order-history features computed
*before* a cut-off date, labelled by whether the customer ordered in the
window after it; the fitted model then scores every customer on features as
of the reference date. Training data is one row per customer, built by
aggregation, so it scales with customers, not orders.

Demand: an ordinary least-squares trend of daily order rows on day number,
fitted for every (product, store) at once from sufficient statistics (counts,
sums of x, y, xy, x^2, y^2) -- one aggregation pass, mergeable map-side, so a
pair with a tenth of all orders costs no more than any other. The residual
deviation gives a normal interval around the forecast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.functions import md5_prefix_below, utc_date
from qafila.session import shared_dir

CHURN_FEATURES = ["recency_days", "tenure_days", "total_orders", "total_spend", "avg_order_value",
                  "orders_last_90d", "spend_last_90d"]


def churn_features(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Per customer: order-history features from orders strictly before ``as_of``."""
    cut = F.lit(as_of).cast("date")
    d = utc_date("order_date")
    past = orders.where(d < cut)
    recent = d >= F.date_sub(cut, 90)
    hist = past.groupBy("customer_id").agg(
        F.max(d).alias("_last"), F.min(d).alias("_first"), F.count("order_id").alias("total_orders"),
        F.sum(F.col("final_amount").cast("double")).alias("total_spend"),
        F.avg(F.col("final_amount").cast("double")).alias("avg_order_value"),
        F.count_if(recent).alias("orders_last_90d"),
        F.sum(F.when(recent, F.col("final_amount").cast("double"))).alias("spend_last_90d"))
    j = customers.select("customer_id").join(hist, "customer_id", "left")
    big = 3650.0
    return j.select(
        "customer_id",
        F.coalesce(F.datediff(cut, F.col("_last")).cast("double"), F.lit(big)).alias("recency_days"),
        F.coalesce(F.datediff(cut, F.col("_first")).cast("double"), F.lit(0.0)).alias("tenure_days"),
        F.coalesce(F.col("total_orders").cast("double"), F.lit(0.0)).alias("total_orders"),
        F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("orders_last_90d").cast("double"), F.lit(0.0)).alias("orders_last_90d"),
        F.coalesce("spend_last_90d", F.lit(0.0)).alias("spend_last_90d"))


def churn_labels(customers: DataFrame, orders: DataFrame, cutoff, horizon_days: int) -> DataFrame:
    """1 when the customer placed no order in [cutoff, cutoff + horizon), else 0."""
    cut = F.lit(cutoff).cast("date")
    d = utc_date("order_date")
    active = (orders.where((d >= cut) & (d < F.date_add(cut, horizon_days)))
              .select("customer_id").distinct().withColumn("_active", F.lit(1)))
    return (customers.select("customer_id").join(active, "customer_id", "left")
            .select("customer_id", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0).alias("churned")))


def churn_model(customers: DataFrame, orders: DataFrame, as_of, horizon_days: int = 180,
                reg_param: float = 0.01, work_dir: str | None = None, holdout: float = 0.2) -> DataFrame:
    """Train on history before ``as_of - horizon`` labelled by the horizon; score every customer at ``as_of``.

    Only customers who had ordered before the cut-off can stop buying, so the model is
    fitted and judged on them alone.

    Output per customer: churn_probability, churn_predicted (probability >= 0.5),
    churned_in_training (the training-window label), training_auc and
    holdout_auc. The holdout is a repeatable md5 split of customers
    (``holdout`` of them) that the fit never sees.

    The per-customer feature tables are written to ``work_dir`` (default: a
    fresh folder under the checkpoint directory) and the model is fitted and
    applied in a fresh session over them. That cuts the lineage before the
    iterative fit, and keeps model closures clear of a session whose
    ``Observation`` objects cannot be serialised into tasks.
    """
    spark = customers.sparkSession
    as_of = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    cutoff = as_of - _dt.timedelta(days=horizon_days)
    work = (work_dir or shared_dir(spark, "churn-model")).rstrip("/")
    train = churn_features(customers, orders, cutoff).join(churn_labels(customers, orders, cutoff, horizon_days),
                                                           "customer_id")
    train.where("total_orders > 0").write.mode("overwrite").parquet(f"{work}/train")
    churn_features(customers, orders, as_of).write.mode("overwrite").parquet(f"{work}/score")

    ml = spark.newSession()
    train_ml = ml.read.parquet(f"{work}/train")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", regParam=reg_param, maxIter=50)])
    held = md5_prefix_below("customer_id", holdout)
    fitted = pipeline.fit(train_ml.where(~held))

    judge = BinaryClassificationEvaluator(labelCol="churned")
    auc, holdout_auc = (judge.evaluate(fitted.transform(df)) for df in (train_ml.where(~held), train_ml.where(held)))
    prob = vector_to_array("probability")[1]
    (fitted.transform(ml.read.parquet(f"{work}/score"))
     .select("customer_id", F.round(prob, 6).alias("churn_probability"))
     .write.mode("overwrite").parquet(f"{work}/scored"))
    labels = spark.read.parquet(f"{work}/train").select("customer_id",
                                                        F.col("churned").cast("int").alias("churned_in_training"))
    return (spark.read.parquet(f"{work}/scored")
            .withColumn("churn_predicted", (F.col("churn_probability") >= 0.5).cast("int"))
            .join(labels, "customer_id", "left")
            .withColumn("training_auc", F.lit(round(float(auc), 6)))
            .withColumn("holdout_auc", F.lit(round(float(holdout_auc), 6))))


def demand_model(orders: DataFrame, start, days: int = 90, z: float = 1.96,
                 excluded=("cancelled",), first_day=_dt.date(2020, 1, 1)) -> DataFrame:
    """Per (product, store): fit daily order rows = a + b * day, forecast ``days`` from ``start`` with intervals.

    Days without orders inside a pair's observed span count as zero demand. Orders on and
    after ``start`` are the future and take no part; earlier than ``first_day`` are stray dates.
    """
    live = orders.where(F.col("order_status").isNotNull() & ~F.col("order_status").isin(*excluded))
    d = utc_date("order_date")
    known = (d >= F.lit(first_day).cast("date")) & (d < F.lit(start).cast("date"))
    daily = (live.where(known).groupBy("product_id", "store_id", d.alias("day"))
             .agg(F.count(F.lit(1)).cast("double").alias("y")))
    epoch = F.lit(_dt.date(2000, 1, 1)).cast("date")
    x = F.datediff("day", epoch).cast("double")
    stats = daily.groupBy("product_id", "store_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("y").alias("sy"), F.sum(x * F.col("y")).alias("sxy"), F.sum(x * x).alias("sxx_obs"),
        F.sum(x).alias("sx_obs"), F.sum(F.col("y") * F.col("y")).alias("syy"))
    # the span's calendar days (with zero-demand days) enter x-sums in closed form
    n = (F.datediff("last_day", "first_day") + 1).cast("double")
    x0 = F.datediff("first_day", epoch).cast("double")
    sx = n * x0 + n * (n - 1) / 2
    sxx = n * x0 * x0 + x0 * n * (n - 1) + (n - 1) * n * (2 * n - 1) / 6
    fit = stats.select("product_id", "store_id", "first_day", "last_day", n.alias("n"), sx.alias("sx"),
                       sxx.alias("sxx"), "sy", "sxy", "syy")
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom > 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    sse = (F.col("syy") - 2 * F.col("intercept") * F.col("sy") - 2 * F.col("slope") * F.col("sxy")
           + F.col("n") * F.col("intercept") ** 2 + 2 * F.col("intercept") * F.col("slope") * F.col("sx")
           + F.col("slope") ** 2 * F.col("sxx"))
    fit = fit.withColumn("residual_std", F.when(F.col("n") > 2, F.sqrt(F.greatest(
        F.lit(0.0), sse / (F.col("n") - 2)))).otherwise(F.lit(None).cast("double")))
    first = F.lit(start).cast("date")
    horizon = fit.select("*", F.explode(F.sequence(first, F.date_add(first, int(days) - 1))).alias("forecast_date"))
    xf = F.datediff("forecast_date", epoch).cast("double")
    pred = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * xf)
    spread = F.lit(z) * F.coalesce(F.col("residual_std"), F.lit(0.0))
    return horizon.select(
        "product_id", "store_id", "forecast_date", F.col("n").cast("int").alias("history_days"),
        F.round("slope", 6).alias("trend_per_day"), F.round(pred, 3).alias("predicted_demand"),
        F.round(F.greatest(F.lit(0.0), pred - spread), 3).alias("lower_bound"),
        F.round(pred + spread, 3).alias("upper_bound"), F.round("residual_std", 6).alias("residual_std"))
