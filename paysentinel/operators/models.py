"""Learned jobs: outage scoring, payment failure prediction and failure-rate forecasting.

Features are built with DataFrame operations (window functions over the
per-gateway window series, or partial aggregates per order and minute) and
the models are Spark MLlib estimators, so training and scoring run on the
executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentinel.functions.contracts import KNOWN_GATEWAYS
from paysentinel.functions.timeparse import MICROS_PER_SECOND, bucket_start
from paysentinel.operators.incidents import overlaps, small_side

WINDOW_US = 300 * MICROS_PER_SECOND

# Scale-free features only: the logged week and the scored day differ in traffic volume.
OUTAGE_FEATURES = [
    "failure_rate",
    "prev_rate",
    "mean_rate_3",
    "min_rate_3",
    "rate_vs_day",
]


def window_features(metrics: DataFrame) -> DataFrame:
    """Features of each gateway window from itself and the same gateway's earlier windows.

    Windows per gateway are a time series (one row per 5 minutes), so the
    ranges below see at most a day of rows per gateway, never raw payments.
    """
    t = F.unix_micros("window_start")
    series = Window.partitionBy("gateway").orderBy(t)
    last3 = series.rangeBetween(-2 * WINDOW_US, 0)
    day = series.rangeBetween(-288 * WINDOW_US, -1)
    prev = series.rangeBetween(-WINDOW_US, -1)
    rate = F.col("failure_rate")
    return metrics.select(
        "window_start",
        "window_end",
        "gateway",
        "total_payments",
        rate.alias("failure_rate"),
        F.coalesce(F.avg(rate).over(prev), rate).alias("prev_rate"),
        F.avg(rate).over(last3).alias("mean_rate_3"),
        F.min(rate).over(last3).alias("min_rate_3"),
        (rate - F.coalesce(F.avg(rate).over(day), rate)).alias("rate_vs_day"),
        F.log1p(F.col("total_payments").cast("double")).alias("log_payments"),
        (F.log1p(F.col("total_payments").cast("double")) - F.coalesce(F.avg(F.log1p(F.col("total_payments").cast("double"))).over(day), F.log1p(F.col("total_payments").cast("double")))).alias("volume_vs_day"),
    )


def close_open_incidents(incidents: DataFrame, windows: DataFrame, recovered: float = 0.5) -> DataFrame:
    """Incidents whose missing end is the start of the gateway's first window with a failure rate under ``recovered`` since detection."""
    open_ = small_side(incidents.filter("ended_at is null").select("incident_id", F.col("gateway").alias("_ig"), "detected_at"))
    calm = windows.filter(F.col("failure_rate") < recovered).select("gateway", "window_start")
    ends = (
        calm.join(open_, (F.col("gateway") == F.col("_ig")) & (F.col("window_start") >= F.col("detected_at")))
        .groupBy("incident_id")
        .agg(F.min("window_start").alias("_end"))
    )
    return incidents.join(ends, "incident_id", "left").withColumn("ended_at", F.coalesce("ended_at", "_end")).drop("_end")


def incident_labels(windows: DataFrame, incidents: DataFrame) -> DataFrame:
    """Label 1 when [window_start, window_end) overlaps an incident of that gateway."""
    inc = small_side(close_open_incidents(incidents, windows).select(F.col("gateway").alias("_ig"), "started_at", "ended_at"))
    cond = (F.col("gateway") == F.col("_ig")) & overlaps(
        F.col("window_start"), F.col("window_end"), F.col("started_at"), F.col("ended_at")
    )
    hit = windows.join(inc, cond, "left_semi").select("window_start", "gateway", F.lit(1.0).alias("label"))
    return windows.join(hit, ["window_start", "gateway"], "left").withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))


def train_outage_model(history: DataFrame, incidents: DataFrame):
    labelled = incident_labels(window_features(history), incidents)
    assembler = VectorAssembler(inputCols=OUTAGE_FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(labelled.na.fill(0.0, OUTAGE_FEATURES))


def score_outages(model, current: DataFrame) -> DataFrame:
    scored = model.transform(window_features(current).na.fill(0.0, OUTAGE_FEATURES))
    return scored.select("window_start", "gateway", vector_to_array("probability")[1].alias("score"))


def _instant(value):
    return value if isinstance(value, Column) else F.lit(value)


def outage_detector(history: DataFrame, incidents: DataFrame, current: DataFrame, cutoff, gateways=KNOWN_GATEWAYS) -> DataFrame:
    """Train on logged windows before ``cutoff`` labelled by incident overlap; score ``current`` windows."""
    train = history.filter((F.col("window_start") < _instant(cutoff)) & F.col("gateway").isin(*gateways))
    model = train_outage_model(train, incidents)
    return score_outages(model, current.filter(F.col("gateway").isin(*gateways)))


PAYMENT_NUMERIC = ["log_amount", "whole_amount", "hour_sin", "hour_cos", "prior_attempts", "prior_failures", "prior_fail_share", "log_minutes_since_first", "no_payment_id"]


def order_history(payments: DataFrame) -> DataFrame:
    """Per payment: attempts and failures of the same order in earlier minutes, and time since its first attempt.

    Attempts are first reduced to one row per (order, minute) with partial
    aggregates; the running totals then run over at most one row per minute
    of an order, so a retry storm on one order never lands whole in a task.
    """
    minute = bucket_start(F.col("event_timestamp"), 60)
    per_minute = (
        payments.select("order_id", minute.alias("_minute"), (F.col("status") == "failure").alias("_failed"), "event_timestamp")
        .groupBy("order_id", "_minute")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_failed").alias("_f"), F.min("event_timestamp").alias("_first"))
    )
    before = Window.partitionBy("order_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    history = per_minute.select(
        "order_id",
        "_minute",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("prior_attempts"),
        F.coalesce(F.sum("_f").over(before), F.lit(0)).alias("prior_failures"),
        F.min("_first").over(Window.partitionBy("order_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, 0)).alias("_order_first"),
    )
    return payments.withColumn("_minute", minute).join(history, ["order_id", "_minute"], "left")


def payment_features(payments: DataFrame) -> DataFrame:
    hist = order_history(payments)
    hour = (F.unix_micros("event_timestamp") % F.lit(86_400 * MICROS_PER_SECOND)) / F.lit(3600.0 * MICROS_PER_SECOND)
    amount = F.col("amount").cast("double")
    return hist.select(
        "kafka_partition",
        "kafka_offset",
        "event_timestamp",
        "gateway",
        "currency",
        (F.col("status") == "failure").cast("double").alias("label"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        (amount == F.floor(amount)).cast("double").alias("whole_amount"),
        F.sin(hour * F.lit(2 * 3.141592653589793 / 24)).alias("hour_sin"),
        F.cos(hour * F.lit(2 * 3.141592653589793 / 24)).alias("hour_cos"),
        F.log1p(F.col("prior_attempts").cast("double")).alias("prior_attempts"),
        F.log1p(F.col("prior_failures").cast("double")).alias("prior_failures"),
        F.when(F.col("prior_attempts") > 0, F.col("prior_failures") / F.col("prior_attempts")).otherwise(F.lit(-1.0)).alias("prior_fail_share"),
        F.log1p((F.unix_micros("event_timestamp") - F.unix_micros("_order_first")) / F.lit(60.0 * MICROS_PER_SECOND)).alias("log_minutes_since_first"),
        F.col("payment_id").isNull().cast("double").alias("no_payment_id"),
    )


def payment_failure_model(deduplicated: DataFrame, cutoff) -> DataFrame:
    """Train on payments before ``cutoff`` (label: status is failure) and score every later payment."""
    feats = payment_features(deduplicated)
    train = feats.filter(F.col("event_timestamp") < _instant(cutoff))
    test = feats.filter(F.col("event_timestamp") >= _instant(cutoff))
    stages = [
        StringIndexer(inputCols=["gateway", "currency"], outputCols=["_gw", "_cur"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_gw", "_cur"], outputCols=["gw_vec", "cur_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["gw_vec", "cur_vec", *PAYMENT_NUMERIC], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select("kafka_partition", "kafka_offset", vector_to_array("probability")[1].alias("p_failure"))


def failure_rate_forecast(latest: DataFrame, horizon: int = 12, alpha: float = 0.1, level_weight: float = 0.2) -> DataFrame:
    """Forecast each gateway's failure rate for the ``horizon`` windows after the log's last window.

    The forecast is the gateway's typical rate (the median of its window
    rates, which minimises absolute error on a noisy series) moved by
    ``level_weight`` toward its current level (exponentially weighted average
    of recent windows), so an ongoing incident lifts the forecast without one
    noisy window dominating it.  Backtests on held-out hours of the log favour
    this over the last value, the mean, or a time-of-day profile.
    """
    from paysentinel.operators.alerts import failure_rate_ewma

    last_start = latest.agg(F.max("window_start")).scalar()
    typical = latest.groupBy("gateway").agg(F.percentile_approx("failure_rate", 0.5, 10_000).alias("baseline"))
    level = (
        failure_rate_ewma(latest, alpha)
        .groupBy("gateway")
        .agg(F.max(F.struct("window_start", "ewma")).alias("_last"))
        .select("gateway", F.col("_last.ewma").alias("level"))
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = level.join(typical, "gateway").select("gateway", "level", "baseline", steps)
    start = F.timestamp_micros(F.unix_micros(last_start) + F.col("step").cast("long") * F.lit(WINDOW_US))
    forecast = F.col("baseline") + F.lit(level_weight) * (F.col("level") - F.col("baseline"))
    return ahead.select(
        "gateway",
        start.alias("window_start"),
        F.timestamp_micros(F.unix_micros(start) + F.lit(WINDOW_US)).alias("window_end"),
        F.col("step").cast("int").alias("step"),
        F.least(F.greatest(forecast, F.lit(0.0)), F.lit(1.0)).alias("forecast_rate"),
        "level",
        "baseline",
    )
