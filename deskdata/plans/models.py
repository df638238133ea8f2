"""Predictive jobs: SLA breach risk for open tickets and a daily volume forecast.

``predict_sla_breach`` trains one logistic regression per target (reply,
resolution) on resolved tickets whose outcome was measured, using what is
known when a ticket is created (priority, channel, type, group, hour and
weekday of creation, number of tags), and scores every open ticket. Spark
ML fits the model with distributed gradient steps over the cluster; only
the coefficients travel to the driver.

``ticket_volume_forecast`` predicts daily tickets per channel for the days
after the cutoff as the mean of the same weekday over the recent weeks: a
seasonal baseline that captures the strong weekly cycle of support demand.
It is computed from per-day aggregates, so it costs one pass over tickets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.functions.time import as_of_literal
from deskdata.operators.sla import sla_outcomes
from deskdata.operators.tickets import kpi_base
from deskdata.plans.kpis import distinct_tags
from deskdata.sources import landed

CATEGORICAL = ("priority_f", "channel_f", "type_f", "group_f", "weekday_f")
NUMERIC = ("hour_f", "tags_f")


def breach_features(outcomes: DataFrame) -> DataFrame:
    """Features known at creation time, with missing values as their own category."""
    return outcomes.select(
        "*",
        F.coalesce("priority", F.lit("none")).alias("priority_f"),
        F.coalesce("channel", F.lit("none")).alias("channel_f"),
        F.coalesce("type", F.lit("none")).alias("type_f"),
        F.coalesce(F.col("group_id").cast("string"), F.lit("none")).alias("group_f"),
        F.weekday("created_at").cast("string").alias("weekday_f"),
        F.hour("created_at").cast("double").alias("hour_f"),
        F.coalesce(F.size(distinct_tags()), F.lit(0)).cast("double").alias("tags_f"),
    )


def breach_pipeline(label: str) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(labelCol=label, featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, vec, lr])


def _training(features: DataFrame, target: str) -> DataFrame:
    o = F.col(f"{target}_outcome")
    return features.filter(F.col("is_resolved") & o.isin("met", "breached")).withColumn(
        f"{target}_label", (o == "breached").cast("double")
    )


def fit_breach_models(features: DataFrame) -> dict:
    return {t: breach_pipeline(f"{t}_label").fit(_training(features, t)) for t in ("reply", "resolution")}


def predict_sla_breach(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per open ticket: probability that its reply and its resolution target will be breached."""
    base = kpi_base(landed.ticket_versions(spark, root))
    features = breach_features(sla_outcomes(base, landed.sla_targets(spark, root), as_of_literal(as_of)))
    models = fit_breach_models(features)
    scored = features.filter(~F.col("is_resolved"))
    for t, m in models.items():
        scored = (
            m.transform(scored)
            .withColumn(f"{t}_breach_probability", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction")
        )
        scored = scored.drop(*[f"{c}_i" for c in CATEGORICAL], *[f"{c}_v" for c in CATEGORICAL])
    return scored.select(
        "ticket_id",
        "priority",
        "channel",
        "status",
        "created_at",
        "reply_outcome",
        "resolution_outcome",
        "reply_breach_probability",
        "resolution_breach_probability",
    )


def ticket_volume_forecast(
    spark: SparkSession,
    root: str,
    as_of: datetime | str | None = None,
    horizon_days: int = 28,
    history_weeks: int = 8,
) -> DataFrame:
    """Daily tickets per channel for ``horizon_days`` from the date of ``as_of``.

    Each forecast is the mean count of the same weekday over the
    ``history_weeks`` weeks before that date (days without tickets count as 0).
    """
    cutoff = F.to_date(as_of_literal(as_of))
    base = kpi_base(landed.ticket_versions(spark, root)).select("channel", F.to_date("created_at").alias("day"))
    start = F.date_sub(cutoff, history_weeks * 7)
    recent = base.filter((F.col("day") >= start) & (F.col("day") < cutoff))
    daily = recent.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("n"))
    per_weekday = daily.groupBy("channel", F.weekday("day").alias("wd")).agg(F.sum("n").alias("total"))
    channels = base.select("channel").distinct()
    future = channels.select(
        "channel",
        F.explode(F.sequence(cutoff, F.date_add(cutoff, horizon_days - 1))).alias("date"),
    ).withColumn("wd", F.weekday("date"))
    hist = per_weekday.select(F.col("channel").alias("_c"), F.col("wd").alias("_wd"), "total")
    on = future["channel"].eqNullSafe(hist["_c"]) & (future["wd"] == hist["_wd"])
    return future.join(hist, on, "left").select(
        "channel",
        "date",
        (F.coalesce(F.col("total"), F.lit(0)) / F.lit(float(history_weeks))).alias("predicted_tickets"),
    )
