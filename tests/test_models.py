from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from deskdata.functions.time import as_of_literal
from deskdata.operators.sla import sla_outcomes
from deskdata.operators.tickets import kpi_base
from deskdata.plans import models
from deskdata.sources import landed


def _features(spark, path):
    base = kpi_base(landed.ticket_versions(spark, path))
    return models.breach_features(sla_outcomes(base, landed.sla_targets(spark, path), as_of_literal(None))).cache()


def test_breach_models_on_held_out_tickets(spark, data_dir):
    feat = _features(spark, f"{data_dir}/sf0.1")
    hold = F.pmod(F.xxhash64("ticket_id"), F.lit(5)) == 0
    train, test = feat.filter(~hold), feat.filter(hold)
    for target in ("reply", "resolution"):
        model = models.breach_pipeline(f"{target}_label").fit(models._training(train, target))
        pred = model.transform(models._training(test, target))
        auc = BinaryClassificationEvaluator(labelCol=f"{target}_label").evaluate(pred)
        stats = pred.agg(
            F.avg(vector_to_array("probability")[1]).alias("p"), F.avg(f"{target}_label").alias("y")
        ).first()
        assert abs(stats.p - stats.y) <= 0.1  # calibrated on unseen tickets
        if target == "resolution":
            assert auc >= 0.6


def test_scores_every_open_ticket(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    scored = models.predict_sla_breach(spark, path)
    open_ids = kpi_base(landed.ticket_versions(spark, path)).filter(~F.col("is_resolved")).count()
    assert scored.count() == open_ids
    bad = scored.filter(
        ~F.col("reply_breach_probability").between(0, 1) | ~F.col("resolution_breach_probability").between(0, 1)
    ).count()
    assert bad == 0


def test_forecast_beats_historical_mean_on_held_out_weeks(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    cutoff = "2024-10-01"
    base = kpi_base(landed.ticket_versions(spark, path)).withColumn("d", F.to_date("created_at"))
    forecast = models.ticket_volume_forecast(spark, path, as_of=f"{cutoff}T00:00:00Z")
    assert forecast.count() == 28 * base.select("channel").distinct().count()
    actual = base.filter((F.col("d") >= cutoff) & (F.col("d") < F.date_add(F.lit(cutoff).cast("date"), 28)))
    actual = actual.groupBy("channel", F.col("d").alias("date")).agg(F.count("*").alias("n"))
    history = base.filter(F.col("d") < cutoff).groupBy("channel").agg(
        (F.count("*") / F.countDistinct("d")).alias("m")
    )
    joined = forecast.join(actual, ["channel", "date"], "left").fillna(0, ["n"]).join(history, "channel", "left")
    err = joined.agg(
        F.avg(F.abs(F.col("predicted_tickets") - F.col("n"))).alias("f"), F.avg(F.abs(F.col("m") - F.col("n"))).alias("b")
    ).first()
    assert err.f <= err.b
