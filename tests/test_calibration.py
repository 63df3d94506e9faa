"""Calibration: the fit equals a direct least-squares solve, and learned limits
bracket held-out normal readings."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fluxguard.operators.calibration import calibrate_thresholds
from fluxguard.operators.thresholds import alert_type_expr, with_thresholds
from fluxguard.plans import queries as Q


@pytest.fixture(scope="module")
def parts(spark, data_root):
    t = Q.Tables(spark, f"{data_root}/sf0.01")
    series = t.stored_series
    fold = F.abs(F.xxhash64("device_id", "metric_name", "src_timestamp")) % 2
    return t, series.where(fold == 0), series.where(fold == 1)


def test_fit_equals_direct_least_squares(spark, parts):
    t, train, _ = parts
    fitted = calibrate_thresholds(train, t.device_registry, t.model_params, k=0.0, ridge=0.0).toPandas()
    rows = with_thresholds(train.withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.lit(0)),
                           t.device_registry, t.model_params)
    normal = rows.where(alert_type_expr(F.col("metric_value"), F.col("lower"), F.col("upper")).isNull()
                        & F.col("model_id").isNotNull() & ~F.isnan("metric_value"))
    data = normal.join(t.device_registry.select("device_id", "environment_temp", "usage_hours", "install_date"),
                       "device_id").withColumn(
        "age", F.datediff(F.to_date("src_timestamp"), F.to_date("install_date")).cast("double")).toPandas()
    checked = 0
    for (model, metric), g in data.groupby(["model_id", "metric_name"]):
        g = g[g.usage_hours >= 0]
        if len(g) < 50:
            continue
        x = np.column_stack([np.ones(len(g)), g.environment_temp, np.sqrt(g.usage_hours), g.age])
        beta = np.linalg.lstsq(x, g.metric_value.to_numpy(), rcond=None)[0]
        row = fitted[(fitted.model_id == model) & (fitted.metric_name == metric) & (fitted.threshold_type == "upper")]
        pred_mine = x @ row[["a0", "a1", "a2", "a3"]].to_numpy()[0]
        assert np.allclose(pred_mine, x @ beta, rtol=1e-6, atol=1e-6 * (1 + np.abs(x @ beta).max()))
        checked += 1
    assert checked > 0


def test_learned_limits_bracket_held_out_readings(spark, parts):
    t, train, test = parts
    fitted = calibrate_thresholds(train, t.device_registry, t.model_params, k=3.0)
    assert fitted.where(F.col("coverage") < 0.9).count() == 0
    held = calibrate_thresholds(test, t.device_registry, t.model_params, k=3.0).select(
        "model_id", "metric_name", "threshold_type", F.col("readings").alias("n_test"))
    learned = fitted.toPandas()
    params = t.model_params.toPandas()
    assert set(learned.threshold_type) <= {"lower", "upper"}
    assert len(learned) > 0 and len(params) > 0
    # Score the held-out half with the learned coefficients in place of the current ones.
    new_params = t.spark.createDataFrame(learned[["model_id", "metric_name", "threshold_type", "a0", "a1", "a2",
                                                  "a3"]].assign(notes=None), t.model_params.schema)
    scored = with_thresholds(test.withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.lit(0)),
                             t.device_registry, new_params)
    guarded = scored.where(F.col("lower").isNotNull() & F.col("upper").isNotNull() & ~F.isnan("metric_value"))
    inside = guarded.where((F.col("metric_value") >= F.col("lower")) & (F.col("metric_value") <= F.col("upper")))
    assert held.count() > 0
    assert inside.count() / max(guarded.count(), 1) >= 0.9


def test_every_group_with_a_normal_reading_is_fitted(spark, small):
    t = Q.Tables(spark, small)
    odd = t.stored_series.limit(1).withColumn("metric_value", F.lit(float("inf")))
    got = calibrate_thresholds(t.stored_series.union(odd), t.device_registry, t.model_params)
    rows = with_thresholds(t.stored_series, t.device_registry, t.model_params).where(
        alert_type_expr(F.col("metric_value"), F.col("lower"), F.col("upper")).isNull()
        & F.col("model_id").isNotNull() & ~F.isnan("metric_value")).join(t.device_registry.select("device_id", "usage_hours"), "device_id")
    for kind, usable in (("lower", F.col("usage_hours") > -1), ("upper", F.col("usage_hours") >= 0)):
        want = rows.where(usable).select("model_id", "metric_name").distinct()
        found = got.where(F.col("threshold_type") == kind).select("model_id", "metric_name")
        assert sorted(map(tuple, want.collect())) == sorted(map(tuple, found.collect()))
