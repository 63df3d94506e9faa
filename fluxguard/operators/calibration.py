"""Learning limit coefficients from the stored history.

For each (model, metric) the two bound formulas are linear in their
coefficients, with features ``environment_temp``, ``ln(usage_hours + 1)``
(lower) or ``sqrt(usage_hours)`` (upper), and ``age``. A least-squares fit of
the readings on those features gives the centre line; the limits sit ``k``
residual standard deviations below and above it.

The fit is done from sufficient statistics: every reading contributes to the
sums of X^T X, X^T y and y^T y of its (model, metric, bound) group, a keyed
aggregate that combines map-side. Only those few numbers per group reach the
solver (an Arrow batch per group), and the residual spread follows from the
same sums without a second pass. ``coverage`` then reports which share of the
normal readings the learned limits bracket.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxguard import schemas as S
from fluxguard.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup
from fluxguard.operators.thresholds import age_days, alert_type_expr, with_thresholds
from fluxguard.session import work_dir

FEATURES = ["_one", "_temp", "_usage", "_age"]

# The Arrow-batch functions below run in Python workers; shipping this module's
# code with them means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_PAIRS = [(i, j) for i in range(4) for j in range(i, 4)]

_FIT_SCHEMA = ("model_id string, metric_name string, threshold_type string, a0 double, a1 double, a2 double, "
               "a3 double, readings bigint, residual_std double")


def _features(rows: DataFrame) -> DataFrame:
    temp, usage = F.col("environment_temp"), F.col("usage_hours")
    age = age_days(F.col("install_date"), F.col("src_timestamp")).cast("double")
    lower = rows.select("model_id", "metric_name", F.lit("lower").alias("threshold_type"),
                        F.lit(1.0).alias("_one"), temp.alias("_temp"),
                        F.when(usage > -1.0, F.log(usage + 1.0)).alias("_usage"), age.alias("_age"),
                        F.col("metric_value").alias("_y"))
    upper = rows.select("model_id", "metric_name", F.lit("upper").alias("threshold_type"),
                        F.lit(1.0).alias("_one"), temp.alias("_temp"),
                        F.when(usage >= 0.0, F.sqrt(usage)).alias("_usage"), age.alias("_age"),
                        F.col("metric_value").alias("_y"))
    both = lower.unionByName(upper)
    finite = F.lit(True)
    for c in FEATURES[1:] + ["_y"]:
        finite = finite & F.col(c).isNotNull() & (F.abs(F.col(c)) < F.lit(float("inf")))
    return both.where(finite)


def _solve(k: float, ridge: float):
    """Solve every group's normal equations in the batches of one partition."""

    def solve_one(row) -> dict:
        xtx = np.zeros((4, 4))
        for i, j in _PAIRS:
            xtx[i, j] = xtx[j, i] = row[f"_xx{i}{j}"]
        xty = np.array([row[f"_xy{i}"] for i in range(4)])
        n = float(row["_n"])
        reg = ridge * max(np.trace(xtx), 1.0) * np.eye(4)
        reg[0, 0] = 0.0
        beta = np.linalg.lstsq(xtx + reg, xty, rcond=None)[0]
        sse = float(row["_yy"] - 2.0 * beta @ xty + beta @ xtx @ beta)
        sigma = float(np.sqrt(max(sse, 0.0) / max(n - 4.0, 1.0)))
        shift = -k * sigma if row["threshold_type"] == "lower" else k * sigma
        return {
            "model_id": row["model_id"], "metric_name": row["metric_name"],
            "threshold_type": row["threshold_type"], "a0": float(beta[0] + shift), "a1": float(beta[1]),
            "a2": float(beta[2]), "a3": float(beta[3]), "readings": int(n), "residual_std": sigma,
        }

    def solve(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame([solve_one(r) for _, r in pdf.iterrows()])

    return solve


def calibrate_thresholds(series: DataFrame, devices: DataFrame, params: DataFrame, k: float = 3.0,
                         ridge: float = 1e-9, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Learned (model, metric, lower|upper) coefficients with the share of normal readings they bracket.

    Normal readings are the stored readings of registered devices that break
    none of the current limits. Every group with one is fitted by the same rule: the
    ridge term settles coefficients that few readings leave open.
    """
    attrs = devices.select(*S.DEVICE_ATTRIBUTES)
    current = with_thresholds(series.select(*S.READING_FIELDS), attrs, params, max_broadcast_rows)
    normal = current.where(
        alert_type_expr(F.col("metric_value"), F.col("lower"), F.col("upper")).isNull()
        & F.col("model_id").isNotNull() & ~F.isnan("metric_value"))
    rows = lookup(normal.select(*S.READING_FIELDS, "model_id"), attrs.drop("model_id"), ["device_id"], "inner",
                  max_broadcast_rows)
    feats = _features(rows)
    x = [F.col(c) for c in FEATURES]
    sums = [F.sum(x[i] * x[j]).alias(f"_xx{i}{j}") for i, j in _PAIRS]
    sums += [F.sum(x[i] * F.col("_y")).alias(f"_xy{i}") for i in range(4)]
    sums += [F.sum(F.col("_y") * F.col("_y")).alias("_yy"), F.count(F.lit(1)).alias("_n")]
    stats = feats.groupBy("model_id", "metric_name", "threshold_type").agg(*sums)
    # One row per group: the solver runs over whole partitions of these rows, and its few
    # results are kept, so that the readings are summed up once.
    work_dir(series.sparkSession)
    fitted = stats.mapInPandas(_solve(k, ridge), _FIT_SCHEMA).checkpoint()
    scored = lookup(feats, fitted.drop("readings", "residual_std"), ["model_id", "metric_name", "threshold_type"], "inner",
                    max_broadcast_rows)
    bound = F.col("a0") + F.col("a1") * F.col("_temp") + F.col("a2") * F.col("_usage") + F.col("a3") * F.col("_age")
    # A group that is fitted exactly lies on its bound, up to rounding.
    slack = F.lit(1e-9) * (F.abs("_y") + F.abs(bound) + 1.0)
    inside = F.when(F.col("threshold_type") == "lower", F.col("_y") >= bound - slack).otherwise(F.col("_y") <= bound + slack)
    coverage = scored.groupBy("model_id", "metric_name", "threshold_type").agg(
        F.avg(inside.cast("double")).alias("coverage"))
    return fitted.join(coverage, ["model_id", "metric_name", "threshold_type"], "left")
