"""Strategy jobs against SQL, and feature scales against numpy on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorpanel.operators.scaling import fit_scales, scaled_features
from factorpanel.plans import strategies as sg
from oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    pytest.param(sg.value_portfolio, sg.VALUE_PORTFOLIO_SQL, id="value_portfolio"),
    pytest.param(sg.filing_drift, sg.FILING_DRIFT_SQL, id="filing_drift")])
def test_job_matches_sql(spark, odd_dir, sf_mid, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
    assert assert_same(job(spark, sf_mid), sql, sf_mid) > 0


def test_scales_equal_numpy(spark):
    rng = random.Random(3)
    a = [rng.choice([None, 1.0, rng.gauss(0, 9)]) for _ in range(700)]
    rows = spark.createDataFrame([(x, 5.0, None) for x in a], "a double, flat double, none double")
    scales = fit_scales(rows, ["a", "flat", "none"])
    known = np.array([x for x in a if x is not None])
    low, high = np.quantile(known, [0.01, 0.99])
    clipped = np.clip(known, low, high)
    row = scales.where("name = 'a'").first()
    assert tuple(row)[1:] == pytest.approx((low, high, clipped.mean(), clipped.std()))
    assert scales.count() == 2
    new = spark.createDataFrame([(None, 1.0, 2.0), (1e9, None, None)],
                                "a double, flat double, none double")
    first, second = new.select(scaled_features(scales, ["a", "flat", "none"])).collect()
    assert first[0] == {"a": 0.0, "flat": 0.0, "none": 0.0}
    assert second[0]["a"] == pytest.approx((high - clipped.mean()) / clipped.std())


def test_matrix_learns_from_training_tickers_only(spark, sf_mid, tmp_path):
    rows = sg.model_matrix(spark, sf_mid, str(tmp_path / "model"))
    train = rows.where("subset = 'train'").select(F.explode("features").alias("name", "value"))
    means = train.groupBy("name").agg(F.avg("value"), F.count("*")).collect()
    stored = {r["name"]: r for r in spark.read.parquet(str(tmp_path / "model" / "scales")).collect()}
    # Nulls stand at 0, which is the mean, so each feature is centred on the training rows.
    assert len(means) == 24 and all(abs(r[1]) < 1e-9 for r in means)
    assert all(r["low"] <= r["mean"] <= r["high"] for r in stored.values())
