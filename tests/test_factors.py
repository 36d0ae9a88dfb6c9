"""Factor maths and scoring: worked examples, edge rules and properties."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorlab.functions import series
from factorlab.operators import factors as FV
from factorlab.operators import scoring as S
from factorlab.operators.model import return_model_train
from tests.conftest import data_dir

D = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)]


@pytest.fixture()
def tiny(spark):
    rows = [("AAA", D[0], 10.0, 10.5, 10.7, 9.9, 100.0, 1.0), ("AAA", D[1], 10.1, 10.6, 10.8, 10.0, 110.0, 1.1),
            ("AAA", D[2], 10.2, 10.7, 10.9, 10.1, 120.0, 1.2), ("BBB", D[0], 20.0, 20.5, 20.7, 19.9, 200.0, 2.0),
            ("BBB", D[1], 20.1, 20.6, 20.8, 20.0, 210.0, 2.1), ("BBB", D[2], 20.2, 20.7, 20.9, 20.1, 220.0, 2.2)]
    return spark.createDataFrame(rows, "instrument string, datetime date, open double, close double, high double, "
                                       "low double, volume double, adj_factor double")


def values(df, col, instrument="AAA"):
    rows = df.where(F.col("instrument") == instrument).orderBy("datetime").select(col).collect()
    return [None if r[0] is None else round(r[0], 6) for r in rows]


def test_worked_examples(tiny):
    w = tiny.select("instrument", "datetime",
                    series.momentum(1).alias("m1"), series.ts_mean("close", 2).alias("mean2"),
                    series.ts_std("close", 2).alias("std2"), series.ts_corr("close", "volume", 2).alias("corr2"),
                    series.ts_lag("close", 0).alias("lag0"), series.forward_return(1).alias("fwd"))
    assert values(w, "m1") == [None, 0.009524, 0.009434]
    assert values(w, "mean2") == [10.5, 10.55, 10.65]
    assert values(w, "std2") == [None, 0.070711, 0.070711]
    assert values(w, "corr2") == [None, 1.0, 1.0]
    assert values(w, "lag0") == [10.5, 10.6, 10.7]
    assert values(w, "fwd") == [round(10.6 / 10.5 - 1, 6), round(10.7 / 10.6 - 1, 6), None]


def test_constant_and_zero_inputs_give_null(spark):
    rows = [(f"I{i}", D[0], 1.0, 1.0, 1.0, 1.0, 5.0, 1.0) for i in range(4)]
    rows += [(f"I{i}", D[1], 1.0, 1.0 + i, 1.0 + i, 1.0, 0.0, 1.0) for i in range(4)]
    rows += [(f"I{i}", D[2], 1.0, 2.0, 2.0, 1.0, 1.0, 1.0) for i in range(4)]
    df = spark.createDataFrame(rows, "instrument string, datetime date, open double, close double, high double, "
                                     "low double, volume double, adj_factor double")
    ic = S.factor_ic(df, {"CONST": F.lit(1.0) * F.col("open")}).collect()
    assert all(r.ic is None for r in ic) and len(ic) == 2
    vm = df.select(series.volume_momentum(1).alias("v")).collect()
    assert all(r.v is None or not math.isnan(r.v) for r in vm)


def test_future_bars_do_not_change_past_values(tiny, spark):
    base = FV.factor_values(tiny).where(F.col("datetime") < D[2]).collect()
    changed = tiny.withColumn("close", F.when(F.col("datetime") == D[2], F.lit(99.0)).otherwise(F.col("close")))
    after = FV.factor_values(changed).where(F.col("datetime") < D[2]).collect()
    key = lambda r: (r.factor, r.instrument, r.datetime)
    assert sorted(base, key=key) == sorted(after, key=key)


def test_scores_survive_repartitioning(spark):
    from factorlab.plans.panel import clean
    panel = clean(spark, data_dir("sf0.01"))
    a = sorted(S.factor_ic_summary(S.factor_ic(panel)).collect())
    b = sorted(S.factor_ic_summary(S.factor_ic(panel.repartition(13, "datetime"))).collect())
    for x, y in zip(a, b):
        assert x.factor == y.factor and x.days == y.days
        assert math.isclose(x.ic_mean, y.ic_mean, rel_tol=1e-9, abs_tol=1e-12)


def test_quantiles_within_rank_tolerance(spark):
    from factorlab.plans.panel import clean
    vals = FV.factor_values(clean(spark, data_dir("sf0.01")))
    got = S.factor_value_quantiles(vals).collect()
    by_factor = {}
    for r in vals.where(F.col("value").isNotNull()).collect():
        by_factor.setdefault(r.factor, []).append(r.value)
    assert {r.factor for r in got} == set(by_factor)
    for r in got:
        arr = np.array(by_factor[r.factor])
        n = len(arr)
        assert r.value in set(arr)
        assert (arr <= r.value).sum() >= (r.q - 0.01) * n
        assert (arr < r.value).sum() <= (r.q + 0.01) * n


def test_custom_factor_matches_pandas(spark):
    from factorlab.plans.panel import clean
    panel = clean(spark, data_dir("sf0.01"))

    def fn(pdf):
        return pdf["close"].rolling(3, min_periods=1).max() / pdf["close"]

    got = FV.custom_factor(panel, fn, "MAX3", columns=("close",)).toPandas()
    pdf = panel.select("instrument", "datetime", "close").toPandas().sort_values(["instrument", "datetime"])
    pdf["want"] = pdf.groupby("instrument", group_keys=False).apply(lambda g: fn(g.reset_index(drop=True)).set_axis(g.index))
    m = got.merge(pdf, on=["instrument", "datetime"])
    assert len(m) == len(pdf) == len(got)
    assert np.allclose(m["value"].fillna(-1e9), m["want"].fillna(-1e9))


def test_return_model_recovers_signal_out_of_sample(spark):
    # Synthetic panel whose next-bar return is driven by the daily range (made up for the test).
    rng = np.random.default_rng(7)
    rows = []
    for i in range(40):
        price = 10.0
        for d in range(160):
            day = dt.date(2020, 1, 1) + dt.timedelta(days=d)
            rng_ = rng.uniform(0.001, 0.05)
            high, low = price * (1 + rng_ / 2), price * (1 - rng_ / 2)
            rows.append((f"S{i:02d}", day, price, price, high, low, float(rng.integers(100, 200)), 1.0))
            price = price * (1 + 2.0 * rng_ - 0.05 + rng.normal(0, 0.002))
    df = spark.createDataFrame(rows, "instrument string, datetime date, open double, close double, high double, "
                                     "low double, volume double, adj_factor double")
    out = return_model_train(df, {"RANGE": series.daily_range(), "MOM_5": series.momentum(5)}).collect()[0]
    assert out.test_rows > 0 and out.train_rows > out.test_rows
    assert out.oos_ic_mean > 0.8
    assert pd.notna(out.oos_ic_ir)
