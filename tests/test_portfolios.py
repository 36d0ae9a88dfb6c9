"""Redundant formulas, backtests and exact quantiles against pandas."""

import math
import random

import numpy as np
import pytest

from factorlab.functions import series
from factorlab.operators import factors as V
from factorlab.operators import scoring as S
from factorlab.operators.panel import clean_bars
from factorlab.plans import research
from factorlab.sources.tables import read_table
from tests.conftest import data_dir


def linked(names, pairs):
    root = {n: n for n in names}
    for _ in names:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def backtest(pairs, cost):
    """One factor's dates in order, from (datetime, instrument, value, label) rows."""
    before, equity, peak, out = {}, 1.0, 1.0, []
    for date in sorted({p[0] for p in pairs}):
        day = sorted((round(v, 9), i, l) for d, i, v, l in pairs if d == date)
        if len(day) < 5:
            continue
        top = [r for k, r in enumerate(day) if k * 5 // len(day) == 4]
        now = {i: 1 / len(top) for _, i, _ in top}
        traded = sum(abs(now.get(i, 0) - before.get(i, 0)) for i in now.keys() | before.keys())
        gross = sum(l for *_, l in top) / len(top)
        equity *= 1 + gross - cost * traded
        peak = max(peak, equity)
        out.append((date, len(top), traded, gross, gross - cost * traded, equity, equity / peak - 1))
        before = now
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_matches_a_loop(spark, folder):
    panel = clean_bars(read_table(spark, data_dir(folder), "bars"))
    chosen = {"MOM_5": series.momentum(5), "RANGE": series.daily_range()}
    found = S.factor_backtest(panel, chosen, cost_rate=0.002).orderBy("datetime").collect()
    pairs = S.labelled(panel, chosen).where("value IS NOT NULL AND label IS NOT NULL").collect()
    for name in chosen:
        want = backtest([(p.datetime, p.instrument, p.value, p.label) for p in pairs if p.factor == name], 0.002)
        got = [tuple(r)[1:] for r in found if r.factor == name]
        assert [g[:2] for g in got] == [w[:2] for w in want] and want
        np.testing.assert_allclose([g[2:] for g in got], [w[2:] for w in want], rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("most", [2, 40, 10_000])
def test_exact_quantiles(spark, monkeypatch, most):
    monkeypatch.setattr(S, "RANKED_ROWS", most)
    rng = random.Random(most)
    rows = {"few": [1.0, 2.0, 3.0, 4.0], "one": [7.5], "ties": [rng.choice([0.0, 1.0, 1.0, 5.0]) for _ in range(3000)],
            "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(5000)], "mixed": [2.0] * 900 + [rng.random() for _ in range(300)]}
    table = [(f, v) for f, vs in rows.items() for v in vs] + [("none", None), ("few", None)]
    found = S.factor_value_quantiles_exact(spark.createDataFrame(table, "factor string, value double").repartition(5)).collect()
    want = {(f, k / 10): sorted(vs)[-(-k * len(vs) // 10) - 1] for f, vs in rows.items() for k in range(1, 10)}
    assert {(r.factor, r.q): r.value for r in found} == want and len(found) == len(want)


def test_exact_deciles_of_the_panel(spark):
    found = {(r.factor, round(r.q * 10)): r.value for r in research.factor_value_quantiles_exact(spark, data_dir("sf0.01")).collect()}
    values = V.factor_values(clean_bars(read_table(spark, data_dir("sf0.01"), "bars"))).where("value IS NOT NULL").toPandas()
    for name, group in values.groupby("factor"):
        some = np.sort(group.value)
        assert [found[name, k] for k in range(1, 10)] == pytest.approx([some[math.ceil(k * len(some) / 10) - 1] for k in range(1, 10)], rel=1e-9)
