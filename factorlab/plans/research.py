"""Factor evaluation and scoring jobs over the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.functions import series
from factorlab.operators import factors as FV
from factorlab.operators import formulas
from factorlab.operators.model import return_model_train as train_return_model
from factorlab.operators import redundancy
from factorlab.operators import scoring as S
from factorlab.operators import signals
from factorlab.operators.catalog import catalog_dedup
from factorlab.plans.catalog import catalog_rows, factor_candidates, registry
from factorlab.plans.panel import clean, history
from factorlab.session import checkpoint_root
from factorlab.sources.tables import read_table
from factorlab.plans.sql_common import CLEAN_BARS_CTE, FACTORS_CTE, HISTORY_CTE


def _series_job(spark, root, column, name="value"):
    panel = clean(spark, root)
    return panel.select("instrument", "datetime", column.alias(name))


def ts_lag(spark: SparkSession, root: str) -> DataFrame:
    """Close 5 bars earlier."""
    return _series_job(spark, root, series.ts_lag("close", 5))


def ts_mean(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 20-bar mean close."""
    return _series_job(spark, root, series.ts_mean("close", 20))


def ts_std(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 20-bar sample deviation of close."""
    return _series_job(spark, root, series.ts_std("close", 20))


def ts_corr(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 20-bar correlation of close and volume."""
    return _series_job(spark, root, series.ts_corr("close", "volume", 20))


def momentum(spark: SparkSession, root: str) -> DataFrame:
    """Momentum for n = 5 and n = 10, both from one pass over the panel."""
    panel = clean(spark, root)
    wide = panel.select("instrument", "datetime", series.momentum(5).alias("m5"), series.momentum(10).alias("m10"))
    return wide.select(F.explode(F.array(
        F.struct(F.lit(5).alias("n"), "instrument", "datetime", F.col("m5").alias("value")),
        F.struct(F.lit(10).alias("n"), "instrument", "datetime", F.col("m10").alias("value")))).alias("s")
    ).select("s.*")


def volume_momentum(spark: SparkSession, root: str) -> DataFrame:
    return _series_job(spark, root, series.volume_momentum(20))


def forward_return(spark: SparkSession, root: str) -> DataFrame:
    return _series_job(spark, root, series.forward_return(1))


def field_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    panel = clean(spark, root)
    return panel.select("instrument", "datetime", series.daily_range().alias("range"),
                        series.intraday_return().alias("intraday"))


def factor_values(spark: SparkSession, root: str) -> DataFrame:
    return FV.factor_values(clean(spark, root))


def custom_factor(spark: SparkSession, root: str) -> DataFrame:
    """Example caller function: 5-bar exponentially weighted mean of close over its 20-bar mean."""
    def ewm_ratio(pdf):
        close = pdf["close"]
        return close.ewm(span=5, adjust=False, ignore_na=True).mean() / close.rolling(20, min_periods=1).mean()
    return FV.custom_factor(clean(spark, root), ewm_ratio, name="EWM5_OVER_MEAN20", columns=("close",))


def factor_ic(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_ic(clean(spark, root))


def factor_ic_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_ic_summary(S.factor_ic(clean(spark, root)))


def momentum_ic_report(spark: SparkSession, root: str) -> DataFrame:
    return S.momentum_ic_report(history(spark, root), n=10)


def factor_rank_ic(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_rank_ic(clean(spark, root))


def factor_sharpe(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_sharpe(clean(spark, root))


def factor_group_returns(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_group_returns(clean(spark, root))


def factor_autocorr(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_autocorr(clean(spark, root))


def factor_correlation(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_correlation(clean(spark, root))


def factor_ic_decay(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_ic_decay(clean(spark, root))


def universe_ic(spark: SparkSession, root: str) -> DataFrame:
    return S.universe_ic(clean(spark, root), read_table(spark, root, "memberships"))


def factor_ic_rolling(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_ic_rolling(S.factor_ic(clean(spark, root)), 20)


def factor_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily turnover of each standard factor's top quintile."""
    return S.factor_turnover(FV.factor_values(clean(spark, root)), groups=5)


def factor_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.factor_value_quantiles(FV.factor_values(clean(spark, root)))


def catalog_score(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every formula that the mining runs discovered, over the clean panel."""
    return formulas.catalog_score(catalog_rows(spark, root), clean(spark, root))


def catalog_redundancy(spark: SparkSession, root: str) -> DataFrame:
    """Groups of discovered formulas that carry the same signal."""
    return redundancy.catalog_redundancy(catalog_rows(spark, root), clean(spark, root))


def factor_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Daily portfolio returns, equity and drawdown of each standard factor's top fifth."""
    return S.factor_backtest(clean(spark, root))


def factor_value_quantiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact deciles of each standard factor's values."""
    return S.factor_value_quantiles_exact(FV.factor_values(clean(spark, root)))


def catalog_live_ic(spark: SparkSession, root: str) -> DataFrame:
    """Did each discovered formula go on predicting returns after the day it was found?"""
    checkpoint_root(spark)
    candidates = factor_candidates(spark, root).checkpoint()
    found = signals.discoveries(candidates, read_table(spark, root, "workspace_files"))
    return signals.catalog_live_ic(catalog_dedup(candidates), found, clean(spark, root))


def combined_signal(spark: SparkSession, root: str) -> DataFrame:
    """Daily score of each instrument from all discovered formulas."""
    return signals.combined_signal(catalog_rows(spark, root), clean(spark, root))


def catalog_novelty(spark: SparkSession, root: str) -> DataFrame:
    """What discovered formulas add to the standard factors."""
    return signals.catalog_novelty(catalog_rows(spark, root), clean(spark, root))


def mining_yield(spark: SparkSession, root: str) -> DataFrame:
    """New and strong signals by chat model and iteration setting."""
    checkpoint_root(spark)
    candidates, panel = factor_candidates(spark, root).checkpoint(), clean(spark, root)
    rows = catalog_dedup(candidates).select("run_id", "expression").checkpoint()
    found = signals.discoveries(candidates, read_table(spark, root, "workspace_files"))
    return signals.mining_yield(registry(spark, root), found, redundancy.catalog_redundancy(rows, panel),
                                formulas.catalog_score(rows, panel))


def return_model_train(spark: SparkSession, root: str) -> DataFrame:
    """Linear model of next-bar return on the standard factors; out-of-sample IC after a 70% date split."""
    return train_return_model(clean(spark, root))


# ------------------------------------------ the same jobs as SQL (DuckDB dialect)

_SERIES = f"""WITH {CLEAN_BARS_CTE}
SELECT instrument, datetime, {{expr}} AS value FROM clean
WINDOW w AS (PARTITION BY instrument ORDER BY datetime)"""

TS_LAG_SQL = _SERIES.format(expr="lag(close, 5) OVER w")
TS_MEAN_SQL = _SERIES.format(expr="avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)")
TS_STD_SQL = _SERIES.format(expr="stddev_samp(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)")
TS_CORR_SQL = f"""WITH {CLEAN_BARS_CTE},
m AS (SELECT instrument, datetime,
        CASE WHEN close IS NOT NULL AND volume IS NOT NULL THEN close END AS x,
        CASE WHEN close IS NOT NULL AND volume IS NOT NULL THEN volume END AS y FROM clean)
SELECT instrument, datetime,
  covar_samp(x, y) OVER f / nullif(stddev_samp(x) OVER f * stddev_samp(y) OVER f, 0) AS value
FROM m WINDOW f AS (PARTITION BY instrument ORDER BY datetime ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""
MOMENTUM_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT 5 AS n, instrument, datetime, close / nullif(lag(close, 5) OVER w, 0) - 1 AS value FROM clean
WINDOW w AS (PARTITION BY instrument ORDER BY datetime)
UNION ALL
SELECT 10 AS n, instrument, datetime, close / nullif(lag(close, 10) OVER w, 0) - 1 AS value FROM clean
WINDOW w AS (PARTITION BY instrument ORDER BY datetime)"""
VOLUME_MOMENTUM_SQL = _SERIES.format(
    expr="(close / nullif(lag(close, 20) OVER w, 0) - 1) * "
         "(volume / nullif(avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0))")
FORWARD_RETURN_SQL = _SERIES.format(expr="lead(close, 1) OVER w / nullif(close, 0) - 1")
FIELD_ARITHMETIC_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT instrument, datetime, (high - low) / nullif(close, 0) AS range, close / nullif(open, 0) - 1 AS intraday
FROM clean"""
FACTOR_VALUES_SQL = f"WITH {FACTORS_CTE} SELECT factor, instrument, datetime, value FROM fv"
FACTOR_IC_SQL = f"WITH {FACTORS_CTE} SELECT factor, datetime, ic, pairs FROM ic"
FACTOR_IC_SUMMARY_SQL = f"""WITH {FACTORS_CTE}
SELECT factor, count(ic) AS days, avg(ic) AS ic_mean, stddev_samp(ic) AS ic_std,
       avg(ic) / nullif(stddev_samp(ic), 0) AS ic_ir
FROM ic GROUP BY factor"""
MOMENTUM_IC_REPORT_SQL = f"""WITH {HISTORY_CTE},
f AS (SELECT datetime, close / nullif(lag(close, 10) OVER w, 0) - 1 AS v,
             lead(close, 1) OVER w / nullif(close, 0) - 1 AS l
      FROM history WINDOW w AS (PARTITION BY instrument ORDER BY datetime)),
d AS (SELECT datetime, covar_samp(v, l) / nullif(stddev_samp(v) * stddev_samp(l), 0) AS ic
      FROM f WHERE v IS NOT NULL AND l IS NOT NULL GROUP BY datetime HAVING count(*) >= 3)
SELECT count(ic) AS days, avg(ic) AS ic_mean, avg(ic) / nullif(stddev_samp(ic), 0) AS ic_ir FROM d"""
FACTOR_RANK_IC_SQL = f"""WITH {FACTORS_CTE},
r AS (SELECT factor, datetime,
        rank() OVER (PARTITION BY factor, datetime ORDER BY value)
          + (count(*) OVER (PARTITION BY factor, datetime, value) - 1) / 2.0 AS rv,
        rank() OVER (PARTITION BY factor, datetime ORDER BY label)
          + (count(*) OVER (PARTITION BY factor, datetime, label) - 1) / 2.0 AS rl
      FROM pairs)
SELECT factor, datetime, covar_samp(rv, rl) / nullif(stddev_samp(rv) * stddev_samp(rl), 0) AS rank_ic,
       count(*) AS pairs
FROM r GROUP BY factor, datetime HAVING count(*) >= 3"""
FACTOR_SHARPE_SQL = f"""WITH {FACTORS_CTE},
d AS (SELECT factor, datetime, label, value - avg(value) OVER (PARTITION BY factor, datetime) AS d FROM pairs),
daily AS (SELECT factor, datetime, sum(d * label) / sum(abs(d)) AS ret FROM d GROUP BY factor, datetime
          HAVING sum(abs(d)) > 0)
SELECT factor, count(ret) AS days, avg(ret) AS mean_return,
       avg(ret) / nullif(stddev_samp(ret), 0) * sqrt(252) AS sharpe
FROM daily GROUP BY factor"""
FACTOR_GROUP_RETURNS_SQL = f"""WITH {FACTORS_CTE},
k AS (SELECT *, row_number() OVER (PARTITION BY factor, datetime ORDER BY value, instrument) AS k,
             count(*) OVER (PARTITION BY factor, datetime) AS n FROM pairs),
g AS (SELECT factor, datetime, CAST(floor((k - 1) * 5 / n) + 1 AS INTEGER) AS grp, label FROM k WHERE n >= 5),
daily AS (SELECT factor, datetime, grp, avg(label) AS r FROM g GROUP BY ALL)
SELECT factor, grp, count(r) AS days, avg(r) AS avg_return FROM daily GROUP BY factor, grp"""
FACTOR_AUTOCORR_SQL = f"""WITH {FACTORS_CTE},
p AS (SELECT factor, datetime, value,
        lag(value) OVER (PARTITION BY factor, instrument ORDER BY datetime) AS prev FROM fv),
d AS (SELECT factor, datetime, covar_samp(value, prev) / nullif(stddev_samp(value) * stddev_samp(prev), 0) AS c
      FROM p WHERE value IS NOT NULL AND prev IS NOT NULL GROUP BY factor, datetime HAVING count(*) >= 3)
SELECT factor, count(c) AS days, avg(c) AS mean_autocorr FROM d WHERE c IS NOT NULL GROUP BY factor"""
FACTOR_CORRELATION_SQL = f"""WITH {FACTORS_CTE},
j AS (SELECT a.factor AS factor_a, b.factor AS factor_b, a.datetime, a.value AS va, b.value AS vb
      FROM fv a JOIN fv b ON a.instrument = b.instrument AND a.datetime = b.datetime AND a.factor < b.factor
      WHERE a.value IS NOT NULL AND b.value IS NOT NULL),
d AS (SELECT factor_a, factor_b, datetime, covar_samp(va, vb) / nullif(stddev_samp(va) * stddev_samp(vb), 0) AS c
      FROM j GROUP BY ALL HAVING count(*) >= 3)
SELECT factor_a, factor_b, count(c) AS days, avg(c) AS mean_corr FROM d WHERE c IS NOT NULL
GROUP BY factor_a, factor_b"""
FACTOR_IC_DECAY_SQL = f"""WITH {FACTORS_CTE},
h AS (SELECT factor, datetime, value, 1 AS horizon, label1 AS label FROM fv
      UNION ALL SELECT factor, datetime, value, 2, label2 FROM fv
      UNION ALL SELECT factor, datetime, value, 3, label3 FROM fv
      UNION ALL SELECT factor, datetime, value, 4, label4 FROM fv
      UNION ALL SELECT factor, datetime, value, 5, label5 FROM fv),
d AS (SELECT factor, horizon, datetime, covar_samp(value, label) / nullif(stddev_samp(value) * stddev_samp(label), 0)
        AS ic FROM h WHERE value IS NOT NULL AND label IS NOT NULL GROUP BY ALL HAVING count(*) >= 3)
SELECT factor, CAST(horizon AS INTEGER) AS horizon, count(ic) AS days, avg(ic) AS ic_mean FROM d
GROUP BY factor, horizon"""
UNIVERSE_IC_SQL = f"""WITH {FACTORS_CTE},
mem AS (SELECT DISTINCT m.market, p.factor, p.datetime, p.instrument, p.value, p.label
        FROM pairs p JOIN memberships m ON m.instrument = p.instrument AND m.start_date <= p.datetime
             AND (m.end_date IS NULL OR p.datetime <= m.end_date)),
d AS (SELECT market, factor, datetime,
        covar_samp(value, label) / nullif(stddev_samp(value) * stddev_samp(label), 0) AS ic
      FROM mem GROUP BY ALL HAVING count(*) >= 3)
SELECT market, factor, count(ic) AS days, avg(ic) AS ic_mean FROM d GROUP BY market, factor"""
FACTOR_IC_ROLLING_SQL = f"""WITH {FACTORS_CTE}
SELECT factor, datetime, avg(ic) OVER f AS ic_mean_w, count(ic) OVER f AS ic_days FROM ic
WINDOW f AS (PARTITION BY factor ORDER BY datetime ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""
FACTOR_TURNOVER_SQL = f"""WITH {FACTORS_CTE},
v AS (SELECT factor, datetime, instrument, value FROM fv WHERE value IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY factor, datetime ORDER BY value, instrument) AS k,
             count(*) OVER (PARTITION BY factor, datetime) AS n FROM v),
top AS (SELECT factor, datetime, instrument FROM k WHERE n >= 5 AND floor((k - 1) * 5 / n) + 1 = 5),
d AS (SELECT DISTINCT factor, datetime FROM top),
p AS (SELECT factor, datetime, lag(datetime) OVER (PARTITION BY factor ORDER BY datetime) AS prev FROM d),
daily AS (SELECT t.factor, t.datetime,
            1.0 - count(b.instrument) / count(*) AS turnover
          FROM top t JOIN p ON t.factor = p.factor AND t.datetime = p.datetime AND p.prev IS NOT NULL
          LEFT JOIN top b ON b.factor = t.factor AND b.datetime = p.prev AND b.instrument = t.instrument
          GROUP BY t.factor, t.datetime)
SELECT factor, count(*) AS days, avg(turnover) AS mean_turnover FROM daily GROUP BY factor"""
