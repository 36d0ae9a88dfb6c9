"""Panel preparation jobs over the delivered daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import panel as P
from factorlab.sources.tables import read_table
from factorlab.plans.sql_common import CLEAN_BARS_CTE, HISTORY_CTE


def clean(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_bars(read_table(spark, root, "bars"))


def history(spark: SparkSession, root: str) -> DataFrame:
    return P.panel_history(clean(spark, root))


def panel_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars on or after 2008-01-01."""
    return history(spark, root)


def panel_period(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars from 2018-01-01 to 2020-12-31 inclusive."""
    return P.panel_period(clean(spark, root))


def panel_instruments(spark: SparkSession, root: str) -> DataFrame:
    return P.panel_instruments(history(spark, root))


def panel_calendar(spark: SparkSession, root: str) -> DataFrame:
    return P.panel_calendar(history(spark, root))


def first_instruments(spark: SparkSession, root: str) -> DataFrame:
    return P.first_instruments(history(spark, root), 100)


def trailing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the last 504 dates of the history panel of the first 100 instruments."""
    hist = history(spark, root)
    chosen = P.restrict(hist, P.first_instruments(hist, 100))
    return P.trailing_dates(chosen, 504)


def panel_sample(spark: SparkSession, root: str) -> DataFrame:
    return P.panel_sample(clean(spark, root))


def panel_order(spark: SparkSession, root: str) -> DataFrame:
    return P.panel_order(history(spark, root))


def panel_manifest(spark: SparkSession, root: str) -> DataFrame:
    return P.panel_manifest(clean(spark, root), F.current_timestamp())


def panel_scan(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars of the members of market 'all' on each date (unbounded range)."""
    return P.panel_scan(clean(spark, root), read_table(spark, root, "memberships"), market="all")


def universe_size(spark: SparkSession, root: str) -> DataFrame:
    return P.universe_size(read_table(spark, root, "memberships"), read_table(spark, root, "calendar_days"))


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return P.bar_gaps(read_table(spark, root, "bars"), read_table(spark, root, "calendar_days"))


def bars_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return P.bars_quality_report(read_table(spark, root, "bars"))


# ------------------------------------------ the same jobs as SQL (DuckDB dialect)

PANEL_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

PANEL_PERIOD_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT * FROM clean WHERE datetime BETWEEN DATE '2018-01-01' AND DATE '2020-12-31'"""

PANEL_INSTRUMENTS_SQL = f"""WITH {HISTORY_CTE}
SELECT instrument, min(datetime) AS first_date, max(datetime) AS last_date, count(DISTINCT datetime) AS bar_count
FROM history GROUP BY instrument"""

PANEL_CALENDAR_SQL = f"""WITH {HISTORY_CTE}
SELECT datetime, count(DISTINCT instrument) AS instrument_count FROM history GROUP BY datetime"""

FIRST_INSTRUMENTS_SQL = f"""WITH {HISTORY_CTE},
firsts AS (SELECT instrument, min(datetime) AS first_date FROM history GROUP BY instrument)
SELECT instrument, first_date, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY first_date, instrument) AS INTEGER) AS rank FROM firsts)
WHERE rank <= 100"""

TRAILING_DATES_SQL = f"""WITH {HISTORY_CTE},
firsts AS (SELECT instrument, min(datetime) AS first_date FROM history GROUP BY instrument),
chosen AS (SELECT instrument FROM firsts ORDER BY first_date, instrument LIMIT 100),
restricted AS (SELECT * FROM history WHERE instrument IN (SELECT instrument FROM chosen)),
dates AS (SELECT DISTINCT datetime FROM restricted ORDER BY datetime DESC LIMIT 504)
SELECT * FROM restricted WHERE datetime IN (SELECT datetime FROM dates)"""

PANEL_SAMPLE_SQL = f"""WITH {HISTORY_CTE},
period AS (SELECT * FROM clean WHERE datetime BETWEEN DATE '2018-01-01' AND DATE '2020-12-31'),
src AS (SELECT * FROM history UNION ALL
        SELECT * FROM period WHERE NOT EXISTS (SELECT 1 FROM history)),
firsts AS (SELECT instrument, min(datetime) AS first_date FROM src GROUP BY instrument),
chosen AS (SELECT instrument FROM firsts ORDER BY first_date, instrument LIMIT 100),
dated AS (SELECT *, 'period' AS branch FROM period WHERE instrument IN (SELECT instrument FROM chosen)),
restricted AS (SELECT * FROM history WHERE instrument IN (SELECT instrument FROM chosen)),
dates AS (SELECT DISTINCT datetime FROM restricted ORDER BY datetime DESC LIMIT 504),
fallback AS (SELECT *, 'fallback' AS branch FROM restricted WHERE datetime IN (SELECT datetime FROM dates))
SELECT * FROM dated WHERE EXISTS (SELECT 1 FROM period)
UNION ALL SELECT * FROM fallback WHERE NOT EXISTS (SELECT 1 FROM period)"""

PANEL_ORDER_SQL = f"""WITH {HISTORY_CTE}
SELECT datetime, instrument, row_number() OVER (ORDER BY datetime, instrument) AS position FROM history"""

PANEL_SCAN_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT * FROM clean c WHERE EXISTS (
  SELECT 1 FROM memberships m WHERE m.market = 'all' AND m.instrument = c.instrument
    AND m.start_date <= c.datetime AND (m.end_date IS NULL OR c.datetime <= m.end_date))"""

UNIVERSE_SIZE_SQL = """
SELECT m.market, c.trade_date, count(DISTINCT m.instrument) AS members
FROM calendar_days c JOIN memberships m
  ON m.start_date <= c.trade_date AND (m.end_date IS NULL OR c.trade_date <= m.end_date)
GROUP BY m.market, c.trade_date"""

BAR_GAPS_SQL = """
WITH cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS idx FROM calendar_days),
b AS (SELECT DISTINCT instrument, datetime FROM bars),
ends AS (SELECT instrument, min(datetime) AS first, max(datetime) AS last FROM b GROUP BY instrument),
inside AS (SELECT e.instrument, c.trade_date, c.idx FROM ends e JOIN cal c
           ON c.trade_date > e.first AND c.trade_date < e.last),
missing AS (SELECT i.* FROM inside i WHERE NOT EXISTS (
              SELECT 1 FROM b WHERE b.instrument = i.instrument AND b.datetime = i.trade_date)),
runs AS (SELECT *, idx - row_number() OVER (PARTITION BY instrument ORDER BY idx) AS grp FROM missing)
SELECT instrument, min(trade_date) AS gap_start, max(trade_date) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days
FROM runs GROUP BY instrument, grp"""

BARS_QUALITY_REPORT_SQL = """
WITH g AS (
  SELECT instrument, datetime, open, close, high, low, volume, adj_factor, count(*) AS copies
  FROM bars GROUP BY ALL),
f AS (
  SELECT instrument, datetime, copies,
    coalesce((lower(CAST(open AS VARCHAR)) = 'nan') OR (lower(CAST(close AS VARCHAR)) = 'nan') OR (lower(CAST(high AS VARCHAR)) = 'nan') OR (lower(CAST(low AS VARCHAR)) = 'nan'), false) AS is_nan,
    volume IS NULL AS null_volume,
    (coalesce(CASE WHEN (lower(CAST(open AS VARCHAR)) = 'nan') THEN NULL ELSE open END <= 0, false)
     OR coalesce(CASE WHEN (lower(CAST(close AS VARCHAR)) = 'nan') THEN NULL ELSE close END <= 0, false)
     OR coalesce(CASE WHEN (lower(CAST(high AS VARCHAR)) = 'nan') THEN NULL ELSE high END <= 0, false)
     OR coalesce(CASE WHEN (lower(CAST(low AS VARCHAR)) = 'nan') THEN NULL ELSE low END <= 0, false)
     OR coalesce(CASE WHEN (lower(CAST(high AS VARCHAR)) = 'nan') THEN NULL ELSE high END < CASE WHEN (lower(CAST(low AS VARCHAR)) = 'nan') THEN NULL ELSE low END,
                 false)) AS invalid
  FROM g)
SELECT instrument, sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS duplicate_rows,
  count(*) FILTER (WHERE is_nan) AS nan_bars, count(*) FILTER (WHERE null_volume) AS null_volume,
  count(*) FILTER (WHERE invalid) AS invalid_bars, min(datetime) AS first_date, max(datetime) AS last_date
FROM f GROUP BY instrument"""
