"""Daily panel preparation: cleaning, cuts, universes, samples and audits.

The clean panel has one row per (instrument, datetime).  Cuts are plain filters
so they reach the Parquet scan; universes are semi-joins; sample selection uses
top-n aggregates whose size is bounded by the parameter ``n``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.operators.sizing import broadcast_bounded

PRICE_COLS = ("open", "close", "high", "low")
NUMERIC_COLS = ("open", "close", "high", "low", "volume", "adj_factor")
BAR_COLS = ("instrument", "datetime") + NUMERIC_COLS

HISTORY_START = "2008-01-01"
PERIOD_START = "2018-01-01"
PERIOD_END = "2020-12-31"


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def nan_to_null(df: DataFrame, cols=NUMERIC_COLS) -> DataFrame:
    """NaN (and nothing else) becomes NULL so averages and comparisons behave."""
    return df.withColumns({c: F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c))
                           for c in cols})


def invalid_reason() -> Column:
    """Why a bar is invalid, or NULL when it is valid.

    A non-NULL price that is zero or negative, or high below low when both are
    present, makes a bar invalid.  Halted days (all prices NULL) are valid.
    """
    non_positive = None
    for c in PRICE_COLS:
        cond = F.col(c).isNotNull() & (F.col(c) <= 0)
        non_positive = cond if non_positive is None else (non_positive | cond)
    inverted = F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("high") < F.col("low"))
    return (F.when(non_positive, F.lit("non_positive_price"))
            .when(inverted, F.lit("high_below_low")))


def ingest_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered bars into the clean panel and a quarantine of invalid bars.

    Exact duplicate rows count once.  Rows that agree on (instrument, datetime)
    are copies of each other, so one row per key is kept.
    """
    # De-duplication is an aggregate, so copies collapse inside each map task
    # before any shuffle: even a bar delivered millions of times costs one row
    # per task.  The de-duplicated panel holds one row per instrument and day,
    # so the later per-instrument windows have bounded partitions.
    bars = nan_to_null(raw.select(*BAR_COLS)).dropDuplicates(["instrument", "datetime"])
    tagged = bars.withColumn("reason", invalid_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def clean_bars(raw: DataFrame) -> DataFrame:
    return ingest_bars(raw)[0]


def panel_history(panel: DataFrame, start=HISTORY_START) -> DataFrame:
    """Bars on or after the history cutoff."""
    return panel.where(F.col("datetime") >= _date(start))


def panel_period(panel: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Bars inside the sample period, both ends inclusive."""
    return panel.where(F.col("datetime").between(_date(start), _date(end)))


def panel_instruments(panel: DataFrame) -> DataFrame:
    """Each instrument with its first and last date and number of dates."""
    return (panel.groupBy("instrument")
            .agg(F.min("datetime").alias("first_date"), F.max("datetime").alias("last_date"),
                 F.count_distinct("datetime").alias("bar_count")))


def panel_calendar(panel: DataFrame) -> DataFrame:
    """Distinct dates present in the panel, with the number of instruments that day."""
    return panel.groupBy("datetime").agg(F.count_distinct("instrument").alias("instrument_count"))


def first_instruments(panel: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` instruments by first appearance in (date, instrument) order.

    Only the aggregated first dates are sorted, and only ``n`` of them survive
    the top-n step, so the ranking window sees at most ``n`` rows.
    """
    firsts = panel.groupBy("instrument").agg(F.min("datetime").alias("first_date"))
    top = firsts.orderBy("first_date", "instrument").limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("first_date", "instrument")))


def trailing_dates(panel: DataFrame, n: int = 504) -> DataFrame:
    """Bars on the last ``n`` distinct dates of the panel (not ``n`` rows per instrument)."""
    dates = panel.select("datetime").distinct().orderBy(F.col("datetime").desc()).limit(n)
    return panel.join(broadcast_bounded(dates, n), "datetime", "left_semi").select(*panel.columns)


def restrict(panel: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars of the instruments listed in ``universe``."""
    return panel.join(universe.select("instrument"), "instrument", "left_semi")


def panel_sample(panel: DataFrame, cutoff=HISTORY_START, start=PERIOD_START, end=PERIOD_END,
                 n_instruments: int = 100, n_dates: int = 504) -> DataFrame:
    """The small sample panel, with a ``branch`` column saying which rule built it.

    The universe is chosen from the history panel (or from the period slice when
    the history is empty).  When the period slice of the clean panel has rows,
    the sample is the universe's bars in the period -- possibly none.  Otherwise
    it falls back to the universe's history bars on their last ``n_dates`` dates.
    """
    history = panel_history(panel, cutoff)
    period = panel_period(panel, start, end)
    # Both emptiness tests in one aggregate pass over the panel.
    flags = panel.agg(
        F.max(F.when(F.col("datetime") >= _date(cutoff), 1)).alias("has_history"),
        F.max(F.when(F.col("datetime").between(_date(start), _date(end)), 1)).alias("has_period")).first()
    source = history if flags["has_history"] else period
    # At most n_instruments rows: a proven bound for the broadcast.
    universe = broadcast_bounded(first_instruments(source, n_instruments).select("instrument"), n_instruments)
    if flags["has_period"]:
        out = period.join(universe, "instrument", "left_semi").withColumn("branch", F.lit("period"))
    else:
        chosen = history.join(universe, "instrument", "left_semi")
        out = trailing_dates(chosen, n_dates).withColumn("branch", F.lit("fallback"))
    return out.select(*BAR_COLS, "branch")


def panel_order(panel: DataFrame) -> DataFrame:
    """Publication position of every bar in (datetime, instrument) order, from 1.

    Positions are built without a global sort: each date's offset is the number
    of bars on earlier dates (a small per-date table), plus the bar's rank among
    that date's instruments.
    """
    keys = panel.select("datetime", "instrument")
    per_date = keys.groupBy("datetime").agg(F.count("*").alias("n"))
    offsets = per_date.withColumn(
        "offset",
        F.coalesce(F.sum("n").over(Window.orderBy("datetime")
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = keys.withColumn("rn", F.row_number().over(
        Window.partitionBy("datetime").orderBy("instrument")))
    return (ranked.join(offsets.select("datetime", "offset"), "datetime")
            .select("datetime", "instrument", (F.col("offset") + F.col("rn")).cast("bigint").alias("position")))


def panel_manifest(panel: DataFrame, exported_at) -> DataFrame:
    """One-row manifest: symbol count and date range (NULL range for an empty panel)."""
    ts = exported_at if isinstance(exported_at, Column) else F.lit(exported_at).cast("timestamp")
    agg = panel.agg(F.count_distinct("instrument").alias("symbol_count"),
                    F.min("datetime").alias("lo"), F.max("datetime").alias("hi"))
    return agg.select(
        ts.alias("exported_at"),
        F.col("symbol_count").cast("bigint"),
        F.when(F.col("lo").isNotNull(),
               F.struct(F.date_format("lo", "yyyy-MM-dd").alias("start"),
                        F.date_format("hi", "yyyy-MM-dd").alias("end"))).alias("date_range"))


def in_membership(date_col: Column, m_start: Column, m_end: Column) -> Column:
    return (m_start <= date_col) & (m_end.isNull() | (date_col <= m_end))


def panel_scan(panel: DataFrame, memberships: DataFrame, market: str = "all",
               start=None, end=None) -> DataFrame:
    """Bars of a market's members on each date inside an optional date range."""
    bars = panel
    if start is not None:
        bars = bars.where(F.col("datetime") >= _date(start))
    if end is not None:
        bars = bars.where(F.col("datetime") <= _date(end))
    m = (memberships.where(F.col("market") == market)
         .where(F.col("end_date").isNull() | (F.col("start_date") <= F.col("end_date")))
         .select(F.col("instrument").alias("m_instrument"), "start_date", "end_date"))
    cond = ((bars["instrument"] == m["m_instrument"])
            & in_membership(bars["datetime"], m["start_date"], m["end_date"]))
    return bars.join(m, cond, "left_semi").select(*BAR_COLS)


FAR_FUTURE = "9999-12-31"


def merged_spans(memberships: DataFrame) -> DataFrame:
    """Membership spans with overlaps merged per (market, instrument).

    Spans with start after end are dropped; a NULL end means still a member.
    After merging, a day lies in at most one span of a market and instrument, so
    joins against the spans never repeat a bar.  The window runs over one
    instrument's spans in one market, a handful of rows.
    """
    far = F.to_date(F.lit(FAR_FUTURE))
    spans = (memberships.where(F.col("end_date").isNull() | (F.col("start_date") <= F.col("end_date")))
             .select("market", "instrument", "start_date", F.coalesce("end_date", far).alias("e"))
             .distinct())
    w = Window.partitionBy("market", "instrument").orderBy("start_date", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    tagged = spans.withColumn("new", F.when(prev_end.isNull() | (F.col("start_date") > prev_end), 1).otherwise(0))
    grouped = tagged.withColumn("grp", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy("market", "instrument", "grp").agg(F.min("start_date").alias("start_date"),
                                                               F.max("e").alias("e"))
    return merged.select("market", "instrument", "start_date",
                         F.when(F.col("e") == far, F.lit(None).cast("date")).otherwise(F.col("e")).alias("end_date"))


def with_markets(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Rows of ``df`` (instrument, datetime, ...) once per market the instrument belongs to that day."""
    m = merged_spans(memberships).select("market", F.col("instrument").alias("m_instrument"),
                                         F.col("start_date").alias("m_start"), F.col("end_date").alias("m_end"))
    cond = (df["instrument"] == m["m_instrument"]) & in_membership(df["datetime"], m["m_start"], m["m_end"])
    return df.join(m, cond, "inner").drop("m_instrument", "m_start", "m_end")


def calendar_bounds(calendar: DataFrame):
    """First and last trading day and the number of trading days (one aggregated row)."""
    row = calendar.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"),
                       F.count_distinct("trade_date").alias("n")).first()
    return row["lo"], row["hi"], int(row["n"] or 0)


def universe_size(memberships: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct member instruments of each market on each trading day.

    Each span is expanded to its days (clipped to the calendar range) and matched
    to the trading calendar, whose counted size bounds its broadcast.
    """
    cal = calendar.select("trade_date").distinct()
    lo, hi, n_days = calendar_bounds(cal)
    if lo is None:
        return memberships.sparkSession.createDataFrame([], "market string, trade_date date, members bigint")
    spans = (merged_spans(memberships)
             .select("market", "instrument",
                     F.greatest("start_date", _date(lo)).alias("s"),
                     F.least(F.coalesce("end_date", _date(hi)), _date(hi)).alias("e"))
             .where(F.col("s") <= F.col("e")))
    days = spans.select("market", "instrument", F.explode(F.sequence("s", "e")).alias("trade_date"))
    members = days.join(broadcast_bounded(cal, n_days), "trade_date", "left_semi")
    # Merged spans never overlap, so each member-day appears once: a plain count suffices.
    return members.groupBy("market", "trade_date").agg(F.count("*").alias("members"))


def bar_gaps(raw_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Maximal runs of trading days without a bar, strictly inside each instrument's history.

    Every delivered row counts as present.  Trading days get a dense index from
    the fixed-size calendar, and each day of the calendar range records how many
    trading days lie on or before it.  Consecutive boundaries -- the first and
    last bar date and every bar on a trading day -- then give each gap's first
    and last missing index directly, with no per-instrument calendar expansion.
    Bars on non-trading days inside the history neither fill nor split a gap.
    """
    spark = raw_bars.sparkSession
    cal = calendar.select("trade_date").distinct()
    lo, hi, n_total = calendar_bounds(cal)
    if lo is None:
        return spark.createDataFrame([], "instrument string, gap_start date, gap_end date, missing_days int")
    idx = cal.withColumn("idx", F.row_number().over(Window.orderBy("trade_date")))
    all_days = (spark.range(1).select(F.explode(F.sequence(_date(lo), _date(hi))).alias("day"))
                .join(idx.withColumnRenamed("trade_date", "day"), "day", "left")
                .withColumn("is_trading", F.col("idx").isNotNull())
                .withColumn("pos", F.count("idx").over(Window.orderBy("day")
                                                       .rowsBetween(Window.unboundedPreceding, 0)))
                .select("day", "pos", "is_trading"))
    # Copies collapse map-side in the distinct aggregate before any shuffle.
    bars = raw_bars.select("instrument", "datetime").distinct()
    ends = bars.groupBy("instrument").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    trading = bars.join(broadcast_bounded(cal.withColumnRenamed("trade_date", "datetime"), n_total),
                        "datetime", "left_semi")
    points = (trading.unionByName(ends.select("instrument", F.col("first").alias("datetime")))
              .unionByName(ends.select("instrument", F.col("last").alias("datetime")))
              .distinct())
    span_days = (hi - lo).days + 1
    located = (points.join(broadcast_bounded(all_days, span_days), points["datetime"] == all_days["day"], "left")
               .select("instrument", "datetime",
                       F.when(F.col("datetime") < _date(lo), F.lit(0))
                        .when(F.col("datetime") > _date(hi), F.lit(n_total))
                        .otherwise(F.col("pos")).alias("pos"),
                       F.coalesce("is_trading", F.lit(False)).alias("is_trading")))
    w = Window.partitionBy("instrument").orderBy("datetime")
    pairs = located.select("instrument", "pos",
                           F.lead("pos").over(w).alias("next_pos"),
                           F.lead("is_trading").over(w).alias("next_trading"))
    gaps = (pairs.where(F.col("next_pos").isNotNull())
            .select("instrument", (F.col("pos") + 1).alias("first_idx"),
                    (F.col("next_pos") - F.when(F.col("next_trading"), 1).otherwise(0)).alias("last_idx"))
            .where(F.col("last_idx") >= F.col("first_idx")))
    start_lookup = broadcast_bounded(idx.select(F.col("idx").alias("first_idx"), F.col("trade_date").alias("gap_start")),
                                     n_total)
    end_lookup = broadcast_bounded(idx.select(F.col("idx").alias("last_idx"), F.col("trade_date").alias("gap_end")),
                                   n_total)
    return (gaps.join(start_lookup, "first_idx").join(end_lookup, "last_idx")
            .select("instrument", "gap_start", "gap_end",
                    (F.col("last_idx") - F.col("first_idx") + 1).cast("int").alias("missing_days")))


def bars_quality_report(raw_bars: DataFrame) -> DataFrame:
    """Per instrument: raw rows, exact duplicates and defect counts after removing them.

    Grouping by every column counts exact copies (Spark groups NaN with NaN);
    the defect flags are then read once per distinct row.
    """
    distinct_rows = raw_bars.groupBy(*BAR_COLS).agg(F.count("*").alias("copies"))
    nan_any = None
    for c in PRICE_COLS:
        cond = F.isnan(c)
        nan_any = cond if nan_any is None else (nan_any | cond)
    flagged = distinct_rows.select(
        "instrument", "datetime", "copies",
        F.coalesce(nan_any, F.lit(False)).alias("is_nan"),
        F.col("volume").isNull().alias("null_volume"),
        invalid_reason_on_raw().isNotNull().alias("invalid"))
    return (flagged.groupBy("instrument").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        (F.sum("copies") - F.count("*")).cast("bigint").alias("duplicate_rows"),
        F.count_if("is_nan").cast("bigint").alias("nan_bars"),
        F.count_if("null_volume").cast("bigint").alias("null_volume"),
        F.count_if("invalid").cast("bigint").alias("invalid_bars"),
        F.min("datetime").alias("first_date"), F.max("datetime").alias("last_date")))


def invalid_reason_on_raw() -> Column:
    """``invalid_reason`` evaluated on raw columns, reading NaN as NULL."""
    def v(c):
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c))
    non_positive = None
    for c in PRICE_COLS:
        cond = v(c).isNotNull() & (v(c) <= 0)
        non_positive = cond if non_positive is None else (non_positive | cond)
    inverted = v("high").isNotNull() & v("low").isNotNull() & (v("high") < v("low"))
    return F.when(non_positive, F.lit("non_positive_price")).when(inverted, F.lit("high_below_low"))
