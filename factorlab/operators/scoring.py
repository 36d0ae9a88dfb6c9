"""Cross-sectional scoring of factors against forward returns.

Daily statistics group by (factor, datetime): a group holds at most one row per
instrument, and the built-in aggregates combine partially before the shuffle.
Per-factor summaries then group the daily rows, one per trading day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions import series
from factorlab.functions.series import by_instrument, guarded_corr, momentum
from factorlab.operators.factors import factor_frame, factor_label_pairs, label_name, to_long
from factorlab.operators.panel import with_markets
from factorlab.operators.sizing import broadcast_bounded
from factorlab.session import checkpoint_root, work_dir

DECILES = tuple(round(0.1 * k, 1) for k in range(1, 10))


def _pairs(df: DataFrame, value: str = "value", label: str = "label") -> DataFrame:
    return df.where(F.col(value).isNotNull() & F.col(label).isNotNull())


def daily_ic(pairs: DataFrame, keys=("factor", "datetime"), value="value", label="label",
             min_pairs: int = 3, out: str = "ic") -> DataFrame:
    """Pearson correlation of value and label per group of complete pairs."""
    agg = (_pairs(pairs, value, label).groupBy(*keys)
           .agg(guarded_corr(value, label).alias(out), F.count("*").alias("pairs")))
    return agg.where(F.col("pairs") >= min_pairs)


def labelled(panel: DataFrame, factors: dict[str, Column] | None = None, horizon: int = 1) -> DataFrame:
    """(factor, instrument, datetime, value, label) for one label horizon."""
    return (factor_label_pairs(panel, factors, horizons=(horizon,))
            .withColumnRenamed(label_name(horizon), "label"))


def factor_ic(panel: DataFrame, factors: dict[str, Column] | None = None,
              min_pairs: int = 3, horizon: int = 1) -> DataFrame:
    """Daily information coefficient of each factor against the ``horizon``-bar return."""
    return (daily_ic(labelled(panel, factors, horizon), min_pairs=min_pairs)
            .select("factor", "datetime", "ic", F.col("pairs").cast("bigint")))


def ic_summary(ic: DataFrame, keys=("factor",), ic_col: str = "ic") -> DataFrame:
    """Mean, sample deviation and ratio (not annualised) of daily IC values."""
    return (ic.groupBy(*keys)
            .agg(F.count(ic_col).alias("days"), F.avg(ic_col).alias("ic_mean"),
                 F.stddev_samp(ic_col).alias("ic_std"))
            .withColumn("ic_ir", F.try_divide(F.col("ic_mean"), F.col("ic_std"))))


def factor_ic_summary(ic: DataFrame) -> DataFrame:
    return ic_summary(ic).select("factor", F.col("days").cast("bigint"), "ic_mean", "ic_std", "ic_ir")


def momentum_ic_report(history: DataFrame, n: int = 10, min_pairs: int = 3) -> DataFrame:
    """Does ``n``-bar momentum predict the next bar's return?  One row: days, ic_mean, ic_ir."""
    ic = factor_ic(history, {f"MOM_{n}": momentum(n)}, min_pairs=min_pairs)
    return ic.agg(F.count("ic").cast("bigint").alias("days"), F.avg("ic").alias("ic_mean"),
                  F.try_divide(F.avg("ic"), F.stddev_samp("ic")).alias("ic_ir"))


def factor_rank_ic(panel: DataFrame, factors: dict[str, Column] | None = None,
                   min_pairs: int = 3) -> DataFrame:
    """Daily Spearman correlation: Pearson over average ranks of values and labels.

    Ranks come from windows partitioned by (factor, datetime); the tie counts
    partition by a superset of those keys, so no further exchange is planned.
    """
    pairs = _pairs(labelled(panel, factors))
    day = Window.partitionBy("factor", "datetime")
    ranked = pairs.select(
        "factor", "datetime",
        (F.rank().over(day.orderBy("value"))
         + (F.count("*").over(Window.partitionBy("factor", "datetime", "value")) - 1) / 2.0).alias("rv"),
        (F.rank().over(day.orderBy("label"))
         + (F.count("*").over(Window.partitionBy("factor", "datetime", "label")) - 1) / 2.0).alias("rl"))
    return (daily_ic(ranked, value="rv", label="rl", min_pairs=min_pairs, out="rank_ic")
            .select("factor", "datetime", "rank_ic", F.col("pairs").cast("bigint")))


def factor_sharpe(panel: DataFrame, factors: dict[str, Column] | None = None,
                  periods: int = 252) -> DataFrame:
    """Sharpe ratio of the daily long-short return weighted by demeaned factor value."""
    pairs = _pairs(labelled(panel, factors))
    day = Window.partitionBy("factor", "datetime")
    demeaned = pairs.withColumn("d", F.col("value") - F.avg("value").over(day))
    daily = (demeaned.groupBy("factor", "datetime")
             .agg(F.sum(F.abs("d")).alias("gross"), F.sum(F.col("d") * F.col("label")).alias("pnl"),
                  F.min("value").alias("low"), F.max("value").alias("high"))
             # Equal values can differ from their mean by a rounding error.
             .where((F.col("low") < F.col("high")) & (F.col("gross") > 0))
             .select("factor", (F.col("pnl") / F.col("gross")).alias("ret")))
    return (daily.groupBy("factor")
            .agg(F.count("ret").cast("bigint").alias("days"), F.avg("ret").alias("mean_return"),
                 F.stddev_samp("ret").alias("sd"))
            .select("factor", "days", "mean_return",
                    (F.try_divide(F.col("mean_return"), F.col("sd")) * F.lit(math.sqrt(periods))).alias("sharpe")))


def factor_group_returns(panel: DataFrame, factors: dict[str, Column] | None = None,
                         groups: int = 5) -> DataFrame:
    """Mean next-bar return of ``groups`` factor-sorted buckets per factor (layered returns)."""
    pairs = _pairs(labelled(panel, factors))
    day = Window.partitionBy("factor", "datetime")
    ranked = (pairs.withColumn("k", F.row_number().over(day.orderBy("value", "instrument")))
              .withColumn("n", F.count("*").over(day))
              .where(F.col("n") >= groups)
              .withColumn("grp", (F.floor((F.col("k") - 1) * groups / F.col("n")) + 1).cast("int")))
    daily = ranked.groupBy("factor", "datetime", "grp").agg(F.avg("label").alias("r"))
    return (daily.groupBy("factor", "grp")
            .agg(F.count("r").cast("bigint").alias("days"), F.avg("r").alias("avg_return")))


def factor_autocorr(panel: DataFrame, factors: dict[str, Column] | None = None,
                    min_pairs: int = 3) -> DataFrame:
    """Mean daily cross-sectional correlation of each factor with its previous-bar value."""
    factors = factors or series.default_factors()
    wide = factor_frame(panel, factors, horizons=())
    w = by_instrument()
    prev = wide.select("instrument", "datetime",
                       *[F.col(n) for n in factors],
                       *[F.lag(F.col(n), 1).over(w).alias(f"__prev_{n}") for n in factors])
    stacked = prev.select(
        "instrument", "datetime",
        F.explode(F.array(*[F.struct(F.lit(n).alias("factor"), F.col(n).alias("value"),
                                     F.col(f"__prev_{n}").alias("prev")) for n in factors])).alias("s"))
    long = stacked.select("datetime", "s.factor", "s.value", "s.prev")
    daily = daily_ic(long, value="value", label="prev", min_pairs=min_pairs, out="ac").where(F.col("ac").isNotNull())
    return daily.groupBy("factor").agg(F.count("ac").cast("bigint").alias("days"),
                                       F.avg("ac").alias("mean_autocorr"))


def factor_correlation(panel: DataFrame, factors: dict[str, Column] | None = None,
                       min_pairs: int = 3) -> DataFrame:
    """Mean daily cross-sectional correlation for every unordered pair of distinct factors.

    Factor pairs come from the fixed factor list (a parameter), not from data
    rows, so each bar yields one row per factor pair.
    """
    factors = factors or series.default_factors()
    names = sorted(factors)
    wide = factor_frame(panel, factors, horizons=())
    combos = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    if not combos:
        return panel.sparkSession.createDataFrame([], "factor_a string, factor_b string, days bigint, mean_corr double")
    stacked = wide.select(
        "datetime",
        F.explode(F.array(*[F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"),
                                     F.col(a).alias("va"), F.col(b).alias("vb")) for a, b in combos])).alias("s"))
    long = stacked.select("datetime", "s.*")
    daily = (daily_ic(long, keys=("factor_a", "factor_b", "datetime"), value="va", label="vb",
                      min_pairs=min_pairs, out="c").where(F.col("c").isNotNull()))
    return daily.groupBy("factor_a", "factor_b").agg(F.count("c").cast("bigint").alias("days"),
                                                     F.avg("c").alias("mean_corr"))


def factor_ic_decay(panel: DataFrame, factors: dict[str, Column] | None = None,
                    horizons=(1, 2, 3, 4, 5), min_pairs: int = 3) -> DataFrame:
    """Mean daily IC of each factor against returns over several horizons."""
    factors = factors or series.default_factors()
    long = factor_label_pairs(panel, factors, horizons=horizons)
    stacked = long.select(
        "factor", "datetime", "value",
        F.explode(F.array(*[F.struct(F.lit(h).cast("int").alias("horizon"),
                                     F.col(label_name(h)).alias("label")) for h in horizons])).alias("s"))
    flat = stacked.select("factor", "datetime", "value", "s.horizon", "s.label")
    daily = daily_ic(flat, keys=("factor", "horizon", "datetime"), min_pairs=min_pairs)
    return (daily.groupBy("factor", "horizon")
            .agg(F.count("ic").cast("bigint").alias("days"), F.avg("ic").alias("ic_mean")))


def universe_ic(panel: DataFrame, memberships: DataFrame, factors: dict[str, Column] | None = None,
                min_pairs: int = 3) -> DataFrame:
    """IC summary of each factor within each market's members on each date.

    Factor values and labels are computed over all clean bars first; the wide
    rows (still partitioned by instrument) are then matched to the merged
    membership spans of each market, so a bar joins each market at most once
    and the big side is not shuffled again before the daily aggregate.
    """
    factors = factors or series.default_factors()
    wide = factor_frame(panel, factors, horizons=(1,))
    member = with_markets(wide, memberships)
    long = to_long(member, factors.keys(), keep=("market", label_name(1))).withColumnRenamed(label_name(1), "label")
    daily = daily_ic(long, keys=("market", "factor", "datetime"), min_pairs=min_pairs)
    return (daily.groupBy("market", "factor")
            .agg(F.count("ic").cast("bigint").alias("days"), F.avg("ic").alias("ic_mean")))


def factor_ic_rolling(ic: DataFrame, w: int = 20) -> DataFrame:
    """Rolling mean of each factor's daily IC over its last ``w`` IC rows."""
    frame = Window.partitionBy("factor").orderBy("datetime").rowsBetween(1 - w, 0)
    return ic.select("factor", "datetime", F.avg("ic").over(frame).alias("ic_mean_w"),
                     F.count("ic").over(frame).cast("bigint").alias("ic_days"))


def factor_value_quantiles(values: DataFrame, qs=DECILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each factor's non-NULL values (rank error about 1/accuracy)."""
    agg = (values.where(F.col("value").isNotNull()).groupBy("factor")
           .agg(F.percentile_approx("value", list(qs), accuracy).alias("vals")))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return (agg.select("factor", qarr.alias("qs"), F.posexplode("vals").alias("i", "value"))
            .select("factor", F.element_at("qs", F.col("i") + 1).alias("q"), "value"))


def factor_turnover(values: DataFrame, groups: int = 5) -> DataFrame:
    """Mean daily turnover of each factor's top group: the share of today's top names new since the last date.

    Per factor and date with at least ``groups`` non-NULL values, values are
    ranked ascending (ties by instrument) and the k-th of N goes to group
    floor((k-1)*groups/N)+1, as in the layered return report; the top group is
    the highest.  The previous date is the factor's previous date with a top
    group.  turnover = 1 - |top today and top on the previous date| / |top today|.
    The date list per factor is bounded by the calendar, so its window is small.
    """
    vals = values.where(F.col("value").isNotNull()).select("factor", "datetime", "instrument", "value")
    day = Window.partitionBy("factor", "datetime")
    ranked = (vals.withColumn("k", F.row_number().over(day.orderBy("value", "instrument")))
              .withColumn("n", F.count("*").over(day))
              .where(F.col("n") >= groups)
              .withColumn("grp", F.floor((F.col("k") - 1) * groups / F.col("n")) + 1))
    top = ranked.where(F.col("grp") == groups).select("factor", "datetime", "instrument")
    dates = top.select("factor", "datetime").distinct()
    prev = dates.withColumn("prev", F.lag("datetime").over(Window.partitionBy("factor").orderBy("datetime"))) \
        .where(F.col("prev").isNotNull())
    today = top.join(prev, ["factor", "datetime"])
    before = top.select("factor", F.col("datetime").alias("prev"), "instrument")
    kept = today.join(before, ["factor", "prev", "instrument"], "left_semi") \
        .groupBy("factor", "datetime").agg(F.count("*").alias("kept"))
    size = today.groupBy("factor", "datetime").agg(F.count("*").alias("size"))
    daily = size.join(kept, ["factor", "datetime"], "left") \
        .select("factor", (F.lit(1.0) - F.coalesce("kept", F.lit(0)) / F.col("size")).alias("turnover"))
    return daily.groupBy("factor").agg(F.count("*").cast("bigint").alias("days"),
                                       F.avg("turnover").alias("mean_turnover"))


def factor_backtest(panel: DataFrame, factors: dict[str, Column] | None = None, cost_rate: float = 0.001,
                    groups: int = 5) -> DataFrame:
    """Backtest each factor as a portfolio of its top group in equal weights, rebalanced on each date.

    Dates with fewer than ``groups`` pairs are left out.  Values are rounded to 9 decimals before ranking, so that
    rounding errors decide no tie; equal values rank by instrument.  ``traded`` is the sum of all changes of weight since
    the factor's previous date, at first since holding nothing, and costs ``cost_rate`` each.  Equity starts from 1.

    Weights of one date are subtracted on the next one, so changes are sums and need no join of two dates.
    """
    pairs = _pairs(labelled(panel, factors)).withColumn("value", F.round("value", 9))
    day, path = Window.partitionBy("factor", "datetime"), Window.partitionBy("factor").orderBy("datetime")
    top = (pairs.select("factor", "datetime", "instrument", "label", F.count(F.lit(1)).over(day).alias("n"),
                        F.row_number().over(day.orderBy("value", "instrument")).alias("k"))
           .where((F.col("n") >= groups) & (F.floor((F.col("k") - 1) * groups / F.col("n")) == groups - 1)))
    # Three steps read the holdings; they are stored so that the factors are computed once.
    checkpoint_root(panel.sparkSession)
    held = top.select("factor", "datetime", "instrument", "label", (1 / F.count(F.lit(1)).over(day)).alias("weight")).checkpoint()
    daily = held.groupBy("factor", "datetime").agg(F.count(F.lit(1)).alias("holdings"), F.avg("label").alias("gross_return"))
    following = daily.select("factor", "datetime", F.lead("datetime").over(path).alias("next"))
    changes = held.join(following, ["factor", "datetime"]).select("factor", "instrument", F.explode(F.array(
        F.struct("datetime", "weight"), F.struct(F.col("next").alias("datetime"), (-F.col("weight")).alias("weight")))).alias("c"))
    traded = (changes.groupBy("factor", "c.datetime", "instrument").agg(F.sum("c.weight").alias("change"))
              .groupBy("factor", "datetime").agg(F.sum(F.abs("change")).alias("traded")))
    net = daily.join(traded, ["factor", "datetime"]).withColumn("net_return", F.col("gross_return") - cost_rate * F.col("traded"))
    equity = net.withColumn("equity", F.product(1 + F.col("net_return")).over(path))
    return equity.select("factor", "datetime", "holdings", "traded", "gross_return", "net_return", "equity",
                         (F.col("equity") / F.greatest(F.lit(1.0), F.max("equity").over(path)) - 1).alias("drawdown"))


#: Values of one range that may be ranked in a task; wider ranges are narrowed first.
RANKED_ROWS = 10_000


def factor_value_quantiles_exact(values: DataFrame, parts: int = 10) -> DataFrame:
    """Exact quantiles k / ``parts`` of each factor's non-NULL ``values`` (factor, value): the smallest value that at
    least that share of them doesn't exceed.

    Each quantile keeps a range of values that holds it and its rank there.  A round estimates two values close to it
    on either side, counts exactly how many values are below and between them, and keeps the part with the quantile.
    That leaves about a thousandth, so a few rounds lead to ranges that are small enough to rank, whatever the size.
    """
    spark = values.sparkSession
    folder = work_dir(spark, "factor-quantiles")
    values.where(F.col("value").isNotNull()).select("factor", "value").write.parquet(folder)
    stored = spark.read.parquet(folder)
    k = F.explode(F.sequence(F.lit(1), F.lit(parts - 1))).alias("k")
    ranges = (stored.groupBy("factor").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
              .select("factor", k, "n", "low", "high").withColumn("rank", F.ceil(F.col("k") * F.col("n") / parts)).checkpoint())
    wide = (F.col("n") > RANKED_ROWS) & (F.col("low") < F.col("high"))
    key = ["factor", "k"]

    def inside(some: DataFrame) -> DataFrame:
        return stored.join(broadcast_bounded(some, some.count()), "factor").where(F.col("value").between(F.col("low"), F.col("high")))

    while not (open_ranges := ranges.where(wide)).isEmpty():
        sketch = (inside(open_ranges).groupBy(*key)
                  .agg(F.percentile_approx("value", [j / 2000 for j in range(2001)], 10_000).alias("grid")))
        # The grid's own values may be a ten-thousandth of the ranks off.
        place = F.col("rank") / F.col("n") * 2000
        at = [F.element_at("grid", F.greatest(F.lit(1), F.floor(place).cast("int"))),
              F.element_at("grid", F.least(F.lit(2001), F.ceil(place).cast("int") + 2))]
        bounds = open_ranges.join(sketch, key).select("factor", "k", "n", "rank", "low", "high", at[0].alias("a"), at[1].alias("b")).checkpoint()
        under, between = F.col("value") < F.col("a"), F.col("value").between(F.col("a"), F.col("b"))
        only = lambda condition, f: f(F.when(condition, F.col("value")))
        counted = (inside(bounds).groupBy(*key, "n", "rank", "low", "high", "a", "b")
                   .agg(F.count_if(under).alias("below"), F.count_if(between).alias("middle"), only(under, F.max).alias("last_below"),
                        only(F.col("value") > F.col("b"), F.min).alias("first_above")))
        left = F.col("rank") <= F.col("below")
        right = F.col("rank") > F.col("below") + F.col("middle")
        pick = lambda x, y, z: F.when(left, x).when(right, y).otherwise(z)
        narrowed = counted.select(
            *key, pick(F.col("below"), F.col("n") - F.col("below") - F.col("middle"), F.col("middle")).alias("n"),
            pick(F.col("low"), F.col("first_above"), F.col("a")).alias("low"), pick(F.col("last_below"), F.col("high"), F.col("b")).alias("high"),
            pick(F.col("rank"), F.col("rank") - F.col("below") - F.col("middle"), F.col("rank") - F.col("below")).alias("rank"))
        ranges = ranges.where(~wide).select(*key, "n", "low", "high", "rank").unionByName(narrowed).checkpoint()
    flat = F.col("low") == F.col("high")
    place = F.row_number().over(Window.partitionBy(*key).orderBy("value"))
    ranked = inside(ranges.where(~flat)).withColumn("place", place).where(F.col("place") == F.col("rank")).select(*key, "value")
    found = ranges.where(flat).select(*key, F.col("low").alias("value")).unionByName(ranked)
    return found.select("factor", (F.col("k") / parts).alias("q"), "value")
