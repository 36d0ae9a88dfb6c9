"""Per-instrument time-series factor maths as Column expressions.

Every builder windows over one instrument's bars ordered by date, so any number
of factors built here share a single exchange and sort.  Frames count rows (a
missing date is not a row), include the current row and accept partial frames.
Divisions use ``try_divide`` so a zero divisor gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

INSTRUMENT = "instrument"
DATETIME = "datetime"


def by_instrument(instrument: str = INSTRUMENT, datetime: str = DATETIME) -> WindowSpec:
    """The window every factor uses: one instrument's bars in date order."""
    return Window.partitionBy(instrument).orderBy(datetime)


def trailing(n: int, w: WindowSpec | None = None) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    if n < 1:
        raise ValueError("a trailing frame needs n >= 1")
    return (w or by_instrument()).rowsBetween(1 - n, 0)


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def guarded_corr(x, y) -> Column:
    """Pearson correlation as an aggregate; NULL when either side is constant or under two pairs.

    Only complete pairs take part: each side is masked by the other first.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))


def ts_lag(x="close", n: int = 5, w: WindowSpec | None = None) -> Column:
    """The value ``n`` rows earlier (``Ref``); NULL for the first ``n`` rows."""
    if n < 0:
        raise ValueError("ts_lag needs n >= 0")
    x = _col(x)
    if n == 0:
        return x
    return F.lag(x, n).over(w or by_instrument())


def ts_mean(x="close", n: int = 20, w: WindowSpec | None = None) -> Column:
    """Trailing mean of the non-NULL values of the last ``n`` rows (``Mean``)."""
    return F.avg(_col(x)).over(trailing(n, w))


def ts_std(x="close", n: int = 20, w: WindowSpec | None = None) -> Column:
    """Trailing sample standard deviation (``Std``); NULL under two values."""
    return F.stddev_samp(_col(x)).over(trailing(n, w))


def ts_corr(x="close", y="volume", n: int = 20, w: WindowSpec | None = None) -> Column:
    """Trailing Pearson correlation of complete pairs (``Corr``); never an error."""
    frame = trailing(n, w)
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xm, ym).over(frame),
                        F.stddev_samp(xm).over(frame) * F.stddev_samp(ym).over(frame))


def momentum(n: int = 10, close="close", w: WindowSpec | None = None) -> Column:
    """``close / close n rows earlier - 1``."""
    if n < 1:
        raise ValueError("momentum needs n >= 1")
    return F.try_divide(_col(close), ts_lag(close, n, w)) - F.lit(1.0)


def volume_momentum(n: int = 20, close="close", volume="volume",
                    w: WindowSpec | None = None) -> Column:
    """The ``n``-bar return scaled by volume over its trailing ``n``-row mean."""
    return momentum(n, close, w) * F.try_divide(_col(volume), ts_mean(volume, n, w))


def forward_return(horizon: int = 1, close="close", w: WindowSpec | None = None) -> Column:
    """The label: ``close h rows later / close - 1``.  The only look-ahead builder."""
    if horizon < 1:
        raise ValueError("forward_return needs horizon >= 1")
    return F.try_divide(F.lead(_col(close), horizon).over(w or by_instrument()), _col(close)) - F.lit(1.0)


def daily_range(high="high", low="low", close="close") -> Column:
    """``(high - low) / close`` of one bar."""
    return F.try_divide(_col(high) - _col(low), _col(close))


def intraday_return(open_="open", close="close") -> Column:
    """``close / open - 1`` of one bar."""
    return F.try_divide(_col(close), _col(open_)) - F.lit(1.0)


def default_factors() -> dict[str, Column]:
    """The standard factor set scored by the research jobs."""
    return {
        "MOM_5": momentum(5),
        "MOM_10": momentum(10),
        "VOL_MOM_20": volume_momentum(20),
        "STD_20": ts_std("close", 20),
        "CORR_PV_10": ts_corr("close", "volume", 10),
        "RANGE": daily_range(),
    }
