"""Evaluate named factors over the clean panel.

All factors and labels are built in one ``select`` over the same
instrument/date window, so the whole factor set costs a single exchange and a
single sort; the wide result is then unpivoted into a long table.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.functions import series
from factorlab.operators.panel import _date

LABEL_PREFIX = "__label_"


def label_name(h: int) -> str:
    return f"{LABEL_PREFIX}{h}"


def factor_frame(panel: DataFrame, factors: dict[str, Column], horizons=(1,),
                 start=None, end=None) -> DataFrame:
    """Wide table: instrument, datetime, one column per factor and one per label horizon.

    Look-backs use the whole panel; ``start``/``end`` limit output dates only
    and are applied after the windows.
    """
    cols = [F.col("instrument"), F.col("datetime")]
    cols += [c.alias(name) for name, c in factors.items()]
    cols += [series.forward_return(h).alias(label_name(h)) for h in horizons]
    wide = panel.select(*cols)
    if start is not None:
        wide = wide.where(F.col("datetime") >= _date(start))
    if end is not None:
        wide = wide.where(F.col("datetime") <= _date(end))
    return wide


def to_long(wide: DataFrame, factor_names, keep=()) -> DataFrame:
    """Unpivot factor columns into (factor, value) rows, keeping the key and ``keep`` columns."""
    return wide.unpivot(["instrument", "datetime", *keep], list(factor_names), "factor", "value")


def factor_values(panel: DataFrame, factors: dict[str, Column] | None = None,
                  start=None, end=None) -> DataFrame:
    """Long table of factor values: one row per factor and bar, NULL values included."""
    factors = factors or series.default_factors()
    wide = factor_frame(panel, factors, horizons=(), start=start, end=end)
    return to_long(wide, factors.keys()).select("factor", "instrument", "datetime",
                                                F.col("value").cast("double"))


def factor_label_pairs(panel: DataFrame, factors: dict[str, Column] | None = None,
                       horizons=(1,), start=None, end=None) -> DataFrame:
    """Long table of (factor, instrument, datetime, value) with label columns per horizon."""
    factors = factors or series.default_factors()
    wide = factor_frame(panel, factors, horizons=horizons, start=start, end=end)
    labels = [label_name(h) for h in horizons]
    return to_long(wide, factors.keys(), keep=labels)


def custom_factor(panel: DataFrame, fn: Callable[[pd.DataFrame], pd.Series | pd.DataFrame],
                  name: str = "custom", columns=("open", "close", "high", "low", "volume")) -> DataFrame:
    """Apply a caller's pandas function to each instrument's date-ordered history.

    ``fn`` receives one instrument's bars sorted by date (columns ``datetime``
    plus ``columns``) and returns a Series of the same length (or a frame with
    a ``value`` column).  Each instrument's history is bounded by the number of
    trading days, so one group fits in a task.  Output: factor, instrument,
    datetime, value.
    """
    cols = ["instrument", "datetime", *columns]

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("datetime", kind="mergesort").reset_index(drop=True)
        out = fn(pdf)
        if isinstance(out, pd.DataFrame):
            out = out["value"]
        values = pd.to_numeric(pd.Series(out).reset_index(drop=True), errors="coerce").astype("float64")
        if len(values) != len(pdf):
            raise ValueError("custom factor must return one value per bar")
        return pd.DataFrame({"factor": name, "instrument": pdf["instrument"],
                             "datetime": pdf["datetime"], "value": values})

    return (panel.select(*cols).groupBy("instrument")
            .applyInPandas(apply, "factor string, instrument string, datetime date, value double"))
