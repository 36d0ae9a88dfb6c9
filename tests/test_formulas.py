"""Formulas as text: parsing, evaluation and scores against pandas."""

import numpy as np
import pandas as pd
import pytest
from factorlab.operators.panel import clean_bars
from factorlab.plans import research
from factorlab.sources.tables import read_table
from tests.conftest import data_dir


TEXTS = ["$close / Ref($close, 5) - 1", "Std($close / Ref($close, 1) - 1, 10)", "Corr($close, $volume, 7)", "$volume / Mean($volume, 3)",
         "-Mean($high / $low - 1, 20) * 2", "$close - $close", "1 / ($high - $high)", "Mean($close, 5) / Mean($close, 20) - 1", "3",
         "Ref(Mean(Std($close, 3), 4), 2) * $factor", "1e300 * 1e300 * $close"]


def test_discovered_formulas_of_odd_tables(spark):
    found = research.catalog_score(spark, data_dir("odd")).collect()
    assert len({r.expression for r in found}) == len(found)
