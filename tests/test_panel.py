"""Panel preparation: cleaning rules, sample selection edge cases and published datasets."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from factorlab.operators import panel as P
from factorlab.plans import prepare
from factorlab.sources.sinks import current_version
from tests.conftest import data_dir

SCHEMA = ("instrument string, datetime date, open double, close double, high double, low double, volume double, "
          "adj_factor double")


def d(s):
    return dt.date.fromisoformat(s)


def bars(spark, rows):
    return spark.createDataFrame([(i, d(t), *[None if x is None else float(x) for x in v]) for i, t, *v in rows],
                                 SCHEMA)


def test_ingest_rules(spark):
    nan = float("nan")
    raw = bars(spark, [
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 5.0, 1.0),
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 5.0, 1.0),
        ("A", "2024-01-03", nan, nan, nan, nan, 0.0, 1.0),
        ("A", "2024-01-04", 0.0, 1.0, 1.0, 1.0, 5.0, 1.0),
        ("A", "2024-01-05", 1.0, 1.0, 1.0, 2.0, 5.0, 1.0),
        ("a", "2024-01-02", 1.0, 1.0, 2.0, 1.0, None, None),
    ])
    clean, quarantine = P.ingest_bars(raw)
    got = sorted((r.instrument, str(r.datetime), r.open) for r in clean.collect())
    assert got == [("A", "2024-01-02", 1.0), ("A", "2024-01-03", None), ("a", "2024-01-02", 1.0)]
    assert sorted((str(r.datetime), r.reason) for r in quarantine.collect()) == [
        ("2024-01-04", "non_positive_price"), ("2024-01-05", "high_below_low")]


def test_history_cutoff_and_period(spark):
    raw = bars(spark, [("A", "2007-12-31", 1, 1, 1, 1, 1, 1), ("A", "2008-01-01", 1, 1, 1, 1, 1, 1)])
    assert [str(r.datetime) for r in P.panel_history(raw).collect()] == ["2008-01-01"]
    assert P.panel_period(raw).count() == 0


def test_first_instruments_by_first_appearance(spark):
    raw = bars(spark, [("AAA", "2024-01-03", 1, 1, 1, 1, 1, 1), ("ZZZ", "2024-01-02", 1, 1, 1, 1, 1, 1)])
    assert [(r.instrument, r.rank) for r in P.first_instruments(raw, 1).collect()] == [("ZZZ", 1)]


def test_trailing_dates_counts_dates_not_rows(spark):
    raw = bars(spark, [("AAA", "2024-01-02", 1, 1, 1, 1, 1, 1), ("AAA", "2024-01-03", 1, 1, 1, 1, 1, 1),
                       ("AAA", "2024-01-04", 1, 1, 1, 1, 1, 1), ("BBB", "2024-01-02", 1, 1, 1, 1, 1, 1)])
    got = sorted((r.instrument, str(r.datetime)) for r in P.trailing_dates(raw, 2).collect())
    assert got == [("AAA", "2024-01-03"), ("AAA", "2024-01-04")]


def test_sample_fallback_and_no_fallback(spark):
    rows = [("AAA", "2024-01-02", 10.0, 10.5, 10.7, 9.9, 100, 1.0), ("AAA", "2024-01-03", 10.1, 10.6, 10.8, 10.0, 110, 1.1),
            ("AAA", "2024-01-04", 10.2, 10.7, 10.9, 10.1, 120, 1.2), ("BBB", "2024-01-02", 20.0, 20.5, 20.7, 19.9, 200, 2.0),
            ("BBB", "2024-01-03", 20.1, 20.6, 20.8, 20.0, 210, 2.1), ("BBB", "2024-01-04", 20.2, 20.7, 20.9, 20.1, 220, 2.2)]
    sample = P.panel_sample(bars(spark, rows)).collect()
    assert len(sample) == 6 and {r.branch for r in sample} == {"fallback"}
    # The period has rows, but none for the chosen universe: empty, no fallback.
    rows2 = [("AAA", "2010-01-04", 1, 1, 1, 1, 1, 1), ("BBB", "2019-01-02", 1, 1, 1, 1, 1, 1)]
    assert P.panel_sample(bars(spark, rows2), n_instruments=1).count() == 0


def test_scan_and_universe_with_dirty_memberships(spark):
    panel = bars(spark, [("A", "2024-01-02", 1, 1, 1, 1, 1, 1), ("A", "2024-01-03", 1, 1, 1, 1, 1, 1),
                         ("B", "2024-01-02", 1, 1, 1, 1, 1, 1)])
    mem = spark.createDataFrame([("all", "A", d("2024-01-01"), None), ("all", "A", d("2024-01-01"), d("2024-01-02")),
                                 ("all", "B", d("2024-01-05"), d("2024-01-01")), ("mid", "B", d("2024-01-02"), None)],
                                "market string, instrument string, start_date date, end_date date")
    got = sorted((r.instrument, str(r.datetime)) for r in P.panel_scan(panel, mem, "all").collect())
    assert got == [("A", "2024-01-02"), ("A", "2024-01-03")]
    cal = spark.createDataFrame([(d("2024-01-02"),), (d("2024-01-03"),)], "trade_date date")
    size = sorted((r.market, str(r.trade_date), r.members) for r in P.universe_size(mem, cal).collect())
    assert size == [("all", "2024-01-02", 1), ("all", "2024-01-03", 1), ("mid", "2024-01-02", 1),
                    ("mid", "2024-01-03", 1)]


def test_gaps_ignore_non_trading_bars(spark):
    cal = spark.createDataFrame([(d(x),) for x in ("2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05",
                                                     "2024-01-08", "2024-01-09")], "trade_date date")
    raw = bars(spark, [("A", "2024-01-01", 1, 1, 1, 1, 1, 1), ("A", "2024-01-06", 1, 1, 1, 1, 1, 1),
                       ("A", "2024-01-09", 1, 1, 1, 1, 1, 1), ("B", "2023-12-30", 1, 1, 1, 1, 1, 1),
                       ("B", "2024-01-02", 1, 1, 1, 1, 1, 1)])
    got = sorted((r.instrument, str(r.gap_start), str(r.gap_end), r.missing_days) for r in P.bar_gaps(raw, cal).collect())
    assert got == [("A", "2024-01-02", "2024-01-08", 4), ("B", "2024-01-01", "2024-01-01", 1)]


def test_panel_order_is_a_permutation(spark):
    from factorlab.plans.panel import panel_order
    rows = panel_order(spark, data_dir("sf0.01")).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.position)
    assert ordered == sorted(rows, key=lambda r: (r.datetime, r.instrument.encode()))


def test_prepare_publishes_whole_datasets_and_backfills(spark, scratch):
    bars_path = os.path.join(data_dir("sf0.01"), "bars.parquet")
    out = prepare.prepare_job(spark, bars_path, f"{scratch}/cache")
    first = sorted(out.collect())
    for name in ("full", "sample"):
        assert current_version(spark, f"{scratch}/cache/{name}") is not None
        with open(f"{scratch}/cache/{name}/_dictionary.json") as fh:
            assert set(json.load(fh)["fields"]) == {"open", "close", "high", "low", "volume", "adj_factor"}
        version = current_version(spark, f"{scratch}/cache/{name}")
        files = spark.read.parquet(f"{scratch}/cache/{name}/{version}").withColumn("f", F.input_file_name())
        for part in files.select("f").distinct().collect():
            rows = [(r.datetime, r.instrument) for r in
                    spark.read.parquet(f"{scratch}/cache/{name}/{version}").where(F.input_file_name() == part.f)
                    .select("datetime", "instrument").collect()]
            assert rows == sorted(rows, key=lambda k: (k[0], k[1].encode()))
    versions = {n: current_version(spark, f"{scratch}/cache/{n}") for n in ("full", "sample")}
    again = sorted(prepare.prepare_job(spark, bars_path, f"{scratch}/cache").collect())
    assert first == again
    assert versions == {n: current_version(spark, f"{scratch}/cache/{n}") for n in ("full", "sample")}
    assert prepare.backfill_job(spark, f"{scratch}/cache", f"{scratch}/pub")
    assert sorted(prepare.read_prepared(spark, f"{scratch}/pub").collect()) == first
    assert not prepare.backfill_job(spark, f"{scratch}/missing", f"{scratch}/pub2")


def test_empty_dataset_is_not_written(spark, scratch):
    from factorlab.sources.panel_store import panel_exists, write_panel
    empty = spark.createDataFrame([], SCHEMA)
    assert write_panel(empty, f"{scratch}/x", "full") is False
    assert not panel_exists(spark, f"{scratch}/x")


def test_merged_spans(spark):
    mem = spark.createDataFrame([("m", "A", d("2024-01-01"), d("2024-01-05")), ("m", "A", d("2024-01-03"), d("2024-01-08")),
                                 ("m", "A", d("2024-01-10"), None), ("m", "A", d("2024-01-12"), d("2024-01-15")),
                                 ("m", "A", d("2024-01-20"), d("2024-01-19")), ("n", "A", d("2024-01-01"), d("2024-01-01"))],
                                "market string, instrument string, start_date date, end_date date")
    got = sorted((r.market, str(r.start_date), str(r.end_date)) for r in P.merged_spans(mem).collect())
    assert got == [("m", "2024-01-01", "2024-01-08"), ("m", "2024-01-10", "None"), ("n", "2024-01-01", "2024-01-01")]
