"""Each job equals its SQL statement run by DuckDB over the same tables."""

import pytest

from factorlab.plans import archive, panel, research, runs, streams
from tests.compare import duck, duck_rows, rows_equal, spark_rows
from tests.conftest import data_dir

CASES = {
    "panel_history": (panel.panel_history, panel.PANEL_HISTORY_SQL),
    "panel_period": (panel.panel_period, panel.PANEL_PERIOD_SQL),
    "panel_instruments": (panel.panel_instruments, panel.PANEL_INSTRUMENTS_SQL),
    "panel_calendar": (panel.panel_calendar, panel.PANEL_CALENDAR_SQL),
    "first_instruments": (panel.first_instruments, panel.FIRST_INSTRUMENTS_SQL),
    "trailing_dates": (panel.trailing_dates, panel.TRAILING_DATES_SQL),
    "panel_sample": (panel.panel_sample, panel.PANEL_SAMPLE_SQL),
    "panel_order": (panel.panel_order, panel.PANEL_ORDER_SQL),
    "panel_scan": (panel.panel_scan, panel.PANEL_SCAN_SQL),
    "universe_size": (panel.universe_size, panel.UNIVERSE_SIZE_SQL),
    "bar_gaps": (panel.bar_gaps, panel.BAR_GAPS_SQL),
    "bars_quality_report": (panel.bars_quality_report, panel.BARS_QUALITY_REPORT_SQL),
    "ts_lag": (research.ts_lag, research.TS_LAG_SQL),
    "ts_mean": (research.ts_mean, research.TS_MEAN_SQL),
    "ts_std": (research.ts_std, research.TS_STD_SQL),
    "ts_corr": (research.ts_corr, research.TS_CORR_SQL),
    "momentum": (research.momentum, research.MOMENTUM_SQL),
    "volume_momentum": (research.volume_momentum, research.VOLUME_MOMENTUM_SQL),
    "forward_return": (research.forward_return, research.FORWARD_RETURN_SQL),
    "field_arithmetic": (research.field_arithmetic, research.FIELD_ARITHMETIC_SQL),
    "factor_values": (research.factor_values, research.FACTOR_VALUES_SQL),
    "factor_ic": (research.factor_ic, research.FACTOR_IC_SQL),
    "factor_ic_summary": (research.factor_ic_summary, research.FACTOR_IC_SUMMARY_SQL),
    "momentum_ic_report": (research.momentum_ic_report, research.MOMENTUM_IC_REPORT_SQL),
    "factor_rank_ic": (research.factor_rank_ic, research.FACTOR_RANK_IC_SQL),
    "factor_sharpe": (research.factor_sharpe, research.FACTOR_SHARPE_SQL),
    "factor_group_returns": (research.factor_group_returns, research.FACTOR_GROUP_RETURNS_SQL),
    "factor_autocorr": (research.factor_autocorr, research.FACTOR_AUTOCORR_SQL),
    "factor_correlation": (research.factor_correlation, research.FACTOR_CORRELATION_SQL),
    "factor_ic_decay": (research.factor_ic_decay, research.FACTOR_IC_DECAY_SQL),
    "universe_ic": (research.universe_ic, research.UNIVERSE_IC_SQL),
    "factor_ic_rolling": (research.factor_ic_rolling, research.FACTOR_IC_ROLLING_SQL),
    "factor_turnover": (research.factor_turnover, research.FACTOR_TURNOVER_SQL),
    "run_registry_latest": (runs.run_registry_latest, runs.RUN_REGISTRY_LATEST_SQL),
    "run_keys": (runs.run_keys, runs.RUN_KEYS_SQL),
    "log_counts": (runs.log_counts, runs.LOG_COUNTS_SQL),
    "log_line_numbers": (runs.log_line_numbers, runs.LOG_LINE_NUMBERS_SQL),
    "event_scan": (runs.event_scan, runs.EVENT_SCAN_SQL),
    "step_timeline": (runs.step_timeline, runs.STEP_TIMELINE_SQL),
    "capture_reconcile": (runs.capture_reconcile, runs.CAPTURE_RECONCILE_SQL),
    "run_stalls": (runs.run_stalls, runs.RUN_STALLS_SQL),
    "event_search": (runs.event_search, runs.EVENT_SEARCH_SQL),
    "artifact_index": (archive.artifact_index, archive.ARTIFACT_INDEX_SQL),
    "archive_gaps": (archive.archive_gaps, archive.ARCHIVE_GAPS_SQL),
    "transfer_tally": (archive.transfer_tally, archive.TRANSFER_TALLY_SQL),
    "manifest_times": (archive.manifest_times, archive.MANIFEST_TIMES_SQL),
    "snapshot_freshness": (archive.snapshot_freshness, archive.SNAPSHOT_FRESHNESS_SQL),
    "stream_event_ingest": (streams.stream_event_ingest, runs.EVENT_SCAN_SQL),
    "stream_step_timeline": (streams.stream_step_timeline, runs.STEP_TIMELINE_SQL),
    "stream_log_counts": (streams.stream_log_counts, runs.LOG_COUNTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = data_dir(scale)
    df = fn(spark, folder)
    expected = duck_rows(duck(folder), sql, df.columns)
    ok, msg = rows_equal(spark_rows(df), expected)
    assert ok, f"{name} at {scale}: {msg}"
