"""Run record jobs: registry, status, log counts, console texts and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.operators import catalog as C
from factorlab.operators import events as E
from factorlab.operators import logs as L
from factorlab.operators import runs as R
from factorlab.operators import triage as T
from factorlab.operators.archive import archive_gaps
from factorlab.plans.catalog import catalog_rows, registry
from factorlab.operators import logfiles as LF
from factorlab.session import checkpoint_root, work_dir
from factorlab.sources.events import event_scan as scan_events, parse_event_lines, write_scan
from factorlab.sources.sinks import write_run_records
from factorlab.sources.tables import read_table
from factorlab.plans.sql_common import EVENTS_CTE, REGISTRY_CTE, VALID_RECORDS_CTE


def valid(spark: SparkSession, root: str) -> DataFrame:
    return L.valid_records(read_table(spark, root, "log_records"))


def counts(spark: SparkSession, root: str) -> DataFrame:
    return C.factor_counts(catalog_rows(spark, root))


def run_registry_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge the registry records into a new run table and return its current rows."""
    return R.merge_registry(read_table(spark, root, "run_launches"), f"{work_dir(spark, 'runs')}/registry")


def run_keys(spark: SparkSession, root: str) -> DataFrame:
    return R.run_keys(registry(spark, root))


def run_status(spark: SparkSession, root: str) -> DataFrame:
    return R.run_status(registry(spark, root), counts(spark, root))


def model_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return R.model_outcomes(registry(spark, root), counts(spark, root))


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_run(registry(spark, root), counts(spark, root))


def log_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.log_counts(valid(spark, root))


def log_line_numbers(spark: SparkSession, root: str) -> DataFrame:
    return L.log_line_numbers(valid(spark, root))


def console_merge(spark: SparkSession, root: str) -> DataFrame:
    return L.console_merge(valid(spark, root))


def chunk_events(spark: SparkSession, root: str) -> DataFrame:
    return L.chunk_events(valid(spark, root))


def summaries(spark: SparkSession, root: str) -> DataFrame:
    return R.run_summary(registry(spark, root), counts(spark, root), L.log_counts(valid(spark, root)))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store the summary table and each run's record in its archive folder; returns the stored summaries."""
    return write_run_records(summaries(spark, root), work_dir(spark, "run_summary"))


def archive_logs(spark: SparkSession, root: str) -> DataFrame:
    """Store the contents of every run's log files in a new archive."""
    pieces = LF.log_pieces(registry(spark, root), valid(spark, root), read_table(spark, root, "event_lines"))
    return LF.archive_logs(pieces, f"{work_dir(spark, 'archive_logs')}/runs")


def event_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the outcome of each run's archive upload to its event log."""
    outcomes = LF.upload_outcomes(read_table(spark, root, "uploads"), registry(spark, root))
    return LF.append_outcomes(read_table(spark, root, "event_lines"), f"{work_dir(spark, 'event_append')}/lines", outcomes)


def stderr_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.stream_lines(valid(spark, root), "stderr")


def failure_tails(spark: SparkSession, root: str) -> DataFrame:
    return L.failure_tails(stderr_lines(spark, root), R.failed_runs(registry(spark, root)), k=20)


def error_signatures(spark: SparkSession, root: str) -> DataFrame:
    return L.error_signatures(stderr_lines(spark, root))


def frequent_stderr_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.frequent_lines(stderr_lines(spark, root), phi=0.001, epsilon=0.0005)


def events(spark: SparkSession, root: str) -> DataFrame:
    return scan_events(read_table(spark, root, "event_lines"))[0]


def event_scan(spark: SparkSession, root: str) -> DataFrame:
    """Parse all event logs once into a table of events and one of rejected lines; returns the events."""
    return write_scan(read_table(spark, root, "event_lines"), work_dir(spark, "event_scan"))[0]


def step_timeline(spark: SparkSession, root: str) -> DataFrame:
    return E.step_timeline(events(spark, root))


def capture_reconcile(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_event_lines(read_table(spark, root, "event_lines"))
    return E.capture_reconcile(valid(spark, root), parsed.where(parsed["reason"].isNull()))


def event_search(spark: SparkSession, root: str) -> DataFrame:
    return E.event_search(events(spark, root), "timed out")


def run_stalls(spark: SparkSession, root: str) -> DataFrame:
    """Silences of two minutes or more, the usual trace of a hanging model request."""
    records = read_table(spark, root, "log_records")
    return T.run_stalls(records.filter(records["stream_name"].isin(*L.STREAMS)), registry(spark, root))


def run_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Triage report over all runs."""
    checkpoint_root(spark)
    parsed, runs = parse_event_lines(read_table(spark, root, "event_lines"), dedup=False), registry(spark, root)
    return T.run_diagnosis(runs, counts(spark, root), L.log_counts(valid(spark, root)), stderr_lines(spark, root),
                           parsed.filter(parsed["reason"].isNull()), archive_gaps(runs, read_table(spark, root, "run_files")))


# ------------------------------------------ the same jobs as SQL (DuckDB dialect)

RUN_REGISTRY_LATEST_SQL = f"WITH {REGISTRY_CTE} SELECT * FROM registry"

RUN_KEYS_SQL = f"""WITH {REGISTRY_CTE},
k AS (SELECT run_id, workspace_dir, strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H-%M-%SZ') AS derived_id,
             strftime(start_time AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS workspace_key FROM registry)
SELECT run_id, derived_id, workspace_key,
       coalesce(derived_id = run_id AND ends_with(workspace_dir, '/' || workspace_key), false) AS consistent
FROM k"""

LOG_COUNTS_SQL = f"""WITH {VALID_RECORDS_CTE}
SELECT run_id, sum(CASE WHEN stream_name = 'stdout' THEN increment ELSE 0 END)::BIGINT AS stdout_line_count,
       sum(CASE WHEN stream_name = 'stderr' THEN increment ELSE 0 END)::BIGINT AS stderr_line_count,
       sum(CASE WHEN stream_name = 'stderr' THEN increment ELSE 0 END) > 0 AS stderr_nonempty
FROM inc GROUP BY run_id"""

LOG_LINE_NUMBERS_SQL = f"""WITH {VALID_RECORDS_CTE}
SELECT run_id, seq, stream_name, increment::BIGINT AS increment,
       sum(increment) OVER (PARTITION BY run_id, stream_name ORDER BY seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS line_count
FROM inc"""

EVENT_SCAN_SQL = f"""WITH {EVENTS_CTE}
SELECT path, line_no, ts, level, event, run_id, workspace_dir, step, message, data FROM events"""

STEP_TIMELINE_SQL = f"""WITH {EVENTS_CTE},
lc AS (SELECT *, regexp_extract(event, '_(started|completed|failed|skipped)$', 1) AS suffix FROM events),
l AS (SELECT * FROM lc WHERE suffix <> ''),
ends AS (SELECT run_id, step, ts, suffix,
           row_number() OVER (PARTITION BY run_id, step ORDER BY ts DESC,
             CASE suffix WHEN 'failed' THEN 3 WHEN 'completed' THEN 2 ELSE 1 END DESC) AS rn
         FROM l WHERE suffix <> 'started'),
starts AS (SELECT run_id, step, min(ts) AS started_at FROM l WHERE suffix = 'started' GROUP BY ALL),
keys AS (SELECT DISTINCT run_id, step FROM l)
SELECT k.run_id, k.step, s.started_at, e.ts AS ended_at,
       (epoch_us(e.ts) - epoch_us(s.started_at)) / 1e6 AS duration_seconds,
       coalesce(e.suffix, 'open') AS outcome
FROM keys k LEFT JOIN starts s ON k.run_id = s.run_id AND k.step IS NOT DISTINCT FROM s.step
LEFT JOIN (SELECT * FROM ends WHERE rn = 1) e ON k.run_id = e.run_id AND k.step IS NOT DISTINCT FROM e.step"""

CAPTURE_RECONCILE_SQL = f"""WITH {VALID_RECORDS_CTE}, {EVENTS_CTE},
r AS (SELECT run_id, count(*) AS records FROM valid GROUP BY run_id),
e AS (SELECT run_id, count(DISTINCT line) AS events FROM events
      WHERE regexp_matches(event, '_(line|chunk)$') GROUP BY run_id)
SELECT coalesce(r.run_id, e.run_id) AS run_id, coalesce(records, 0)::BIGINT AS records,
       coalesce(events, 0)::BIGINT AS events, (coalesce(records, 0) - coalesce(events, 0))::BIGINT AS difference
FROM r FULL JOIN e ON r.run_id = e.run_id"""

EVENT_SEARCH_SQL = f"""WITH {EVENTS_CTE}
SELECT path, line_no, run_id, ts, event FROM events
WHERE contains(lower(coalesce(message, '')), 'timed out')
   OR (json_type(data, '$.line') = 'VARCHAR' AND contains(lower(json_extract_string(data, '$.line')), 'timed out'))
   OR (json_type(data, '$.preview') = 'VARCHAR'
       AND contains(lower(json_extract_string(data, '$.preview')), 'timed out'))"""

RUN_STALLS_SQL = f"""WITH {REGISTRY_CTE}, {VALID_RECORDS_CTE},
following AS (SELECT run_id, seq, step, ts AS silent_from, lead(ts) OVER (PARTITION BY run_id ORDER BY ts, seq) AS resumed_at
              FROM valid)
SELECT run_id, seq, step, silent_from, resumed_at, (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM following
WHERE epoch_us(resumed_at) - epoch_us(silent_from) >= 120000000
   OR (resumed_at IS NULL AND run_id IN (SELECT run_id FROM registry WHERE end_time IS NULL))"""
