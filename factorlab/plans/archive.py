"""Archive audit jobs and the snapshot freshness decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.operators import archive as A
from factorlab.operators import snapshots as S
from factorlab.plans.catalog import registry
from factorlab.sources.tables import read_table
from factorlab.plans.sql_common import REGISTRY_CTE


def artifact_index(spark: SparkSession, root: str) -> DataFrame:
    return A.artifact_index(registry(spark, root), read_table(spark, root, "run_files"),
                            read_table(spark, root, "uploads"))


def archive_gaps(spark: SparkSession, root: str) -> DataFrame:
    return A.archive_gaps(registry(spark, root), read_table(spark, root, "run_files"))


def transfer_tally(spark: SparkSession, root: str) -> DataFrame:
    return A.transfer_tally(read_table(spark, root, "uploads"))


def manifest_times(spark: SparkSession, root: str) -> DataFrame:
    return S.manifest_times(read_table(spark, root, "manifests"))


def snapshot_freshness(spark: SparkSession, root: str) -> DataFrame:
    return S.snapshot_freshness(S.manifest_times(read_table(spark, root, "manifests")), force=False)


# ------------------------------------------ the same jobs as SQL (DuckDB dialect)

ARTIFACT_INDEX_SQL = f"""WITH {REGISTRY_CTE},
names(slot, name) AS (VALUES (1, 'run_artifacts.json'), (2, 'console.raw.log'), (3, 'events.jsonl'),
  (4, 'run_metadata.json'), (5, 'stderr.raw.log'), (6, 'stdout.raw.log'), (7, 'discovered_factors.yaml'),
  (8, 'candidate_factors.yaml'), (9, 'factor_manifest.json')),
listed AS (SELECT DISTINCT run_id, name FROM run_files),
up AS (SELECT run_id, name, arg_max(uploaded, attempt) AS uploaded FROM (SELECT DISTINCT * FROM uploads)
       GROUP BY run_id, name),
x AS (SELECT r.run_id, r.workspace_dir, n.slot, n.name, l.name IS NOT NULL AS exists
      FROM registry r CROSS JOIN names n LEFT JOIN listed l ON l.run_id = r.run_id AND l.name = n.name)
SELECT x.run_id, CAST(row_number() OVER (PARTITION BY x.run_id ORDER BY slot) AS INTEGER) AS position, x.name,
       workspace_dir || '/' || x.name AS path,
       CASE WHEN slot > 6 THEN 'artifact' WHEN x.name LIKE '%.log' THEN 'log' ELSE 'metadata' END AS kind,
       exists, up.uploaded
FROM x LEFT JOIN up ON up.run_id = x.run_id AND up.name = x.name
WHERE slot <= 6 OR exists"""

ARCHIVE_GAPS_SQL = f"""WITH {REGISTRY_CTE},
names(name) AS (VALUES ('run_artifacts.json'), ('console.raw.log'), ('events.jsonl'), ('run_metadata.json'),
  ('stderr.raw.log'), ('stdout.raw.log'))
SELECT r.run_id, n.name FROM registry r CROSS JOIN names n
WHERE NOT EXISTS (SELECT 1 FROM run_files f WHERE f.run_id = r.run_id AND f.name = n.name)"""

TRANSFER_TALLY_SQL = """
WITH a AS (SELECT DISTINCT run_id, name, attempt, uploaded FROM uploads),
f AS (SELECT run_id, name, arg_max(uploaded, attempt) AS uploaded FROM a GROUP BY run_id, name),
t AS (SELECT run_id, count(*) AS files, count(*) FILTER (WHERE uploaded) AS succeeded,
             count(*) FILTER (WHERE NOT uploaded) AS failed, count(*) FILTER (WHERE uploaded IS NULL) AS unknown
      FROM f GROUP BY run_id)
SELECT t.*, (SELECT count(*) FROM a WHERE a.run_id = t.run_id) AS attempts FROM t"""

MANIFEST_TIMES_SQL = r"""
WITH m AS (SELECT DISTINCT ON (dataset, side) dataset, side, exported_at FROM manifests),
t AS (SELECT *, regexp_replace(exported_at, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS s FROM m),
p AS (SELECT *, regexp_full_match(s, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?')
                  AS ok FROM t),
z AS (SELECT *, CASE WHEN ok THEN
        try_strptime(CASE WHEN s LIKE '%Z' THEN replace(replace(s, ' ', 'T'), 'Z', '+00:00')
                          WHEN regexp_matches(s, '[+-]\d{2}:\d{2}$') THEN replace(s, ' ', 'T')
                          ELSE replace(s, ' ', 'T') || '+00:00' END,
                     ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M%z'])
        END AS tz FROM p)
SELECT dataset, side, exported_at, (tz AT TIME ZONE 'UTC') AS exported_utc,
  CASE WHEN exported_at IS NULL OR s = '' THEN 'missing' WHEN tz IS NULL THEN 'unparsable' ELSE 'ok' END AS state
FROM z"""

SNAPSHOT_FRESHNESS_SQL = MANIFEST_TIMES_SQL.replace("SELECT dataset, side, exported_at, (tz AT", """,
mt AS (SELECT dataset, side, exported_at, (tz AT""", 1).rstrip() + """),
r AS (SELECT dataset, exported_utc AS remote_utc, state AS rs FROM mt WHERE side = 'remote'),
l AS (SELECT dataset, exported_utc AS local_utc, state AS ls FROM mt WHERE side = 'local'),
j AS (SELECT coalesce(r.dataset, l.dataset) AS dataset, remote_utc, rs, local_utc, ls FROM r FULL JOIN l
      ON r.dataset = l.dataset)
SELECT dataset,
  CASE WHEN rs IS NULL THEN false WHEN ls IS NULL THEN true WHEN rs = 'missing' THEN false
       WHEN ls = 'missing' THEN true WHEN rs = 'unparsable' OR ls = 'unparsable' THEN false
       WHEN remote_utc > local_utc THEN true ELSE false END AS refresh,
  CASE WHEN rs IS NULL THEN 'no_remote' WHEN ls IS NULL THEN 'no_local' WHEN rs = 'missing' THEN 'remote_time_missing'
       WHEN ls = 'missing' THEN 'local_time_missing' WHEN rs = 'unparsable' OR ls = 'unparsable' THEN 'unparsable'
       WHEN remote_utc > local_utc THEN 'remote_newer' ELSE 'not_newer' END AS reason,
  remote_utc, local_utc
FROM j"""
