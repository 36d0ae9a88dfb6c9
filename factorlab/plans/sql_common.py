"""SQL building blocks shared by the SQL statements of the jobs (DuckDB dialect over the input tables)."""

# Delivered bars cleaned: NaN as NULL, exact copies once, invalid bars dropped.
CLEAN_BARS_CTE = """
bars0 AS (
  SELECT DISTINCT instrument, datetime,
    CASE WHEN (lower(CAST(open AS VARCHAR)) = 'nan') THEN NULL ELSE open END AS open,
    CASE WHEN (lower(CAST(close AS VARCHAR)) = 'nan') THEN NULL ELSE close END AS close,
    CASE WHEN (lower(CAST(high AS VARCHAR)) = 'nan') THEN NULL ELSE high END AS high,
    CASE WHEN (lower(CAST(low AS VARCHAR)) = 'nan') THEN NULL ELSE low END AS low,
    CASE WHEN (lower(CAST(volume AS VARCHAR)) = 'nan') THEN NULL ELSE volume END AS volume,
    CASE WHEN (lower(CAST(adj_factor AS VARCHAR)) = 'nan') THEN NULL ELSE adj_factor END AS adj_factor
  FROM bars),
clean AS (
  SELECT * FROM bars0
  WHERE NOT (coalesce(open <= 0, false) OR coalesce(close <= 0, false) OR coalesce(high <= 0, false)
             OR coalesce(low <= 0, false) OR coalesce(high < low, false)))"""

HISTORY_CTE = CLEAN_BARS_CTE + """,
history AS (SELECT * FROM clean WHERE datetime >= DATE '2008-01-01')"""

# The standard factor set and the one-bar label, one row per clean bar.
FACTORS_CTE = CLEAN_BARS_CTE + """,
w1 AS (
  SELECT instrument, datetime, close, volume, high, low,
    lag(close, 5) OVER w AS c5, lag(close, 10) OVER w AS c10, lag(close, 20) OVER w AS c20,
    lead(close, 1) OVER w AS f1, lead(close, 2) OVER w AS f2, lead(close, 3) OVER w AS f3,
    lead(close, 4) OVER w AS f4, lead(close, 5) OVER w AS f5,
    avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vmean20,
    stddev_samp(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS std20,
    CASE WHEN close IS NOT NULL AND volume IS NOT NULL THEN close END AS xm,
    CASE WHEN close IS NOT NULL AND volume IS NOT NULL THEN volume END AS ym
  FROM clean WINDOW w AS (PARTITION BY instrument ORDER BY datetime)),
w2 AS (
  SELECT *,
    covar_samp(xm, ym) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS cv10,
    stddev_samp(xm) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sx10,
    stddev_samp(ym) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sy10
  FROM w1 WINDOW w AS (PARTITION BY instrument ORDER BY datetime)),
wide AS (
  SELECT instrument, datetime,
    close / nullif(c5, 0) - 1 AS MOM_5,
    close / nullif(c10, 0) - 1 AS MOM_10,
    (close / nullif(c20, 0) - 1) * (volume / nullif(vmean20, 0)) AS VOL_MOM_20,
    std20 AS STD_20,
    cv10 / nullif(sx10 * sy10, 0) AS CORR_PV_10,
    (high - low) / nullif(close, 0) AS RANGE,
    f1 / nullif(close, 0) - 1 AS label1, f2 / nullif(close, 0) - 1 AS label2,
    f3 / nullif(close, 0) - 1 AS label3, f4 / nullif(close, 0) - 1 AS label4,
    f5 / nullif(close, 0) - 1 AS label5
  FROM w2),
fv AS (
  SELECT 'MOM_5' AS factor, instrument, datetime, MOM_5 AS value, label1, label2, label3, label4, label5 FROM wide
  UNION ALL SELECT 'MOM_10', instrument, datetime, MOM_10, label1, label2, label3, label4, label5 FROM wide
  UNION ALL SELECT 'VOL_MOM_20', instrument, datetime, VOL_MOM_20, label1, label2, label3, label4, label5 FROM wide
  UNION ALL SELECT 'STD_20', instrument, datetime, STD_20, label1, label2, label3, label4, label5 FROM wide
  UNION ALL SELECT 'CORR_PV_10', instrument, datetime, CORR_PV_10, label1, label2, label3, label4, label5 FROM wide
  UNION ALL SELECT 'RANGE', instrument, datetime, RANGE, label1, label2, label3, label4, label5 FROM wide),
pairs AS (SELECT factor, instrument, datetime, value, label1 AS label FROM fv
          WHERE value IS NOT NULL AND label1 IS NOT NULL),
ic AS (
  SELECT factor, datetime, covar_samp(value, label) / nullif(stddev_samp(value) * stddev_samp(label), 0) AS ic,
         count(*) AS pairs
  FROM pairs GROUP BY factor, datetime HAVING count(*) >= 3)"""

# Current registry record per run.
REGISTRY_CTE = """
launches AS (SELECT DISTINCT * FROM run_launches),
registry AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id
                                 ORDER BY recorded_at DESC, (state = 'finished') DESC) AS rn
    FROM launches) WHERE rn = 1)"""

# Valid captured records: known streams, (run_id, seq) once, with their line increment.
VALID_RECORDS_CTE = """
valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, seq ORDER BY ts) AS rn
    FROM log_records WHERE stream_name IN ('stdout', 'stderr')) WHERE rn = 1),
inc0 AS (
  SELECT *, length(list_filter(regexp_extract_all(hex(payload), '..'), lambda x: x = '0A')) AS nl,
         octet_length(payload) AS nbytes
  FROM valid),
inc AS (
  SELECT *, CASE WHEN NOT is_chunk THEN 1 WHEN nl > 0 THEN nl WHEN nbytes > 0 THEN 1 ELSE 0 END AS increment
  FROM inc0)"""

# Parsed event lines: (path, line_no) once, blank lines skipped, validity per the event schema.
EVENTS_CTE = """
el AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY path, line_no ORDER BY line) AS rn FROM event_lines) WHERE rn = 1),
nb AS (SELECT path, line_no, line FROM el WHERE regexp_replace(line, '\\s', '', 'g') <> ''),
js AS (SELECT path, line_no, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM nb),
ev AS (
  SELECT path, line_no, line,
    CASE WHEN json_type(j, '$.ts') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.ts'), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z')
         THEN try_strptime(replace(json_extract_string(j, '$.ts'), 'Z', ''),
                           ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE WHEN json_type(j, '$.level') = 'VARCHAR' THEN json_extract_string(j, '$.level') END AS level,
    CASE WHEN json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event,
    CASE WHEN json_type(j, '$.run_id') = 'VARCHAR' THEN json_extract_string(j, '$.run_id') END AS run_id,
    CASE WHEN json_type(j, '$.workspace_dir') = 'VARCHAR' THEN json_extract_string(j, '$.workspace_dir') END
      AS workspace_dir,
    CASE WHEN json_type(j, '$.step') = 'VARCHAR' THEN json_extract_string(j, '$.step') END AS step,
    CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message,
    CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data')::VARCHAR ELSE '{}' END AS data
  FROM js WHERE j IS NOT NULL),
events AS (
  SELECT * FROM ev WHERE ts IS NOT NULL AND coalesce(level, '') <> '' AND coalesce(event, '') <> ''
                     AND coalesce(run_id, '') <> '')"""
