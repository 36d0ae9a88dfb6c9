"""Spark-native data jobs for quantitative factor research.

The package turns the raw inputs of a factor-mining workflow -- a daily price
panel, membership lists, run registry records, captured process output, event
logs, workspace files, archive listings, upload attempts and snapshot
manifests -- into clean panels, factor values and scores, factor catalogs, run
summaries and archive audits.  Every job is a plain function from DataFrames to
DataFrames (or Columns) so Catalyst can plan it as a whole.

Layout:
  sources    -- declared-schema readers and writers (panel, workspace, event logs, sinks)
  functions  -- Column builders (rolling factor maths, text decoding, time parsing)
  operators  -- table jobs (panel, scoring, catalog, runs, archive, snapshots)
  plans      -- whole named jobs over a folder of tables, one function per query
  streaming  -- Structured Streaming versions of the log and event jobs
"""

__version__ = "0.1.0"
