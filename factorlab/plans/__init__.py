"""Named jobs over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the input tables
as ``<name>.parquet``, reads what it needs with declared schemas and returns the
job's result as a DataFrame.  Jobs that also publish files write them into a
fresh folder under the session's shared checkpoint folder.
"""
