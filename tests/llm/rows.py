"""Small document tables for the tests, with columns whose names clash with those of the results."""

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "kept string, size string, total string, row string, score string, part string")


def documents(spark, rows):
    """``rows``: (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else "s", None, "x", "x", "x", "x", "x", "x") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}
