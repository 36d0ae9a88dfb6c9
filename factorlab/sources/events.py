"""Parse raw event-log lines into the searchable events table.

Each line is parsed once as a variant (JVM-side) to check that it is a single
JSON object whose required fields are text; field values come from the same
variant, and the ``data`` object keeps its original key order as compact JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.sources.sinks import json_scalar

EVENT_TS_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z\z"
EVENT_RECORD_COLS = ("ts", "level", "event", "run_id", "workspace_dir", "step", "message")
EVENT_COLS = ("path", "line_no", "ts", "level", "event", "run_id", "workspace_dir", "step", "message", "data")


def _type_of(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _text(v: Column, name: str) -> Column:
    """The field as text when it is a JSON string, else NULL."""
    return F.when(_type_of(v, name) == "STRING", F.variant_get(v, f"$.{name}", "string"))


def _without_quote_escapes(text: Column) -> Column:
    """JSON text without the escapes that can hide a string's closing quote.

    Only an escaped backslash or an escaped quote can change where a string
    literal ends.  Removing every backslash pair first (literal replacement runs
    left to right, pairing a run of backslashes as JSON does), and then every
    backslash-quote, leaves each literal as quote, non-quotes, quote.
    """
    return F.replace(F.replace(text, F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit(""))


def _empty_strings(text: Column) -> Column:
    """JSON text with every string literal emptied to ``""``.

    The literal pattern repeats a single character class, which the regex
    engine matches iteratively, so a long or escape-heavy string cannot
    exhaust a task's stack.
    """
    return F.regexp_replace(_without_quote_escapes(text), r'"[^"]*"', '""')


def _structure_length(text: Column) -> Column:
    """Number of structural characters of JSON text.

    ``text`` appears once, so when only a fallback branch needs it no common
    subexpression forces it to be computed for every row.
    """
    emptied = _empty_strings(text)
    return F.length(F.regexp_replace(emptied, NOT_STRUCTURE, ""))


# Characters that are JSON structure outside string literals.
NOT_STRUCTURE = r"[^{}\[\]:,]+"
# Whitespace JSON allows around a value (and a few more the parser skips).
JSON_SPACE = " \t\n\r\f\u000B"


def _shallow_object(emptied: Column) -> Column:
    """True when the brackets of ``emptied`` read ``{`` then adjacent ``{}`` / ``[]`` pairs then ``}``.

    That is one object whose members nest at most one level; removing each
    adjacent pair once must leave nothing inside the outer braces.
    """
    brackets = F.regexp_replace(emptied, r"[^{}\[\]]+", "")
    inner = F.substring(brackets, F.lit(2), F.length(brackets) - 2)
    return F.regexp_replace(inner, r"\{\}|\[\]", "") == ""


def _object_check(emptied: Column, parsed: Column) -> Column:
    trimmed = F.btrim(emptied, F.lit(JSON_SPACE))
    shape = trimmed.startswith("{") & trimmed.endswith("}") & (F.length(trimmed) >= 2)
    same_structure = (F.length(F.regexp_replace(emptied, NOT_STRUCTURE, ""))
                      == _structure_length(F.to_json(parsed)))
    # A conditional branch, so the re-serialisation runs only for lines that are not shallow.
    return parsed.isNotNull() & shape & F.when(_shallow_object(emptied), F.lit(True)).otherwise(same_structure)


def single_json_object(line: Column, parsed: Column) -> Column:
    """True when ``line`` is exactly one JSON object (the parser itself ignores trailing text).

    With string literals emptied, the line must open with '{' and close with
    '}'.  A line whose brackets show one object with shallow members is then
    recognised from its brackets alone.  Other lines must carry as many
    structural characters as the value parsed from them (the parser
    re-serialises with sorted keys, so only the count is comparable); trailing
    text ending in '}' always adds some.
    """
    return _object_check(_empty_strings(line), parsed)


def parse_event_ts(text: Column) -> Column:
    """The time that ISO text ending in ``Z`` names, or NULL for other text and impossible times."""
    return F.when(text.rlike(EVENT_TS_PATTERN), F.try_to_timestamp(text))


def parse_event_lines(lines: DataFrame, dedup: bool = True) -> DataFrame:
    """All non-blank lines with parsed fields, a ``reason`` (NULL when valid) and the raw line.

    Rows with the same (path, line_no) are copies and are kept once; with
    ``dedup=False`` the copies pass through (parsed alike), for callers that
    remove them later or are not affected by them.
    """
    # Of a key that a line repeats, the last value counts, as in other JSON parsers.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    distinct = lines.dropDuplicates(["path", "line_no"]) if dedup else lines
    nonblank = distinct.where(F.col("line").rlike(r"(?U)\S"))
    v = F.col("__v")
    # The parsed line, its emptied text and each text field are columns of their own, so each is computed once per line.
    parsed = nonblank.withColumn("__v", F.try_parse_json("line")).withColumn("__e", _empty_strings(F.col("line")))
    fields = parsed.select("path", "line_no", "line", "__v", _object_check(F.col("__e"), v).alias("__is_object"),
                           *[_text(v, name).alias(name) for name in EVENT_RECORD_COLS])
    timed = fields.withColumn("ts", parse_event_ts(F.col("ts")))
    data_is_object = _type_of(v, "data").startswith("OBJECT")
    data = F.when(data_is_object, F.get_json_object("line", "$.data")).otherwise(F.lit("{}"))

    def missing(name):
        return F.col(name).isNull() | (F.col(name) == "")

    reason = (F.when(v.isNull(), F.lit("not_json"))
              .when(~F.col("__is_object"), F.lit("not_object"))
              .when(F.col("ts").isNull(), F.lit("bad_ts"))
              .when(missing("level"), F.lit("missing_level"))
              .when(missing("event"), F.lit("missing_event"))
              .when(missing("run_id"), F.lit("missing_run_id")))
    # Filters on the fields don't move below a generator, where they would parse each line again.
    return timed.select("path", "line_no", "line", F.inline(F.array(F.struct(
        reason.alias("reason"), *EVENT_RECORD_COLS, data.alias("data")))))


def event_scan(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) from raw event-log lines; rows with the same (path, line_no) once."""
    parsed = parse_event_lines(lines)
    events = parsed.where(F.col("reason").isNull()).select(*EVENT_COLS)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "line")
    return events, quarantine


def event_line() -> Column:
    """An event's columns as one line of JSON with the eight fields in order.

    ``ts`` is written as ISO text ending in ``Z`` (UTC).  ``data`` is JSON object text kept as given (key order
    included); a missing, null or non-object payload is written as ``{}``.
    """
    fields = {c: F.col(c) for c in EVENT_RECORD_COLS}
    fields["ts"] = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    parsed = F.try_parse_json(F.col("data"))
    data = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), F.col("data")).otherwise(F.lit("{}"))
    parts = [F.concat(F.lit(f'"{c}": '), json_scalar(fields[c])) for c in EVENT_RECORD_COLS]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit(', "data": '), data, F.lit("}"))


def append_events(events: DataFrame, path: str) -> None:
    """Append eight-field events to ``path`` as JSON lines, one object per event.  Files are only ever appended."""
    events.select(event_line().alias("value")).write.mode("append").text(path)


def write_scan(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines once and store both results below ``path``: (events, quarantine), read back from there.

    ``path`` is a new folder; its partitions ``valid=true`` and ``valid=false`` are the two tables.
    """
    spark = lines.sparkSession
    parsed = parse_event_lines(lines).withColumn("valid", F.col("reason").isNull())
    (parsed.withColumn("line", F.when(~F.col("valid"), F.col("line")))
     .write.partitionBy("valid").parquet(path))
    stored = spark.read.schema(parsed.schema).parquet(path)
    return (stored.where("valid").select(*EVENT_COLS),
            stored.where("NOT valid").select("path", "line_no", "reason", "line"))
