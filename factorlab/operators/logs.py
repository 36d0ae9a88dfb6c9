"""Captured process output: line counts, line numbers, console texts and line-level reports.

A run's records are ordered by ``seq``.  One long-lived run may hold a large
share of all records, so nothing here sorts a whole run in one task: running
counts are two-level prefix sums over fixed ``seq`` blocks, and texts are
split into lines record by record, with each line reassembled from its pieces.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions.text import decode_utf8, line_increment, newline_count
from factorlab.operators.sizing import broadcast_bounded
from factorlab.session import checkpoint_root

# Ship this module's worker code by value, so Python workers need only pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STREAMS = ("stdout", "stderr")
SEQ_BLOCK = 1 << 16
PREVIEW_CHARS = 200

# An error or warning type at the very start of a line: a dotted ASCII identifier
# ending in Error, Exception or Warning, then ':' or the end of the line.
SIGNATURE_PATTERN = r"^((?=[A-Za-z_])[A-Za-z0-9_.]*(?:Error|Exception|Warning))(?::|\z)"


def valid_records(records: DataFrame) -> DataFrame:
    """Records of the two known streams, each (run_id, seq) once, with decoded text and increment."""
    valid = records.where(F.col("stream_name").isin(*STREAMS)).dropDuplicates(["run_id", "seq"])
    text = decode_utf8("payload")
    return (valid.withColumn("text", text)
            .withColumn("increment", line_increment(F.col("is_chunk"), F.col("text"))))


def invalid_records(records: DataFrame) -> DataFrame:
    return records.where(~F.col("stream_name").isin(*STREAMS) | F.col("stream_name").isNull())


def running_sum(df: DataFrame, keys, order: str, value: str, out: str, inclusive: bool = True,
                block: int = SEQ_BLOCK) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``order``, computed in two levels.

    Rows fall into fixed blocks of the order column.  Block totals are a grouped
    aggregate; their running offsets are a window over one row per block; and
    the running sum inside a block is a window over that block only.  No task
    ever holds more than a block of one key, however large the key is.
    """
    keys = list(keys)
    b = F.floor(F.col(order) / F.lit(block))
    blocked = df.withColumn("_blk", b)
    totals = blocked.groupBy(*keys, "_blk").agg(F.sum(value).alias("_tot"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_tot").over(Window.partitionBy(*keys).orderBy("_blk")
                                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    frame = Window.partitionBy(*keys, "_blk").orderBy(order)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    inner = F.coalesce(F.sum(value).over(frame), F.lit(0))
    return (blocked.withColumn("_in", inner)
            .join(offsets.select(*keys, "_blk", "_off"), [*keys, "_blk"])
            .withColumn(out, (F.col("_off") + F.col("_in")).cast("bigint"))
            .drop("_blk", "_in", "_off"))


def log_counts(valid: DataFrame) -> DataFrame:
    """Per run: stdout and stderr line counts and whether stderr had any output."""
    agg = valid.groupBy("run_id").agg(
        F.sum(F.when(F.col("stream_name") == "stdout", F.col("increment")).otherwise(0)).cast("bigint")
        .alias("stdout_line_count"),
        F.sum(F.when(F.col("stream_name") == "stderr", F.col("increment")).otherwise(0)).cast("bigint")
        .alias("stderr_line_count"))
    return agg.withColumn("stderr_nonempty", F.col("stderr_line_count") > 0)


def log_line_numbers(valid: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Running line count of every record within its run and stream, in ``seq`` order."""
    numbered = running_sum(valid.select("run_id", "seq", "stream_name", "increment"),
                           ["run_id", "stream_name"], "seq", "increment", "line_count", block=block)
    return numbered.select("run_id", "seq", "stream_name", F.col("increment").cast("bigint"), "line_count")


def _concat_in_order(parts: Column, order_field: str, text_field: str) -> Column:
    return F.array_join(F.transform(F.array_sort(parts), lambda p: p[text_field]), "")


def block_texts(decoded: DataFrame) -> DataFrame:
    """Console, stdout and stderr text pieces of each (run_id, blk), in ``seq`` order."""
    def concat_where(cond):
        return F.array_join(F.transform(
            F.array_sort(F.collect_list(F.when(cond, F.struct("seq", "text")))), lambda p: p["text"]), "")
    return decoded.groupBy("run_id", "blk").agg(
        concat_where(F.lit(True)).alias("console"),
        concat_where(F.col("stream_name") == "stdout").alias("stdout_text"),
        concat_where(F.col("stream_name") == "stderr").alias("stderr_text"))


def console_merge(valid: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Each run's interleaved console text and separate stdout and stderr texts.

    Texts are concatenated in two levels -- inside each ``seq`` block, then the
    block texts in block order -- so sorting is spread over many tasks and the
    final step only orders one string per block.
    """
    parts = valid.select("run_id", "seq", "stream_name", "text",
                         F.floor(F.col("seq") / F.lit(block)).alias("blk"))
    def concat_where(cond):
        return F.array_join(F.transform(
            F.array_sort(F.collect_list(F.when(cond, F.struct("seq", "text")))), lambda p: p["text"]), "")
    blocks = parts.groupBy("run_id", "blk").agg(
        concat_where(F.lit(True)).alias("c"),
        concat_where(F.col("stream_name") == "stdout").alias("o"),
        concat_where(F.col("stream_name") == "stderr").alias("e"))
    def join_blocks(field):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("blk", field))),
                                        lambda p: p[field]), "")
    return blocks.groupBy("run_id").agg(join_blocks("c").alias("console"),
                                        join_blocks("o").alias("stdout_text"),
                                        join_blocks("e").alias("stderr_text"))


def chunk_events(valid: DataFrame) -> DataFrame:
    """Describe each captured terminal chunk: event name, level, bytes, preview and increment."""
    chunks = valid.where(F.col("is_chunk"))
    return chunks.select(
        "run_id", "seq",
        F.concat(F.lit("miner_"), F.col("stream_name"), F.lit("_chunk")).alias("event"),
        F.when(F.col("stream_name") == "stderr", F.lit("ERROR")).otherwise(F.lit("INFO")).alias("level"),
        F.octet_length("payload").cast("bigint").alias("bytes"),
        F.substring("text", 1, PREVIEW_CHARS).alias("preview"),
        F.col("increment").cast("bigint"))


def stream_lines(valid: DataFrame, stream: str = "stderr", block: int = SEQ_BLOCK) -> DataFrame:
    """Lines of each run's text of one stream, numbered from 1.

    The stream text is the records' decoded texts in ``seq`` order, split at
    each newline; a final empty piece after a trailing newline is not a line.
    Each record is split on its own; a piece's line number is the number of
    newlines before the record (a two-level running sum) plus its index, and a
    line spanning records is reassembled by grouping its pieces.  A piece is
    terminated when a newline follows it inside its record; every line but the
    text after the last newline has a terminated piece, so the one line that
    may be dropped is recognised without a per-run total.
    """
    recs = (valid.where(F.col("stream_name") == stream)
            .select("run_id", "seq", "text", newline_count("text").alias("nl")))
    before = running_sum(recs, ["run_id"], "seq", "nl", "nl_before", inclusive=False, block=block)
    pieces = before.select("run_id", "seq", "nl_before", "nl",
                           F.posexplode(F.split("text", "\n", -1)).alias("i", "piece"))
    pieces = pieces.select("run_id", "seq", (F.col("nl_before") + F.col("i") + 1).alias("line_number"), "piece",
                           (F.col("i") < F.col("nl")).alias("terminated"))
    lines = (pieces.groupBy("run_id", "line_number")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "piece"))),
                                           lambda p: p["piece"]), "").alias("line"),
                  F.max("terminated").alias("terminated")))
    return (lines.where(F.col("terminated") | (F.col("line") != ""))
            .select("run_id", F.col("line_number").cast("bigint"), "line"))


def failure_tails(lines: DataFrame, failed_runs: DataFrame, k: int = 20) -> DataFrame:
    """The last ``k`` stderr lines of every failed run (``failed_runs`` lists their run_id).

    The failed runs are counted first (one small aggregate over the run
    records); that count bounds both per-run tables, so within the broadcast
    limit neither join shuffles the lines by run, and a run holding most of
    the output is not gathered into one task.
    """
    ids = failed_runs.select("run_id").distinct()
    n_runs = ids.count()
    mine = lines.join(broadcast_bounded(ids, n_runs), "run_id", "left_semi")
    last = mine.groupBy("run_id").agg(F.max("line_number").alias("n"))
    return (mine.join(broadcast_bounded(last, n_runs), "run_id").where(F.col("line_number") > F.col("n") - k)
            .select("run_id", "line_number", "line"))


def error_signatures(lines: DataFrame) -> DataFrame:
    """Count error and warning types at the start of stderr lines across all runs."""
    sig = F.regexp_extract("line", SIGNATURE_PATTERN, 1)
    return (lines.select("run_id", sig.alias("signature")).where(F.col("signature") != "")
            .groupBy("signature")
            .agg(F.count("*").cast("bigint").alias("lines"), F.count_distinct("run_id").cast("bigint").alias("runs")))


def _summary_batches(k: int):
    """Per-partition Misra-Gries summary of the ``line`` column with ``k`` counters.

    Each Arrow batch is counted with pandas and added to the running summary;
    whenever more than ``k`` lines are held, every counter drops by the
    (k+1)-th largest count and non-positive counters go.  Each kept estimate
    undercounts by at most n/(k+1) for a partition of n lines.  A final row
    with a NULL line carries n.
    """
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            counts = counts.add(pdf["line"].value_counts(sort=False), fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"line": counts.index.astype(object), "c": counts.to_numpy(dtype="int64"), "n": 0})
        yield pd.concat([out, pd.DataFrame({"line": [None], "c": [0], "n": [total]})], ignore_index=True)
    return summarise


def frequent_lines(lines: DataFrame, phi: float = 0.001, epsilon: float = 0.0005) -> DataFrame:
    """Lines whose frequency is at least ``phi`` of all lines, with their exact counts.

    Deterministic heavy hitters in two passes.  Pass one builds a Misra-Gries
    summary of k = ceil(1/epsilon) counters per partition; summed over
    partitions each estimate undercounts by less than epsilon * N, so every line
    with at least phi * N occurrences has a summed estimate of at least
    (phi - epsilon) * N.  At most 1/(phi - epsilon) lines can reach that (the
    estimates sum to at most N), so the candidates have a proven size bound and
    are broadcast; pass two counts them exactly and reports those at or above
    phi * N.  No pass shuffles more than k rows per partition, however many
    distinct lines exist.
    """
    if not 0 < epsilon < phi:
        raise ValueError("need 0 < epsilon < phi")
    k = math.ceil(1 / epsilon)
    summary = lines.select("line").mapInPandas(_summary_batches(k), "line string, c bigint, n bigint")
    checkpoint_root(lines.sparkSession)
    summary = summary.checkpoint()
    total = summary.agg(F.sum("n")).first()[0] or 0
    candidates = (summary.where(F.col("line").isNotNull()).groupBy("line").agg(F.sum("c").alias("c"))
                  .where(F.col("c") >= F.lit((phi - epsilon) * total)).select("line"))
    bound = math.floor(1 / (phi - epsilon))
    exact = lines.join(broadcast_bounded(candidates, bound), "line", "left_semi").groupBy("line").agg(F.count("*").alias("est_count"))
    return exact.where(F.col("est_count") >= F.lit(phi * total)).select("line", F.col("est_count").cast("bigint"))
