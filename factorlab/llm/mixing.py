"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm.tables import WORD, running_totals, same

#: Weights of the sources in code-point order, repeated as often as needed; null is the last source.
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight): their parts of ``share`` times all sizes.

    Targets are proportional to the weights, but none is above ``repeats`` times its source's size; what
    a source can't take goes to the others by weight.  Sources reach that limit in the order of limit over
    weight, so the common level of the rest follows from running sums over one row per source.
    """
    limit, everyone = F.col("source_size") * repeats, Window.partitionBy()
    upto = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0)
    filled = (sources.withColumn("limit", limit.cast("double"))
              .withColumn("budget", share * F.sum("source_size").over(everyone))
              .withColumn("limits", F.sum("limit").over(upto))
              .withColumn("open", F.sum("weight").over(everyone) - F.sum("weight").over(upto))
              .withColumn("full", F.col("limits") + F.col("open") * F.col("limit") / F.col("weight")
                          <= F.col("budget")))
    level = ((F.max("budget").over(everyone) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everyone))
             / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone))
    return filled.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(
        F.least("limit", F.col("weight") * level))).select("source", "source_size", "weight", "target")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2,
        seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each row of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words), source_size, target, taken (words, repeats counted) and copies, one row
    per input row; other input columns are not read.  A null text has size 0; a null source is a source.
    The mix holds at most ``share`` times the words of all documents, and a document at most ``repeats``
    times.  Reruns with the same seed agree.

    Documents queue in shuffled order behind their source.  A document finishes at its source's words so far,
    over the source's weight; later rounds through a source continue its clock.  All finish times are sorted
    globally, and the mix ends where the running total reaches its budget.  Documents that finish at
    exactly that time are all taken.
    """
    sizes = docs.select("doc_id", "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"))
    queued = running_totals(sizes, ["shuffled", "doc_id", "size"], "size", by=["source"])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (queued.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))))
    targets = source_targets(sources, share, repeats).checkpoint()
    timed = queued.join(targets, same(queued, targets, ["source"])).select(
        "doc_id", "size", "source_size", "target",
        F.array(*[(F.col("source_size") * r + F.col("total")) / F.col("weight") for r in range(repeats)]).alias("finish"))
    entries = timed.filter("size > 0").select("size", F.explode("finish").alias("finish"))
    budget = share * (targets.agg(F.sum("source_size")).first()[0] or 0)
    end = running_totals(entries, ["finish", "size"], "size").filter(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    copies = F.size(F.filter("finish", lambda at: at <= F.lit(end if end is not None else -1.0)))
    return timed.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                        copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as ``mix`` takes it, all columns as they are.

    A doc_id stands for one document; rows that repeat one get the smallest number of copies among them.
    """
    taken = mix(docs, **options).groupBy(F.col("doc_id").alias("mixed doc_id")).agg(F.min("copies").alias("mix copies"))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["mixed doc_id"]))
            .withColumn("mix copies", F.explode(F.array_repeat(F.lit(1), F.col("mix copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
