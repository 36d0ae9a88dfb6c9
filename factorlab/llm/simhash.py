"""Near-duplicate documents by SimHash, compared exactly in tiles."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm import bloom
from factorlab.llm.batches import slices, utf8
from factorlab.llm.components import components

SHINGLE_WORDS, RADIUS, SEED = 3, 2, 42
#: A fingerprint's tile says how many bits are set in each quarter of it: 17 counts to the fourth power.
QUARTERS, COUNTS = 4, 17
#: Fingerprints of a tile that one task compares with their neighbours at a time.
TILE_ROWS = 4096


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles, repeats included; 0 for a text without words.

    A-Z is lower-cased; words stand between ASCII white space; a shingle is ``words`` words joined by
    spaces, or all words where there are fewer.  A bit is set if it is set in over half the XXH64 hashes.
    """
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 14):
        some = hashes[at:at + (1 << 14)]
        ones += np.unpackbits(some.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The long columns ``keep`` and the fingerprint (as a signed 64-bit integer) of each row's ``text``."""
    def run(batches):
        for batch in slices(batches):
            found = np.array([fingerprint(t, words) for t in utf8(batch)], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(found)], [*keep, "print"])

    return docs.select(*keep, "text").mapInArrow(run, ", ".join(f"{c} long" for c in (*keep, "print")))


def _neighbours(radius: int) -> list[int]:
    """Steps between the numbers of tiles that may hold fingerprints within ``radius``, the first half of them.

    Two fingerprints differ in at least as many bits as their counts differ, summed over the quarters.
    """
    steps = [d for d in itertools.product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius and any(d)]
    number = lambda d: sum(x * COUNTS ** k for k, x in enumerate(d))
    return sorted({abs(number(d)) for d in steps})


def links_within(visitors: np.ndarray, residents: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (visitor, resident) of all pairs that differ in at most ``radius`` bits."""
    found = [(np.zeros(0, "i8"), np.zeros(0, "i8"))]
    for at in range(0, len(visitors), 512):
        near = np.bitwise_count(visitors[at:at + 512, None] ^ residents[None, :]) <= radius
        v, r = np.nonzero(near)
        found.append((v + at, r))
    return tuple(np.concatenate(x) for x in zip(*found))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same fingerprints: each to the smallest one it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        low = root.copy()
        np.minimum.at(low, root[a], root[b])
        np.minimum.at(low, root[b], root[a])
        low = low[low[root]]
        if (low == root).all():
            return nodes, nodes[root]
        root = low


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``print`` within ``radius`` bits of one another.

    Each tile's fingerprints stay in it, in portions of bounded size, and visit the tiles whose population
    counts are within the radius; all other pairs of tiles are skipped.  A task compares one portion of
    residents with one portion of visitors, all against all.  It returns a spanning forest of the pairs
    it finds, never more rows than it was given.
    """
    counts = [F.bit_count(F.col("print").bitwiseAND(F.lit(0xFFFF << 16 * k if k < 3 else -(1 << 48)))) for k in range(QUARTERS)]
    tiled = prints.select("print").distinct().withColumn(
        "tile", sum((c * COUNTS ** k for k, c in enumerate(counts)), F.lit(0)).cast("int")).checkpoint()
    # One row per tile, of which there are at most COUNTS ** QUARTERS.
    sizes = F.broadcast(tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("portions")))
    portion = lambda n: F.pmod(F.xxhash64("print"), n).cast("int")
    placed = tiled.join(sizes, "tile").withColumn("own", portion(F.col("portions")))
    # A visitor's portion is named by its tile's step and its number there; residents meet each of them.
    steps = [0, *_neighbours(radius)]
    visits = (placed.select("print", "own", "tile", F.explode(F.array(*map(F.lit, steps))).alias("step"))
              .select("print", "own", "step", (F.col("tile") + F.col("step")).alias("tile")).join(sizes, "tile")
              .select("tile", "print", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)).alias("portion"),
                      F.col("own").alias("guest"), F.lit(False).alias("resident")))
    guests = F.broadcast(visits.groupBy("tile").agg((F.max("guest") + 1).alias("guests")))
    homes = (placed.join(guests, "tile")
             .select("tile", "print", F.col("own").alias("portion"),
                     F.explode(F.sequence(F.lit(0), F.col("guests") - 1)).alias("guest"), F.lit(True).alias("resident")))

    def compare(table: pa.Table) -> pa.Table:
        values, home = table["print"].to_numpy().view("u8"), table["resident"].to_numpy()
        guests, residents = values[~home], values[home]
        v, r = links_within(guests, residents, radius)
        other = guests[v] != residents[r]
        a, b = _forest(guests[v[other]].view("i8"), residents[r[other]].view("i8"))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return visits.unionByName(homes).groupBy("tile", "portion", "guest").applyInArrow(compare, "a long, b long")


def _groups(marked: DataFrame, first: Column, radius: int) -> DataFrame:
    """Map each ``print`` of ``marked`` to the smallest ``first`` of its group; ``first`` is a minimum over rows."""
    classes = marked.groupBy("print").agg(first.alias("first")).checkpoint()
    roots = components(near_links(classes, radius))
    rooted = (classes.join(roots, classes["print"] == roots["node"], "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    return rooted.join(rooted.groupBy("root").agg(F.min("first").alias("group_first")), "root").select("print", "group_first")


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the group, one row
    per input row; other columns are not read.  Null and empty texts have fingerprint 0 and are linked like
    any other.  A null doc_id never names a group unless the group has no other.

    Fingerprints that are equal are compared once, so copies cost nothing beyond their own row.
    """
    marked = fingerprints(docs, words).checkpoint()
    groups = _groups(marked, F.min("doc_id"), radius).withColumnRenamed("group_first", "component_id")
    return marked.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_repeats(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest doc_id; all columns stay as they are.

    Rows are told apart by doc_id and text, so a row without an id, or with the id of another text, stays or goes by
    its own text.  Of rows that repeat both, one stays at most.  An empty table gives an empty table.
    """
    keyed = docs.withColumn("near_repeat_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    marked = fingerprints(keyed, words, ("doc_id", "near_repeat_key")).checkpoint()
    groups = _groups(marked, F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "near_repeat_key")), radius)
    # Keys of rows that go, and of those that stay once though they occur more often.
    changed = (marked.join(groups, "print").groupBy("near_repeat_key")
               .agg(F.count(F.lit(1)).alias("rows"), F.max(F.col("near_repeat_key") == F.col("group_first.near_repeat_key")).alias("stays"))
               .filter("rows > 1 OR NOT stays").checkpoint())
    size = bloom.words_for(changed.count())
    maybe, rest = bloom.split(keyed, keyed["near_repeat_key"], bloom.build(changed, changed["near_repeat_key"], size), size)
    once = F.row_number().over(Window.partitionBy("near_repeat_key").orderBy("near_repeat_key"))
    kept = (maybe.join(changed.filter("NOT stays"), "near_repeat_key", "left_anti")
            .withColumn("place in group", once).filter(F.col("place in group") == 1))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return rest.select(*columns).unionAll(kept.select(*columns))
