"""Remove passages that occur earlier in the corpus, found with longest-previous-factor arrays.

A suffix array of a whole corpus fits in no task.  But only strings of ``shortest`` bytes matter, and each of
them holds one anchor: the substring of ``anchor`` bytes with the lowest hash in it.  Equal strings have equal
anchors, so suffixes are sorted together only where they share one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm import bloom
from factorlab.llm.batches import slices
from factorlab.session import work_dir

#: Shortest repeated string that counts, in bytes.
SHORTEST = 100
#: Lengths of anchors.  Longer ones take over where too many different surroundings share an anchor.
ANCHORS = (32, 64, 100)
#: Stretches of text with one anchor that a task sorts together, and the most anchors that may exceed it.
GROUP_ROWS, MOST_CROWDED = 4096, 1_000_000
#: Positions hashed at a time, and suffixes sorted at a time (beyond it only if one anchor has more).
POSITIONS, SUFFIXES = 1 << 17, 1 << 18

_BASE = 0x9E3779B97F4A7C15
_DOC = "doc long, twin int"


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each substring of ``size`` bytes, put together from hashes of its halves."""
    power = {1: data.astype("u8") + np.uint64(1)}
    while 2 * max(power) <= size:
        half = max(power)
        power[2 * half] = power[half][:-half] * np.uint64(pow(_BASE, half, 1 << 64)) + power[half][half:]
    whole, length = power.pop(max(power)), 1 << size.bit_length() - 1
    count = len(data) - size + 1
    for part in sorted(power, reverse=True):
        if size - length >= part:
            whole = whole[:count] * np.uint64(pow(_BASE, part, 1 << 64)) + power[part][length:length + count]
            length += part
    return whole[:count]


def _stretches(data: np.ndarray, ends: np.ndarray, shortest: int, anchor: int):
    """Cut texts that follow one another in ``data`` into stretches whose strings share an anchor.

    Yields arrays: the anchor's hash, a hash of the stretch's content, where its first string begins in ``data``
    and how many strings begin in it.
    """
    inside = np.ones(len(data), bool)
    last = ends[:, None] - np.arange(1, shortest)
    inside[last[last >= np.concatenate([[0], ends[:-1]])[:, None]]] = False
    for at in range(0, len(data) - shortest + 1, POSITIONS):
        some = data[at:at + POSITIONS + shortest - 1]
        count, choices = len(some) - shortest + 1, shortest - anchor + 1
        grams = _hashes(some, anchor)
        low = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        low = (low >> np.uint64(20) << np.uint64(20)) | np.arange(len(low), dtype="u8")
        span = 1
        while 2 * span <= choices:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        low = np.minimum(low[:count], low[choices - span:choices - span + count])
        valid, new = inside[at:at + count], np.concatenate([[True], low[1:] != low[:-1], [True]])
        edge = np.concatenate([[False], valid, [False]])
        begin = np.flatnonzero(valid & (new[:-1] | ~edge[:-2]))
        strings = np.flatnonzero(valid & (new[1:] | ~edge[2:])) + 1 - begin
        final = begin + strings + shortest - 1 - anchor
        content = strings.astype("u8")
        for k in range(0, 2 * shortest, anchor):
            content = (content ^ (content >> np.uint64(29))) * np.uint64(_BASE) + grams[np.minimum(begin + k, final)]
        yield grams[(low[begin] & np.uint64((1 << 20) - 1)).astype("i8")], content, begin + at, strings


def _stretch_rows(pieces: DataFrame, shortest: int, anchor: int) -> DataFrame:
    """The stretches of all texts of ``pieces`` (doc, twin, at, text), ``at`` being where the text begins in its document."""
    names = ["doc", "twin", "anchor", "content", "at", "strings"]

    def run(batches):
        for batch in slices(batches):
            texts = batch.column("text")
            size = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype("i8")
            ends = np.cumsum(size)
            data = np.frombuffer(b"".join(texts.to_pylist()), "u1")
            base = batch.column("at").to_numpy() - (ends - size)
            for anchors, content, begin, strings in _stretches(data, ends, shortest, anchor):
                owner = np.searchsorted(ends, begin, "right")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(owner)), batch.column("twin").take(pa.array(owner)),
                     pa.array(anchors.view("i8")), pa.array(content.view("i8")), pa.array((begin + base[owner]).astype("i4")),
                     pa.array(strings.astype("i4"))], names)

    return pieces.mapInArrow(run, f"{_DOC}, anchor long, content long, at int, strings int")


def _settle(batches):
    """Tell copies from stretches to compare, among stretches sorted by anchor, content and place.

    A stretch after another with its content is a copy.  The first of each content is ``open`` if another content
    shares its anchor.  So are those at the edges of the partition, whose neighbours are elsewhere.  All others
    hold nothing that repeats.
    """
    names = ["anchor", "content", "doc", "twin", "at", "strings"]
    held, linked = None, True
    before = None

    def out(rows, is_open):
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["doc"]), pa.array(rows["twin"].astype("i4")), pa.array(rows["anchor"]),
             pa.array(rows["at"].astype("i4")), pa.array(rows["strings"].astype("i4")),
             pa.array(np.full(len(rows["doc"]), is_open))], ["doc", "twin", "anchor", "at", "strings", "open"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {n: batch.column(n).to_numpy() for n in names}
        if before is None:
            changed = {n: np.concatenate([[True], v[1:] != v[:-1]]) for n, v in rows.items()}
        else:
            changed = {n: v != np.concatenate([[before[n]], v[:-1]]) for n, v in rows.items()}
        before = {n: v[-1] for n, v in rows.items()}
        first = changed["anchor"] | changed["content"]
        # Rows that repeat a document's row say nothing new.
        copy = ~first & (changed["doc"] | changed["twin"] | changed["at"])
        yield out({n: v[copy] for n, v in rows.items()}, False)
        firsts = {n: v[first] for n, v in rows.items()}
        if held is not None:
            firsts = {n: np.concatenate([held[n], v]) for n, v in firsts.items()}
        same = firsts["anchor"][1:] == firsts["anchor"][:-1]
        keep = np.concatenate([[linked], same])[:-1] | same
        if len(same):
            linked = bool(same[-1])
        yield out({n: v[:-1][keep] for n, v in firsts.items()}, True)
        held = {n: v[-1:] for n, v in firsts.items()}
    if held is not None:
        yield out(held, True)


def _nearest_smaller(places: np.ndarray) -> np.ndarray:
    """For each element the position of the last smaller one before it, or -1."""
    found = np.arange(-1, len(places) - 1)
    todo = np.flatnonzero(found >= 0)
    while len(todo):
        todo = todo[places[found[todo]] >= places[todo]]
        found[todo] = found[found[todo]]
        todo = todo[found[todo] >= 0]
    return found


def previous_factors(suffixes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The longest match of each suffix with one that begins earlier, up to the width given.

    ``suffixes`` holds the first bytes of each suffix as a row, ``places`` says in which order they begin.  In suffix
    order, the longest earlier match is with the nearest smaller place on either side.
    """
    width = suffixes.shape[1]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    rows, ranked, longest = suffixes[order], places[order], np.zeros(len(order), "i8")
    for step in (1, -1):
        smaller = _nearest_smaller(ranked[::step])
        has = np.flatnonzero(smaller >= 0)
        differs = rows[::step][has] != rows[::step][smaller[has]]
        match = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        side = longest[::step]
        side[has] = np.maximum(side[has], match)
    result = np.empty_like(longest)
    result[order] = longest
    return result


def _compare(shortest: int):
    """Find the strings of stretches, sorted by anchor, that begin earlier in another stretch with that anchor."""
    def flagged(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([(c, "ascending") for c in ("doc", "twin", "at")]).combine_chunks()
        doc, twin, at = (rows[c].to_numpy() for c in ("doc", "twin", "at"))
        texts = rows["text"].to_pylist()
        size = np.array([len(t) for t in texts])
        strings = size - shortest + 1
        data = np.frombuffer(b"".join(texts), "u1")
        owner = np.repeat(np.arange(len(texts)), strings)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        begin = (np.cumsum(size) - size)[owner] + offset
        # Different anchors never share a string, so suffixes need no anchor to keep them apart.
        suffixes = np.lib.stride_tricks.sliding_window_view(data, shortest)[begin]
        place = at[owner] + offset
        new = np.concatenate([[False], (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1])])
        order = np.cumsum(new)[owner] * (1 << 32) + place
        hit = np.flatnonzero(previous_factors(suffixes, order) >= shortest)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[owner[hit]]), pa.array(twin[owner[hit]].astype("i4")), pa.array(place[hit].astype("i4"))],
            ["doc", "twin", "at"])

    def merged(hits: pa.RecordBatch) -> pa.RecordBatch:
        """Runs of neighbouring strings as one row each."""
        doc, twin, at = (hits.column(k).to_numpy() for k in range(3))
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1]) | (at[1:] != at[:-1] + 1)])[:len(at)]
        first = np.flatnonzero(new)
        strings = np.diff(np.append(first, len(at)))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[first]), pa.array(twin[first]), pa.array(at[first]), pa.array(strings.astype("i4"))],
            ["doc", "twin", "at", "strings"])

    def run(batches):
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in (s for b in batches for s in slices([b])):
            if not batch.num_rows:
                continue
            anchors = batch.column("anchor").to_numpy()
            if size + batch.nbytes > SUFFIXES and waiting:
                # Whole groups only: the last anchor's stretches may go on.
                head = waiting[-1].column("anchor")[-1].as_py()
                cut = int(np.argmax(anchors != head)) if (anchors != head).any() else len(anchors)
                if cut < len(anchors):
                    yield merged(flagged(pa.Table.from_batches([*waiting, batch.slice(0, cut)])))
                    waiting, size, batch = [], 0, batch.slice(cut)
            waiting.append(batch)
            size += batch.nbytes
        if waiting:
            yield merged(flagged(pa.Table.from_batches(waiting)))
    return run


def _cut(keyed: DataFrame, marks: DataFrame, shortest: int) -> DataFrame:
    """The text of each stretch of ``marks`` with its anchor: (anchor, doc, twin, at, text)."""
    lists = marks.groupBy("doc", "twin").agg(F.collect_list(F.struct("at", "strings", "anchor")).alias("marks"))

    def run(batches):
        for batch in slices(batches):
            for text, marked, doc, twin in zip(*(batch.column(c) for c in ("text", "marks", "doc", "twin"))):
                text, found = text.as_py(), marked.values
                at, strings = found.field("at"), found.field("strings")
                cut = [text[a:a + n + shortest - 1] for a, n in zip(at.to_pylist(), strings.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [found.field("anchor"), pa.array([doc.as_py()] * len(cut), pa.int64()),
                     pa.array([twin.as_py()] * len(cut), pa.int32()), at, pa.array(cut, pa.binary())],
                    ["anchor", "doc", "twin", "at", "text"])

    return keyed.join(lists, ["doc", "twin"]).mapInArrow(run, f"anchor long, {_DOC}, at int, text binary")


def crowded_pieces(keyed: DataFrame, marks: DataFrame, shortest: int) -> DataFrame:
    """The text of each stretch of ``marks``: (doc, twin, at, text).

    Few documents hold crowded anchors.  A Bloom filter keeps most other texts out of the shuffle.
    """
    holders = marks.select("doc").distinct()
    words = bloom.words_for(holders.count())
    maybe, _ = bloom.split(keyed, keyed["doc"], bloom.build(holders, holders["doc"], words), words)
    return _cut(maybe, marks, shortest).select("doc", "twin", "at", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts as bytes with their documents' place in the order: a null doc_id is the last, equal ones are told apart by text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.hash("text").alias("twin"), "doc_id",
                       text.alias("text"))


def repeated_strings(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Where strings of ``shortest`` bytes begin that also begin earlier: (doc, twin, at, strings), runs of neighbours.

    Stretches with equal content are settled by a sort alone, which spreads any number of copies over tasks.  Only
    the first of each content meets others with its anchor.  An anchor that too many share gives way to a longer one.
    """
    spark, keyed, folder = docs.sparkSession, _keyed(docs), work_dir(docs.sparkSession, "repeated-passages")
    pieces, found = keyed.filter(F.length("text") >= shortest).select("doc", "twin", F.lit(0).alias("at"), "text"), []
    for anchor in (*(a for a in ANCHORS if a < shortest), shortest):
        order = ["anchor", "content", "doc", "twin", "at"]
        (_stretch_rows(pieces, shortest, anchor).repartitionByRange(*order).sortWithinPartitions(*order)
         .mapInArrow(_settle, f"{_DOC}, anchor long, at int, strings int, open boolean")
         .write.parquet(f"{folder}/{anchor}"))
        marks = spark.read.parquet(f"{folder}/{anchor}")
        found.append(marks.filter(~F.col("open")).select("doc", "twin", "at", "strings"))
        opened = marks.filter("open").select("doc", "twin", "anchor", "at", "strings")
        most = max(GROUP_ROWS, opened.count() // MOST_CROWDED)
        crowded = opened.groupBy("anchor").count().filter(F.col("count") > most).select("anchor")
        last = anchor == shortest or crowded.isEmpty()
        calm = opened if last else opened.join(F.broadcast(crowded), "anchor", "left_anti")
        found.append(_cut(keyed, calm, shortest).repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(_compare(shortest), f"{_DOC}, at int, strings int"))
        if last:
            break
        pieces = crowded_pieces(keyed, opened.join(F.broadcast(crowded), "anchor"), shortest)
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionAll(more)
    return everything


def remove_repeats(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) each byte inside a string of ``shortest`` bytes that also begins earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one; strings are judged on the texts
    as given.  Returns doc_id, n_bytes, removed (begin and end of each maximal removed run, in bytes of the UTF-8
    text) and kept (the other bytes, as binary, for a cut may part a character), one row per input row.  Other columns
    are not read.  A null text counts as empty; texts shorter than ``shortest`` stay whole.  A null doc_id comes after
    all others.  Rows that repeat a doc_id and a text are one document; different texts under one doc_id are in a fixed
    order.  An empty table gives an empty result.
    """
    lists = repeated_strings(docs, shortest).groupBy("doc", "twin").agg(
        F.collect_list(F.struct("at", "strings")).alias("marks"))
    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", span), ("kept", pa.binary())])

    def run(batches):
        for batch in slices(batches):
            removed, kept = [], []
            texts = batch.column("text").to_pylist()
            for text, marks in zip(texts, batch.column("marks")):
                if not marks.is_valid:
                    removed.append([])
                    kept.append(text)
                    continue
                at, strings = (marks.values.field(c).to_numpy().astype("i8") for c in ("at", "strings"))
                order = np.argsort(at, kind="stable")
                begin, reach = at[order], np.maximum.accumulate((at + strings + shortest - 1)[order])
                new = np.concatenate([[True], begin[1:] > reach[:-1]])
                begin, end = begin[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
                removed.append([{"begin": b, "end": e} for b, e in zip(begin.tolist(), end.tolist())])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, span),
                 pa.array(kept, pa.binary())], schema=schema)

    return _keyed(docs).join(lists, ["doc", "twin"], "left").select("doc_id", "text", "marks").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<begin: int, end: int>>, kept binary")
