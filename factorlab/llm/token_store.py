"""Token ids of documents in compressed blocks, readable one short document at a time.

A store is a folder with three Parquet datasets:

* ``dictionary``: one row, the zstandard dictionary that all documents share, and its SHA-256;
* ``blocks``: consecutive documents in ascending doc_id order.  ``frames`` holds one zstandard frame per
  document, whose content is the ids as little-endian unsigned 32-bit integers; ``offsets`` says where each
  frame begins; ``dictionary_sha256`` names the dictionary that opens it;
* ``parts``: how many ids precede each part of the store.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factorlab.llm.batches import slices

BLOCK_BYTES = 1 << 20
#: The dictionary learns from so many documents, spread evenly over the corpus by a hash of doc_id.
DICTIONARY_DOCUMENTS, DICTIONARY_BYTES = 1000, 64 << 10
#: Words whose ids a task remembers; when it has so many, it forgets them all and goes on.
REMEMBERED_WORDS = 1_000_000

BLOCK_SCHEMA = ("part int, first_id long, last_id long, first_in_part long, dictionary_sha256 string, "
                "doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary")


class Encoder:
    """Ids of whole texts by a tokenizer that drops white space, so that words can be encoded apart.

    Words between ASCII white space never share a token with such a tokenizer, hence each distinct word is
    encoded once and the ids of a text are those of its words in order.
    """

    def __init__(self, vocabulary: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        cut = self.tokenizer.pre_tokenizer
        if cut is None or any(c.isspace() or c in "Ġ▁" for piece, _ in cut.pre_tokenize_str("a b \t c") for c in piece):
            raise ValueError("the tokenizer keeps white space, so its words can't be encoded apart")
        # Where a full stop or comma never joins a word before it, "word" and "word," need encoding once.
        self.stops_apart = [piece for piece, _ in cut.pre_tokenize_str("ab.,c")] == ["ab", ".,", "c"] and not any(
            c in t.content for t in self.tokenizer.get_added_tokens_decoder().values() for c in ".,")
        self.known: dict[str, bytes] = {}
        self.end = np.array([end_id], "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one text, and tell them apart by where their tokens stand."""
        for at in range(0, len(words), 1000):
            some = words[at:at + 1000]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in some)])
            starts = np.array([o[0] for o in found.offsets], "i8")
            cuts = np.searchsorted(starts, begins) * 4
            ids = np.array(found.ids, "<u4").tobytes()
            self.known.update((w, ids[i:j]) for w, i, j in zip(some, cuts.tolist(), cuts[1:].tolist()))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text and the end id, as little-endian unsigned 32-bit integers; null is empty."""
        texts = pc.fill_null(texts, "")
        if self.stops_apart:
            texts = pc.replace_substring_regex(texts, "([A-Za-z])([.,])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.known.clear()
        found = list(map(self.known.get, distinct))
        new = [n for n, ids in enumerate(found) if ids is None]
        self._learn([distinct[n] for n in new])
        for n in new:
            found[n] = self.known[distinct[n]]
        ids = pa.array(found, pa.binary()).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, "i4") if ends else np.zeros(1, "i4")
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[i:j]) + self.end for i, j in zip(cuts, cuts[1:])]


def _file_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _train(docs: DataFrame, vocabulary: str, end_id: int) -> bytes:
    """A zstandard dictionary of serialized ids; empty when there are too few texts to learn from."""
    chosen = (docs.select("doc_id").filter("doc_id IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCUMENTS))
    encoder = Encoder(vocabulary, end_id)
    samples = [encoder.encode(pa.array([r.text]))[0]
               for r in docs.join(F.broadcast(chosen), "doc_id", "left_semi").filter("text IS NOT NULL")
               .select("text").toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the store ``path``, a new folder.

    Each text gets ``end_id`` after its ids; a null text counts as empty.  Rows that repeat a doc_id are
    stored one after another; null ids come first.  Other columns are not read.

    Texts are encoded and compressed where they are read, then the small frames are stored and
    range-sorted by doc_id; a lost executor repeats only its own tasks.
    """
    vocabulary = _file_text(tokenizer_file)
    trained = _train(docs, vocabulary, end_id)
    name = hashlib.sha256(trained).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([(name, bytearray(trained))], "dictionary_sha256 string, dictionary binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")

    def compress(batches):
        encoder = Encoder(vocabulary, end_id)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None, level=3)
        for batch in slices(batches, 8 << 20):
            ids = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([packer.compress(x) for x in ids], pa.binary())], ["doc_id", "n_tokens", "frame"])

    def block(part, first, rows):
        ids, n, frames = zip(*rows)
        named = [i for i in ids if i is not None]
        return {"part": part, "first_id": min(named, default=None), "last_id": max(named, default=None),
                "first_in_part": first, "dictionary_sha256": name, "doc_ids": list(ids), "n_tokens": list(n),
                "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "frames": b"".join(frames)}

    def pack(batches):
        first, size, rows, part = 0, 0, [], None
        for batch in batches:
            for doc_id, n, frame, part in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and size + len(frame) > BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist([block(part, first, rows)], schema)
                    first, size, rows = first + sum(r[1] for r in rows), 0, []
                rows.append((doc_id, n, frame))
                size += len(frame)
        if rows:
            yield pa.RecordBatch.from_pylist([block(part, first, rows)], schema)

    many = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                        ("first_in_part", pa.int64()), ("dictionary_sha256", pa.string()), ("doc_ids", many),
                        ("n_tokens", many), ("offsets", many), ("frames", pa.binary())])
    # Stored once, so that choosing the ranges below doesn't encode the corpus a second time.
    frames = docs.select("doc_id", "text").mapInArrow(compress, "doc_id long, n_tokens long, frame binary").checkpoint()
    (frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
     .mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks"))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
     .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("long").alias("before"))
     .coalesce(1).write.parquet(f"{path}/parts"))


def _opener(spark: SparkSession, path: str):
    """A function that makes the decompressor of a store."""
    row = spark.read.parquet(f"{path}/dictionary").first()
    trained, name = bytes(row.dictionary), row.dictionary_sha256

    def opener(wanted: str):
        if wanted != name:
            raise ValueError(f"block needs dictionary {wanted}, the store holds {name}")
        return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)

    return opener


def read(spark: SparkSession, path: str, doc_ids: list[int] | None = None, with_ids: bool = True) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    With ``doc_ids``, only blocks that may hold one of them are read, and only their frames are opened.
    ``with_ids=False`` leaves out the ids themselves.
    """
    opener = _opener(spark, path)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        near = F.lit(False)
        for i in sorted(wanted):
            near = near | F.lit(i).between(F.col("first_id"), F.col("last_id"))
        blocks = blocks.filter(near)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    parts = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    placed = blocks.join(parts, "part").withColumn("first", F.col("before") + F.col("first_in_part"))

    def unpack(batches):
        for batch in batches:
            for b in batch.to_pylist():
                unpacker, out, start = opener(b["dictionary_sha256"]), [], b["first"]
                for k, (doc_id, n) in enumerate(zip(b["doc_ids"], b["n_tokens"])):
                    if wanted is None or doc_id in wanted:
                        ids = unpacker.decompress(b["frames"][b["offsets"][k]:b["offsets"][k + 1]])
                        out.append([doc_id, start, n, zlib.crc32(ids)] + [np.frombuffer(ids, "<u4").astype("i8")] * with_ids)
                    start += n
                if out:
                    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * with_ids
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids)

    return placed.select("dictionary_sha256", "first", "doc_ids", "n_tokens", "offsets", "frames").mapInArrow(unpack, schema)


def default_tokenizer(name: str) -> str:
    """A file of the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
