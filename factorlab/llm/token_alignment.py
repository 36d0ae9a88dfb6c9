"""Align the tokens of two tokenizers over whole texts, and count which tokens stand for each other."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factorlab.llm.batches import slices
from factorlab.session import work_dir

#: Text whose distinct words are aligned together, and words encoded as one text.
BLOCK_BYTES, WORDS_AT_ONCE = 6 << 20, 1000
#: Distinct words whose ids a worker holds as Python lists at a time.
PORTION = 40_000
#: A space beside white space, or at either end: where such a space is cut off depends on its neighbours.
_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
UNEVEN = f"^ | $|{_BLANK} | {_BLANK}"
#: Empty words and those with white space at an end would run into one another when joined.
ALONE = f"^$|^{_BLANK}|{_BLANK}$|{UNEVEN}"


def byte_level_pieces(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each entry of a byte-level vocabulary, which writes bytes that don't print as letters from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(256 + n): b for n, b in enumerate(hidden)}
    out = [b""] * tokenizer.get_vocab_size()
    for piece, number in tokenizer.get_vocab().items():
        out[number] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return out


def sentence_pieces(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    return [bytes([int(model.id_to_piece(n)[3:5], 16)]) if model.is_byte(n)
            else model.id_to_piece(n).replace("▁", " ").encode() for n in range(model.get_piece_size())]


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` (ascending, with the same last value) of all values they share.

    Each interval is divided at a shared value near its middle, found by bisection, and both halves go on until an
    interval holds none.  All intervals of one depth are divided together.
    """
    if not len(a):
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    low, high = np.array([0]), np.array([len(a) - 1])
    cuts, matches = [high], [np.array([len(b) - 1])]
    while len(low):
        middle, step = (low + high) // 2, 0
        halves = []
        while len(low):
            # One position further from the middle each time, by turns on either side.
            at = middle + (step + 1) // 2 * (1 if step % 2 else -1)
            there = np.flatnonzero((at >= low) & (at < high))
            match = np.searchsorted(b, a[at[there]])
            hit = b[match] == a[at[there]]
            cut = there[hit]
            cuts.append(at[cut])
            matches.append(match[hit])
            halves += [(low[cut], at[cut]), (at[cut] + 1, high[cut])]
            left = (middle - (step + 1) // 2 >= low) | (middle + (step + 1) // 2 < high)
            left[cut] = False
            low, high, middle, step = low[left], high[left], middle[left], step + 1
        low, high = (np.concatenate(x) for x in zip(*halves))
        low, high = low[low < high], high[low < high]
    cuts, matches = np.concatenate(cuts), np.concatenate(matches)
    order = np.argsort(cuts)
    return cuts[order], matches[order]


class Side:
    """One tokenizer: its ids for words that each begin with a space."""

    def __init__(self, encode, pieces: list[bytes], apart: bool):
        self.encode, self.pieces, self.apart = encode, pieces, apart
        self.sizes = np.array([len(p) for p in pieces], "i8")

    def _exact(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == text

    def ids(self, words: list[str], joins: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has; none where its tokens don't spell it.

        Words with ``joins`` are encoded many in one text and told apart by their lengths.
        """
        found: dict[int, list[int]] = {}
        together = [n for n, join in enumerate(joins) if join and self.apart]
        alone = [n for n, join in enumerate(joins) if not (join and self.apart)]
        for at in range(0, len(together), WORDS_AT_ONCE):
            some = together[at:at + WORDS_AT_ONCE]
            text = " ".join(words[n] for n in some)
            ids = self.encode([text])[0]
            ends = np.cumsum([len(words[n].encode()) + 1 for n in some])
            reach = np.cumsum(self.sizes[ids])
            cuts = np.searchsorted(reach, ends)
            if self._exact(ids, b" " + text.encode()) and (reach[cuts] == ends).all():
                cuts = [0, *(cuts + 1).tolist()]
                found.update((n, ids[i:j]) for n, i, j in zip(some, cuts, cuts[1:]))
            else:
                alone += some
        for at in range(0, len(alone), WORDS_AT_ONCE):
            some = alone[at:at + WORDS_AT_ONCE]
            for n, ids in zip(some, self.encode([words[n] for n in some])):
                found[n] = ids if self._exact(ids, b" " + words[n].encode()) else []
        lists = [found[n] for n in range(len(words))]
        return np.array([i for ids in lists for i in ids], "i8"), np.array([len(ids) for ids in lists], "i8")


class Aligner:
    """A byte-level tokenizer (a) and a SentencePiece model (b)."""

    def __init__(self, tokenizer: str, model: bytes):
        first, second = Tokenizer.from_str(tokenizer), sentencepiece.SentencePieceProcessor(model_proto=model)
        # The strings of special tokens are plain text.
        first.encode_special_tokens = True
        cut = first.pre_tokenizer.pre_tokenize_str("a b, c") if first.pre_tokenizer else []
        pieces = sentence_pieces(second)
        self.a = Side(lambda texts: [e.ids for e in first.encode_batch([" " + t for t in texts], add_special_tokens=False)],
                      byte_level_pieces(first), [p for p, _ in cut] in (["a", "Ġb", ",", "Ġc"], ["Ġa", "Ġb", ",", "Ġc"]))
        # No piece goes on over the end of a word.
        self.b = Side(lambda texts: second.encode(texts, num_threads=1), pieces, all(b" " not in p.lstrip(b" ") for p in pieces))
        number = lambda side, ends: [f"{n}{e}".encode() for e in ends for n in range(len(side.pieces))]
        #: Each id as text, followed by what separates it from the next one.
        self.written = [*number(self.a, ",|"), *number(self.b, ",;")]
        self.written_size = np.array([len(w) for w in self.written], "i8")

    def words(self, words: pa.Array, joins: pa.Array) -> dict:
        """Align each word; those that either tokenizer doesn't spell exactly have no tokens."""
        found = [self._portion(words[at:at + PORTION].to_pylist(), joins[at:at + PORTION].to_pylist())
                 for at in range(0, max(1, len(words)), PORTION)]
        groups = pa.concat_arrays([f.pop("groups") for f in found])
        return {name: np.concatenate([f[name] for f in found]) for name in found[0]} | {"groups": groups}

    def _portion(self, words: list[str], joins: list[bool]) -> dict:
        (a, n_a), (b, n_b) = self.a.ids(words, joins), self.b.ids(words, joins)
        good = (n_a > 0) & (n_b > 0)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b = n_a * good, n_b * good
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        cut_a, cut_b = shared_ends(ends_a, ends_b)
        owner = np.repeat(np.arange(len(words)), n_a)
        # Between neighbouring ends of either side stands one pair of tokens that overlap.
        ends = np.union1d(ends_a, ends_b)
        link_a, link_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        # All groups as text: ids of a, a bar, ids of b, a semicolon.
        last_a, last_b = np.zeros(len(a), "i8"), np.zeros(len(b), "i8")
        last_a[cut_a] = last_b[cut_b] = 1
        group = np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1])
        order = np.argsort(group, kind="stable")
        sign = np.concatenate([a + last_a * len(self.a.pieces), b + last_b * len(self.b.pieces) + 2 * len(self.a.pieces)])[order]
        text = b"".join(map(self.written.__getitem__, sign.tolist()))
        size = np.concatenate([[0], np.cumsum(self.written_size[sign])])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        return {"good": good, "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner[cut_a], minlength=len(words)),
                "n_links": np.bincount(owner[link_a], minlength=len(words)), "pairs": a[link_a] << 32 | b[link_b],
                "groups": pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(size.astype("i8")), pa.py_buffer(text)])}


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray, pa.Array]:
    """Where each text's words begin in the list of all words, that list, and which distinct words may be joined.

    Words stand between single spaces; a text with uneven spaces is one word.
    """
    uneven = pc.match_substring_regex(texts, UNEVEN)
    lists = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    whole = np.zeros(starts[-1], bool)
    whole[starts[:-1][uneven.to_numpy(zero_copy_only=False)]] = True
    words = pc.replace_with_mask(lists.flatten(), pa.array(whole), texts.filter(uneven)).dictionary_encode()
    return starts, words, pc.invert(pc.match_substring_regex(words.dictionary, ALONE))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; ``starts`` has one element more than there are runs."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<u4").tobytes(), 1)


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data.as_py()), "<u4").astype("i8")


def _hash(groups: pa.Array) -> str:
    """SHA-256 of the words' groups in a row, without the last semicolon."""
    _, ends, text = groups.buffers()
    return hashlib.sha256(memoryview(text)[:np.frombuffer(ends, "i8")[len(groups)] - 1]).hexdigest()


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align the tokens of every whole text of ``docs`` (doc_id, text) under two tokenizers.

    Both see the text after one space.  Where tokens of both end at the same byte, they cut the text into groups.
    Tokens that overlap are linked.  Returns, one row per input row: doc_id; n_a, n_b, n_groups and n_links; n_best,
    the links whose pair of ids is the most frequent in all texts among those with that id of b (ties included);
    count_sum, the sum over all links of their pair's number of links in all texts; and groups_sha256, a hash of the
    groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either tokenizer's tokens don't spell exactly, have no tokens: zeros and an
    empty hash.  Rows that repeat a text count each time.  Other columns are not read.  An empty table gives an empty
    result.

    Words between single spaces never share a token, so each block of texts aligns its distinct words once.  Blocks
    ask for the counts of their distinct pairs, whichever number of links these have.
    """
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        tokenizer, model = f.read(), g.read()

    def blocks(batches):
        aligner, number = Aligner(tokenizer, model), 0
        for batch in slices(batches, BLOCK_BYTES):
            texts = pc.fill_null(batch.column("text"), "")
            starts, words, joins = _split(texts)
            found = aligner.words(words.dictionary, joins)
            index = words.indices.to_numpy().astype("i8")
            good = _sums(~found["good"][index], starts) == 0
            hashes = [_hash(found["groups"].take(pa.array(index[i:j]))) if g else ""
                      for g, i, j in zip(good.tolist(), starts.tolist(), starts[1:].tolist())]
            used = np.bincount(index[np.repeat(good, np.diff(starts))], minlength=len(words.dictionary))
            pairs, link = np.unique(found["pairs"], return_inverse=True)
            times = np.zeros(len(pairs), "i8")
            np.add.at(times, link, np.repeat(used, found["n_links"]))
            row = {"block": TaskContext.get().partitionId() << 32 | number, "doc_ids": batch.column("doc_id").to_pylist(),
                   "hashes": hashes, "pairs": pairs, "times": times, "links": _packed(link), "n_links": _packed(found["n_links"]),
                   "words": _packed(index), "n_words": _packed(np.diff(starts)), "good": _packed(good)}
            row |= {f"doc_{c}": _sums(found[c][index], starts) * good for c in COUNTS}
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[f.name]], f.type) for f in schema], schema=schema)
            number += 1

    longs, data = pa.list_(pa.int64()), pa.binary()
    schema = pa.schema([("block", pa.int64()), ("doc_ids", longs), ("hashes", pa.list_(pa.string())), ("pairs", longs), ("times", longs),
                        *[(c, data) for c in ("links", "n_links", "words", "n_words", "good")], *[(f"doc_{c}", longs) for c in COUNTS]])
    names = {longs: "array<long>", data: "binary", pa.int64(): "long"}
    path = work_dir(docs.sparkSession, "token-alignment")
    docs.select("doc_id", "text").mapInArrow(
        blocks, ", ".join(f"{f.name} {names.get(f.type, 'array<string>')}" for f in schema)).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)

    asked = stored.select("block", F.inline(F.arrays_zip("pairs", "times"))).withColumnsRenamed({"pairs": "pair"})
    counted = asked.groupBy("pair").agg(F.sum("times").alias("total"))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row for each id of b at most.
    highest = counted.groupBy(b.alias("b")).agg(F.max("total").alias("highest"))
    known = (counted.withColumn("b", b).join(F.broadcast(highest), "b")
             .select("pair", "total", (F.col("total") == F.col("highest")).alias("best")))
    answers = asked.join(known, "pair").select(F.col("block").alias("asker"), "pair", "total", "best")

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        told = told.sort_by("pair")
        links, words = _unpacked(block["links"][0]), _unpacked(block["words"][0])
        begin = lambda c: np.concatenate([[0], np.cumsum(_unpacked(block[c][0]))])
        good = _unpacked(block["good"][0]).astype(bool)
        columns = [block["doc_ids"].combine_chunks().flatten()]
        columns += [block[f"doc_{c}"].combine_chunks().flatten() for c in COUNTS]
        for c in ("best", "total"):
            in_word = _sums(told[c].to_numpy().astype("i8")[links], begin("n_links")) if len(links) else np.zeros(words.max(initial=0) + 1, "i8")
            columns.append(pa.array(_sums(in_word[words], begin("n_words")) * good))
        return pa.table([*columns, block["hashes"].combine_chunks().flatten()],
                        names=["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    return (stored.drop("pairs", "times").groupBy("block").cogroup(answers.groupBy("asker"))
            .applyInArrow(score, "doc_id long, " + ", ".join(f"{c} long" for c in (*COUNTS, "n_best", "count_sum"))
                          + ", groups_sha256 string"))
