"""SentencePiece ids of whole texts, with each piece's bytes in the original text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from factorlab.llm.batches import slices, utf8

#: The visible mark that stands for a space inside pieces.
MARK = "▁"


class CharacterMap:
    """The normalisation rules compiled into a model: a double-array trie of UTF-8 strings and their replacements.

    The map begins with the size of the trie in bytes; zero-terminated replacements follow the trie.  A trie
    unit holds a label (its lowest byte), a flag for "a string ends here" (bit 8) and the distance to its
    children (from bit 10, in steps of 256 where bit 9 is set).
    """

    def __init__(self, compiled: bytes):
        end = 4 + int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:end], "<u4").tolist()
        self.replacements = compiled[end:]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << (8 if unit & 512 else 0)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that applies at ``at``."""
        units, found = self.units, None
        node = self._children(units[0])
        for n in range(at, len(text)):
            node ^= text[n]
            if node >= len(units) or units[node] & 0x800000FF != text[n]:
                break
            unit = units[node]
            node ^= self._children(unit)
            if unit & 256:
                found = n + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


class Normalizer:
    """Normalise text as a model prescribes and remember where each byte came from."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.space = MARK.encode() if spec.escape_whitespaces else b" "

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Longest rules first, else single characters; the source offset of each byte, and of the end."""
        out, source, at = [], [], 0
        while at < len(text):
            size, new = self.map.longest(text, at) or (0, b"")
            if not size:
                size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                new = text[at:at + size]
            out.append(new)
            source.append(np.full(len(new), at))
            at += size
        return b"".join(out), np.concatenate([*source, [at]]).astype("i4")

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the offset in ``text`` it stems from."""
        text, source = self._mapped(text) if self.map else (text, np.arange(len(text) + 1, dtype="i4"))
        blank = np.frombuffer(text, "u1") == 32
        if self.squeeze and len(blank):
            # Leading and trailing spaces go, and all but the first of each inner run.
            solid = np.flatnonzero(~blank)
            first, last = (solid[0], solid[-1] + 1) if len(solid) else (len(blank), len(blank))
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            keep[:first] = keep[last:] = False
            text = np.frombuffer(text, "u1")[keep].tobytes()
            source = np.concatenate([source[:-1][keep], source[last:last + 1]])
            blank = blank[keep]
        if not text:
            return b"", source[-1:]
        if len(self.space) > 1:
            source = np.repeat(source, np.append(np.where(blank, len(self.space), 1), 1))
            text = text.replace(b" ", self.space)
        if self.prefix:
            text, source = self.space + text, np.concatenate([np.repeat(source[:1], len(self.space)), source])
        return text, source


class Encoder:
    """A model's pieces of whole texts: normalised here, cut into pieces by the model's library."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec, trainer = proto.normalizer_spec, proto.trainer_spec
        if trainer.treat_whitespace_as_suffix or not trainer.byte_fallback:
            raise ValueError("only models with byte fallback and the space before a word are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = Normalizer(spec)
        self.widths = np.array([len(p.piece.encode()) for p in proto.pieces], "i4")
        #: The byte that a piece stands for, or -1.
        self.byte = np.array([int(p.piece[3:5], 16) if p.type == p.BYTE else -1 for p in proto.pieces], "i2")
        # What the library gets is normalised already.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def _ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each piece ends in the normalised text; a character's last byte takes the whole character."""
        widths, byte = self.widths[ids], self.byte[ids]
        if (byte >= 0).any():
            widths[byte >= 0] = 0
            lead = np.flatnonzero((byte >= 0) & ((byte < 0x80) | (byte >= 0xC0)))
            size = 1 + (byte[lead] >= 0xC0) + (byte[lead] >= 0xE0) + (byte[lead] >= 0xF0)
            widths[lead + size - 1] = size
        return np.cumsum(widths)

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and where in the text each piece begins and ends, in bytes."""
        normal = [self.normalize(t) for t in texts]
        out = []
        for ids, (_, source) in zip(self.cutter.encode([t.decode() for t, _ in normal], num_threads=1), normal):
            ids = np.array(ids, "i4")
            ends = source[np.concatenate([[0], self._ends(ids)])]
            out.append((ids, ends[:-1], ends[1:]))
        return out


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and decode the ids again.

    Returns doc_id, ids, begins, ends and decoded, one row per input row: ids exactly as the sentencepiece
    library gives them, without begin or end ids; ``begins`` and ``ends`` are the byte offsets of each piece
    in the UTF-8 text.  A piece that normalisation inserted covers no bytes; of a character cut into single
    bytes, the last byte's piece covers it.  A null text counts as empty and has no pieces.  Other
    columns are not read.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    whole = pa.list_(pa.int32())
    schema = pa.schema([("doc_id", pa.int64()), ("ids", whole), ("begins", whole), ("ends", whole), ("decoded", pa.string())])

    def lists(arrays):
        ends = np.cumsum([0, *map(len, arrays)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).astype("i4")))

    def run(batches):
        encoder = Encoder(model)
        for batch in slices(batches, 1 << 20):
            ids, begins, ends = zip(*encoder.encode(utf8(batch)))
            decoded = encoder.library.decode([i.tolist() for i in ids], num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists(ids), lists(begins), lists(ends),
                                              pa.array(decoded, pa.string())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, begins array<int>, ends array<int>, decoded string")
