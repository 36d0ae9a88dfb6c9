"""Arrow batches of texts inside Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def slices(batches: Iterable[pa.RecordBatch], most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``most`` bytes, so that a worker unpacks few long texts at once."""
    for batch in batches:
        step = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


#: Letters A-Z become lower case; every other ASCII byte but digits and letters separates words.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text: runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()
