import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from factorlab.llm import queries, token_store
from tests.conftest import data_dir
from tests.llm.rows import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " ", "  a b", "I'm it's'll 'S  ̈x", "İstanbul ΑΣ ΑΣ.", "<|endoftext|>a <|startoftext|>", "日本 語🙂 \x1c \x85x\xa0y", "á̧ ́\x00b"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_encoder_matches_library(library):
    with open(FILE) as f:
        encoder = token_store.Encoder(f.read(), 2)
    got = encoder.encode(pa.array(ODD).slice(1))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library(t) for t in ODD[1:]]
    with pytest.raises(ValueError):
        with open(os.path.join(os.path.dirname(FILE), "byte_bpe_50k.json")) as f:
            token_store.Encoder(f.read(), 2)


def test_round_trip(spark, library, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 2000)
    rows = [(i * 3, f"some text {i % 7} here {i * 37} " * (i % 50)) for i in range(300)]
    rows += [(1000 + k, t) for k, t in enumerate(ODD)] + [(2000, "long " * 60_000), (2001, "twice"), (2001, "twice"), (None, "none")]
    path = f"{tempfile.mkdtemp()}/store"
    token_store.write(documents(spark, rows), path, FILE)
    assert spark.read.parquet(f"{path}/blocks").count() > 5
    start = 0
    got = token_store.read(spark, path).orderBy("start").collect()
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = library(text)
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    some = token_store.read(spark, path, doc_ids=[9, 2000, 5]).collect()
    assert {r.doc_id: r.start for r in some} == {r.doc_id: r.start for r in got if r.doc_id in (9, 2000)}


def test_empty_table(spark):
    path = f"{tempfile.mkdtemp()}/store"
    token_store.write(documents(spark, [(1, "a")]).limit(0), path, FILE)
    assert token_store.read(spark, path).count() == 0


def test_whole_table(spark, library):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()
    got = {r.doc_id: r for r in queries.stored_tokens(spark, data_dir("odd")).collect()}
    start = 0
    for d in sorted(docs, key=lambda d: d.doc_id):
        ids = library(d.text)
        assert (got[d.doc_id].start, got[d.doc_id].n_tokens, got[d.doc_id].ids_crc32) == (
            start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
