import hashlib
import os

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from factorlab.llm import pieces, queries
from tests.conftest import data_dir
from tests.llm.rows import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  a b ", "a\n\n b", "日本語 text 🙂\r\n\tx", "▁a▁ b", "<s> </s> <unk> <0x41>", "é́  x", "\0a\0", "﻿x", "w " * 40_000]


def test_documents_match_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    docs = documents(spark, list(enumerate(ODD)) + [(100, None), (1, " "), (None, "x")])
    got = pieces.encode_documents(docs, FILE).collect()
    assert len(got) == len(ODD) + 3
    for r in got:
        text = "x" if r.doc_id is None else ODD[r.doc_id] if r.doc_id < 100 else ""
        want = library.encode(text, return_type="proto")
        assert r.ids == [p.id for p in want.pieces]
        assert list(zip(r.begins, r.ends)) == [(p.begin, p.end) for p in want.pieces]
        assert r.decoded == library.decode(r.ids)
    assert pieces.encode_documents(docs.limit(0), FILE).count() == 0


def test_character_map_matches_library():
    """Normalise by compiled rules (ligatures, full-width forms, combining marks) as the library does."""
    texts = ["ﬁ ｆｕｌｌ  ｗｉｄｔｈ", "  é Å 각 ", "a​b\tc　d", "①½ ㍿", "   ", "", "plain", "̈́ x"]
    for rule in ("nmt_nfkc", "nfkc_cf"):
        library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
        spec = sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
        for prefix, squeeze, escape in ((False, False, False), (False, True, False)):
            spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = prefix, squeeze, escape
            own = pieces.Normalizer(spec)
            proto = sentencepiece_model_pb2.ModelProto(normalizer_spec=spec)
            other = sentencepiece.SentencePieceNormalizer(model_proto=proto.SerializeToString())
            for text in texts:
                normal, source = own(text.encode())
                assert normal.decode() == other.normalize(text)
                assert len(source) == len(normal) + 1 and (np.diff(source) >= 0).all()
                assert source[-1] <= len(text.encode())


def test_alignment_points_at_the_source():
    spec = sentencepiece_model_pb2.NormalizerSpec(add_dummy_prefix=True, remove_extra_whitespaces=True, escape_whitespaces=True)
    normal, source = pieces.Normalizer(spec)(b"  ab  c ")
    assert normal.decode() == "▁ab▁c"
    assert source.tolist() == [2, 2, 2, 2, 3, 4, 4, 4, 6, 7]


def test_whole_table(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    for r in queries.encoded_pieces(spark, data_dir("odd")).collect():
        ids = library.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256, r.bytes_covered) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(library.decode(ids).encode()).hexdigest(), len(texts[r.doc_id].encode()))
