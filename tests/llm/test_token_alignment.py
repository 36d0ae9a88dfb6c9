"""Token alignment against whole texts encoded by the libraries and compared pair by pair."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from factorlab.llm import token_alignment as T
from factorlab.llm.token_store import default_tokenizer
from tests.llm.rows import documents

FILES = [default_tokenizer(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute(texts):
    """The contract by definition: (n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each text."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    pieces = T.byte_level_pieces(first), T.sentence_pieces(second)
    out, linked = [], []
    for text in texts:
        ids = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        spans = []
        for side, table in zip(ids, pieces):
            ends = np.cumsum([len(table[i]) for i in side]).tolist()
            spans.append(list(zip([0, *ends], ends, side)))
        if not text or any(b"".join(p[i] for i in side) != b" " + text.encode() for p, side in zip(pieces, ids)):
            out.append(None)
            linked.append([])
            continue
        shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        inside = lambda side, lo, hi: ",".join(str(i) for s, e, i in side if lo <= s and e <= hi)
        groups = ";".join(f"{inside(spans[0], lo, hi)}|{inside(spans[1], lo, hi)}" for lo, hi in zip([0, *shared], shared))
        linked.append([(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e])
        out.append((len(ids[0]), len(ids[1]), len(shared), groups))
    count = Counter(p for links in linked for p in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(o[0], o[1], o[2], len(l), sum(count[p] == best[p[1]] for p in l), sum(count[p] for p in l),
             hashlib.sha256(o[3].encode()).hexdigest()) if o else (0, 0, 0, 0, 0, 0, "") for o, l in zip(out, linked)]


def test_agrees_with_the_libraries(spark, monkeypatch):
    monkeypatch.setattr(T, "PORTION", 10)
    rng = random.Random(1)
    # Made-up texts, with everything that tokenizers treat in their own way.
    parts = ["the", "thelyoud", "évi", "queeuxan", "word.", "it's", "don't", "\n", "\n\n", "12345", "a\tb", "日本語", "🙂", "x" * 40, "<s>",
             "<|endoftext|>", "</s>", "é", " ", "end\n", "(a)", "__init__", "http://a.b/c?d=1", "\x1c", "\x00", "ß"]
    texts = [rng.choice([" ", " ", " ", "  ", "   "]).join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "  ", "a", " a", "a ", "▁", "a ▁b", "the the the", "the the the", "\n", "word " * 3000 + "end"]
    found = T.align(documents(spark, list(enumerate(texts))), *FILES).collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert len(found) == len(texts)
    got = {r.doc_id: tuple(r[n] for n in names) for r in found}
    for i, want in enumerate(brute(texts)):
        assert got[i] == want, texts[i]


def test_odd_rows(spark):
    found = T.align(documents(spark, [(None, "same text"), (3, "same text"), (3, "same text")]), *FILES).collect()
    assert sorted((r.doc_id is None, r.n_best == r.n_links > 0, r.count_sum == 3 * r.n_links) for r in found) == [
        (False, True, True)] * 2 + [(True, True, True)]
    assert T.align(documents(spark, [(1, "x")]).filter("doc_id = 2"), *FILES).collect() == []
    assert [r.n_a for r in T.align(documents(spark, [(1, None)]), *FILES).collect()] == [0]


@pytest.mark.parametrize("seed", range(20))
def test_shared_ends(seed):
    rng = np.random.default_rng(seed)
    a, b = (np.unique(np.append(rng.integers(0, 300, rng.integers(1, 120)), 300)) for _ in range(2))
    at, match = T.shared_ends(a, b)
    assert a[at].tolist() == b[match].tolist() == np.intersect1d(a, b).tolist()
