"""Removal of repeated passages against a brute-force search over all strings."""

import random

import numpy as np
import pytest

from factorlab.llm import repeated_passages as P
from tests.llm.rows import documents


def brute(rows, shortest):
    """For each document, in order of doc_id: the bytes that stay."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - shortest + 1):
            if data[at:at + shortest] in seen:
                gone[at:at + shortest] = True
            seen.add(data[at:at + shortest])
        kept[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def made_up_corpus(seed, count=60):
    """Random texts that share passages, lines and whole copies, made up for the test."""
    rng = random.Random(seed)
    words = lambda n: " ".join("".join(rng.choice("abcdéß") for _ in range(rng.randint(1, 7))) for _ in range(n))
    passages = [words(rng.randint(15, 60)) for _ in range(6)]
    line = words(9)
    rows = []
    for i in range(count):
        parts = [rng.choice([words(rng.randint(0, 40)), rng.choice(passages), line, rng.choice(passages)[rng.randint(0, 30):]])
                 for _ in range(rng.randint(0, 6))]
        rows.append((i * 3, " ".join(parts)))
    rows += [(1000, rows[5][1]), (1001, None), (1002, ""), (1003, "a" * 700), (1004, "xy" * 200 + "a" * 150), (1005, "a" * 99),
             (1006, "a" * 100), (7, rows[8][1] + "tail")]
    return rows


@pytest.mark.parametrize("seed,group_rows", [(1, 4096), (2, 8), (3, 1)])
def test_agrees_with_brute_force(spark, monkeypatch, seed, group_rows):
    monkeypatch.setattr(P, "GROUP_ROWS", group_rows)
    rows = made_up_corpus(seed)
    found = P.remove_repeats(documents(spark, rows)).collect()
    kept = brute(rows, P.SHORTEST)
    assert {r.doc_id: bytes(r.kept) for r in found} == kept and len(found) == len(rows)
    for r in found:
        assert r.n_bytes - sum(s.end - s.begin for s in r.removed) == len(r.kept)
        assert all(a.end < b.begin for a, b in zip(r.removed, r.removed[1:]))


def test_small_portions_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(P, "POSITIONS", 257)
    monkeypatch.setattr(P, "SUFFIXES", 1000)
    rows = made_up_corpus(4)
    assert {r.doc_id: bytes(r.kept) for r in P.remove_repeats(documents(spark, rows)).collect()} == brute(rows, P.SHORTEST)


def test_odd_rows(spark):
    text = "".join(random.Random(5).choices("abcdefgh", k=180))
    found = P.remove_repeats(documents(spark, [(None, text), (5, text), (5, text), (6, None), (5, text + "!")])).collect()
    kept = sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, len(r.kept)) for r in found)
    # Both equal rows with id 5 are one document; the longer text with that id comes before or after it.
    assert kept[-1] == (True, 0, 180, 0) and kept[-2] == (False, 6, 0, 0)
    assert kept[:3] in ([(False, 5, 180, 180)] * 2 + [(False, 5, 181, 0)], [(False, 5, 180, 180)] * 2 + [(False, 5, 181, 1)],
                        [(False, 5, 180, 0)] * 2 + [(False, 5, 181, 181)])
    assert P.remove_repeats(documents(spark, [(1, "x")]).filter("doc_id = 2")).collect() == []


def test_previous_factors():
    text = np.frombuffer(b"abcabcabxabcab......", "u1")
    suffixes = np.lib.stride_tricks.sliding_window_view(text, 6)
    want = [max([next((k for k in range(6) if text[i + k] != text[j + k]), 6) for j in range(i)], default=0)
            for i in range(len(suffixes))]
    assert P.previous_factors(suffixes, np.arange(len(suffixes))).tolist() == want


def test_only_texts_with_crowded_anchors_are_moved(spark, monkeypatch):
    rows = [(i, f"{i:03d}" * 50) for i in range(400)]
    moved, cut = [], P._cut

    def counted(keyed, *rest):
        moved.append(keyed.count())
        return cut(keyed, *rest)
    monkeypatch.setattr(P, "_cut", counted)
    keyed = P._keyed(documents(spark, rows))
    marks = keyed.filter("doc in (7, 300)").selectExpr("doc", "twin", "5L AS anchor", "1 AS at", "2 AS strings")
    found = {(r.doc, r.at, bytes(r.text).decode()) for r in P.crowded_pieces(keyed, marks, 100).collect()}
    assert found == {(i, 1, rows[i][1][1:102]) for i in (7, 300)}
    assert 2 <= moved[0] < 40
