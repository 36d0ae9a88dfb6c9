import random
import re

import numpy as np
import xxhash

from factorlab.llm import components, queries, simhash
from tests.conftest import data_dir
from tests.llm.rows import by_id, documents


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [words[k:k + 3] for k in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, radius=2):
    """Smallest id reachable over pairs of fingerprints within the radius, found by walking."""
    group = {}
    for start in sorted(prints):
        if start in group:
            continue
        group[start], todo = start, [start]
        while todo:
            at = todo.pop()
            for other, value in prints.items():
                if other not in group and (value ^ prints[at]).bit_count() <= radius:
                    group[other] = start
                    todo.append(other)
    return group


def check(got, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = plain_groups(prints)
    assert by_id(got, "fingerprint", "component_id") == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_near_copies(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 20)
    rng = random.Random(11)
    texts = {}
    for i in range(600):
        base = texts[rng.randrange(i)] if i > 50 and rng.random() < 0.6 else " ".join(f"w{rng.randrange(900)}" for _ in range(80))
        words = base.split()
        if rng.random() < 0.7:
            words[-1] = f"W{rng.randrange(900)}"
        texts[i] = " ".join(words)
    texts |= {700: "", 701: None, 702: " \n", 703: "one", 704: "ONE", 705: "two words", 706: "é É", 707: "x " * 70_000}
    docs = documents(spark, list(texts.items()))
    got = simhash.near_groups(docs)
    check(got, texts)
    groups = by_id(got, "component_id")
    assert len(set(groups.values())) < 500
    left = simhash.drop_near_repeats(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(groups.values()))


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(40)] + [0, 2 ** 64 - 1]
    for _ in range(800):
        prints.append(prints[rng.randrange(len(prints))] ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.5) * (1 << rng.randrange(64)))
    prints = sorted(set(prints))
    signed = np.array(prints, "u8").view("i8").tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    roots = {r.node: r.root for r in components.components(links).collect()}
    want = plain_groups(dict(zip(signed, prints)))
    parts = lambda group: {frozenset(k for k in signed if group.get(k, k) == g) for g in {group.get(k, k) for k in signed}}
    assert parts(roots) == parts(want)


def test_odd_rows(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (None, "alone here")])
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_groups(docs).collect() if r.component_id)
    assert got == [(0, 1), (1, 1), (1, 1)]
    assert simhash.near_groups(docs.limit(0)).count() == simhash.drop_near_repeats(docs.limit(0)).count() == 0


def test_rows_go_by_their_own_text(spark):
    near = " ".join(f"w{k}" for k in range(4000))
    rows = [(1, near), (5, near + " end"), (5, "alone here"), (None, "no id"), (None, "no id"), (None, near), (7, "twice"), (7, "twice"), (None, None)]
    docs = documents(spark, rows)
    prints = {r.text: simhash.fingerprint((r.text or "").encode()) for r in docs.collect()}
    assert (prints[near] ^ prints[near + " end"]).bit_count() <= 2
    left = simhash.drop_near_repeats(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in left.collect())) == [(0, ""), (0, "no id"), (1, near), (5, "alone here"), (7, "twice")]


def test_components_of_a_long_path(spark):
    nodes = list(range(300))
    random.Random(1).shuffle(nodes)
    links = [(a, b) for a, b in zip(nodes[:200], nodes[1:200])] + [(nodes[250], nodes[251]), (5, 5), (None, 3), (2, None)] * 2
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    roots = dict.fromkeys(nodes[:200], min(nodes[:200])) | dict.fromkeys(nodes[250:252], min(nodes[250:252]))
    assert got == {n: r for n, r in roots.items() if n != r}


def test_whole_table(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    check(queries.near_repeats(spark, data_dir("odd")), texts)
