import random
import re
from collections import Counter

import pytest

from factorlab.llm import mixing
from tests.llm.rows import by_id, documents


def targets(sizes, weights, share, repeats):
    """Share out the budget by weight, capping and resharing until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, budget = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        level = (budget - sum(fixed.values())) / sum(weight[s] for s in free)
        over = [s for s in free if weight[s] * level > repeats * sizes[s]]
        if not over:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= {s: repeats * sizes[s] for s in over}


def test_taken_words_meet_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(0, 60), None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}") for i in range(3000)]
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t, _ in rows}
    sizes = Counter()
    for i, _, s in rows:
        sizes[s] += size[i]
    want = targets(sizes, mixing.WEIGHTS, 1.5, 2)
    got = mixing.mix(documents(spark, rows))
    found = by_id(got, "size", "source_size", "target", "taken", "copies")
    taken = Counter()
    for i, _, s in rows:
        assert found[i][:2] == (size[i], sizes[s])
        assert found[i][2] == pytest.approx(want[s])
        assert found[i][3] == size[i] * found[i][4] and found[i][4] in (0, 1, 2)
        taken[s] += found[i][3]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 120
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    assert by_id(mixing.mix(documents(spark, rows).repartition(7)), "copies") == {i: v[4] for i, v in found.items()}


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "x y", "a"), (3, "x y", "a"), (None, "z", "b"), (4, "w " * 50_000, "b")]
    docs = documents(spark, rows)
    got = mixing.mix(docs)
    assert sorted((r.doc_id or 0, r.size) for r in got.collect()) == [(0, 1), (1, 0), (2, 0), (3, 2), (3, 2), (4, 50_000)]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r.copies for r in got.collect() if r.doc_id != 3}
    assert Counter(r.doc_id for r in mixed.collect() if r.doc_id != 3) == Counter({i: n for i, n in copies.items() if n})
    assert mixing.mix(docs.limit(0)).count() == mixing.mixed_documents(docs.limit(0)).count() == 0
    assert {r.taken for r in mixing.mix(documents(spark, [(1, None), (2, "")])).collect()} == {0}
