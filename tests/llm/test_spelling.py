"""Spelling variants against a brute-force comparison of all words."""

import random
import re
from collections import Counter

import pytest

from factorlab.llm import spelling
from tests.llm.rows import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1:] or len(a) == len(b) and a[k + 1:] == b[k + 1:])


def brute(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {w: (words[w], len(near[w]), form[w], words.get(form[w]), root(w)) for w in words}


@pytest.mark.parametrize("seed", [1, 2])
def test_agrees_with_brute_force(spark, seed):
    rng = random.Random(seed)
    # Made-up words of few letters, so that many are near one another, in very different numbers.
    words = ["".join(rng.choice("abÉéßs×") for _ in range(rng.randint(4, 8))) for _ in range(250)]
    words += [w[:k] + rng.choice(["", "a", "ab", "B"]) + w[k + 1:] for w in words for k in [rng.randrange(len(w))]]
    tokens = [w for w in words for _ in range(int(2 ** rng.uniform(0, 7)))]
    rng.shuffle(tokens)
    texts = [rng.choice([" ", ", ", "1", "\n"]).join(tokens[i::40]) for i in range(40)] + [None, "", "aaaaa ", "bbbbb-" * 3, "bbbbb"]
    found = spelling.variants(documents(spark, list(enumerate(texts)))).collect()
    want = brute(texts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == want and len(found) == len(want)
    assert sum(v[2] is not None for v in want.values()) > 50


def test_long_words_and_empty_tables(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("ab") for _ in range(n)) for n in (31, 32, 33, 34, 60, 5000)]
    edited = [w[:k] + new + w[k + skip:] for w in base for k in (0, 20, len(w) - 1) for new, skip in (("", 1), ("c", 1), ("c", 0))]
    tokens = [w for i, w in enumerate(base + edited) for _ in range(3 + 5 * (i % 4))]
    found = spelling.variants(documents(spark, [(None, " ".join(tokens))] * 2)).collect()
    want = brute([" ".join(tokens)] * 2)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == want and len(found) == len(want)
    assert spelling.variants(documents(spark, [(1, "word")])).collect() == []
