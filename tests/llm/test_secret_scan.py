import hashlib
import random
import re
import time

import pytest

from factorlab.llm import queries, secret_scan
from tests.conftest import data_dir
from tests.llm.rows import by_id, documents

# All credentials in this file are made up for the tests.
KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2


def plain_spans(text):
    """Base kinds by their definition, without an index: maximal matches, then the length."""
    text, found = text or "", []
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, group, least) in enumerate((("assign", assign, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32))):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [s for _, _, s in sorted(found)]


def spans(docs):
    return {k: [f"{s.kind}:{s.start}:{s.end}" for s in v] for k, v in by_id(secret_scan.find_secrets(docs), "spans").items()}


def test_base_kinds(spark):
    rng = random.Random(4)
    parts = ["password", "PassWd", "api_key", "APIKEY", "ſecret", "toKen", "=", ": ", "'", '"', "abcdefgh", "short", KEY, "AKIA12",
             HEX, HEX[:31], "é🙂", " ", "\n", "secret=" + HEX, "x=y"]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(12))) for i in range(3000)}
    texts |= {5000: None, 5001: "", 5002: "word " * 80_000 + KEY}
    got = spans(documents(spark, list(texts.items())))
    assert got == {i: plain_spans(t) for i, t in texts.items()}
    assert secret_scan.find_secrets(documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_more_kinds(spark):
    texts = {1: "-----BEGIN RSA PRIVATE KEY-----", 2: "ghp_" + "aB3" * 12, 3: "xoxb-" + "1234567890", 4: "AIza" + "x" * 35,
             5: "eyJabcdefghi.eyJabcdefghi.sig", 6: "ghp_short xoxb-1"}
    assert {i: [s.split(":")[0] for s in v] for i, v in spans(documents(spark, list(texts.items()))).items()} == {
        1: ["private_key"], 2: ["github"], 3: ["slack"], 4: ["google"], 5: ["jwt"], 6: []}


@pytest.mark.parametrize("pattern, yes, no", [
    ("abcd", "xABCDx", "abc bcd"[:3]), ("(foo|ba?rs)x+", "barsx", "fox"), ("a[bc]d", "acd", "aed"), ("x*hello", "hello", "hell"),
    ("(abc)+", "abc", "ab"), ("(abc)*z", "z", None), ("[0-9]{9}", "1", None), ("ab|cde", "ab", None)])
def test_queries_hold_for_all_matches(pattern, yes, no):
    query = secret_scan.trigram_query(pattern)
    index = secret_scan.Index(secret_scan.trigrams(query))
    texts = [yes.encode(), (no or "").encode()]
    found = secret_scan.candidates(query, index.postings(texts), 2).tolist()
    assert 0 in found and (1 in found) == (no is None)


def test_whole_table(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    got = by_id(queries.secrets(spark, data_dir("odd")), "n_assign", "n_access", "n_hex", "base_sha256")
    for i, t in texts.items():
        want = plain_spans(t)
        assert got[i] == (*(sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")),
                          hashlib.sha256(",".join(want).encode()).hexdigest())


def test_one_long_text_does_not_stall(spark):
    # Made up for the test: the beginning of a web token, repeated over a megabyte.
    started = time.time()
    assert [len(r.spans) for r in secret_scan.find_secrets(documents(spark, [(1, "eyJ" * 350_000)])).collect()] == [0]
    assert time.time() - started < 20
