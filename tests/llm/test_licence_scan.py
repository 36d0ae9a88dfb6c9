import random
import re

from factorlab.llm import licence_scan, queries
from tests.conftest import data_dir
from tests.llm.rows import by_id, documents


def plain_words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_places(words):
    return sorted((k, label) for label, phrase in licence_scan.PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split())


def check(got, texts):
    for i, t in texts.items():
        words = plain_words(t)
        places = plain_places(words)
        starts = [k for k, _ in places]
        assert got[i][:5] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                              ",".join(sorted({x for _, x in places})))
        assert set(got[i][4].split(",")) - {""} <= set(got[i][5].split(",")) and 0 <= got[i][6] <= 1


COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def test_matching_statistics():
    """The automaton's longest matches are the longest runs of words that some template holds."""
    rng = random.Random(8)
    for _ in range(60):
        templates = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 12))] for _ in range(3)]
        text = [rng.choice([b"a", b"b", b"c", b"x"]) for _ in range(40)]
        runs = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        want = {}
        for at in range(len(text)):
            size = max((n for n in range(1, at + 2) if tuple(text[at + 1 - n:at + 1]) in runs), default=0)
            if size:
                want[at] = size
        automaton = licence_scan.Automaton(templates)
        got = list(automaton.statistics(text))
        assert {at: length for at, length, _ in got} == want
        for at, length, state in got:
            for t, end in automaton.ends[state].items():
                assert templates[t][end - length:end] == text[at + 1 - length:at + 1]
            assert set(automaton.ends[state]) == {k for k, t in enumerate(templates) if any(
                t[i:i + length] == text[at + 1 - length:at + 1] for i in range(len(t)))}


def test_phrases_and_notices(spark):
    rng = random.Random(6)
    parts = "gnu general public license apache LICENSE cc by mit é ñ9 0 the of".split()
    texts = {i: rng.choice([" ", "-", ". "]).join(rng.choice(parts) for _ in range(60)) for i in range(400)}
    apache = dict(licence_scan.NOTICES[1:2])["apache-2.0"]
    texts |= {1000: None, 1001: "", 1002: "x " * 90_000 + "MIT License", 1003: "Also " + apache.replace("obtain a copy", "get one"),
              1004: apache[:90], 1005: "CC-BY"}
    docs = documents(spark, list(texts.items()))
    found = licence_scan.find_licences(docs)
    for i, places in by_id(found, "places").items():
        assert sorted((p.start, p.label) for p in places) == plain_places(plain_words(texts[i]))
    notices = {i: [(n.label, n.start) for n in v] for i, v in by_id(found, "notices").items() if i >= 1000}
    assert notices == {1000: [], 1001: [], 1002: [], 1003: [("apache-2.0", 1)] * 2, 1004: [("apache-2.0", 0)], 1005: []}
    assert licence_scan.find_licences(docs.limit(0)).count() == 0


def test_notice_after_a_fragment_of_it():
    """A heading that repeats part of a notice doesn't hide the notice, nor do copies hide one another."""
    scan = lambda text: [s for s in licence_scan.Scanner().scan(licence_scan.words_of(text.encode()))[1] if s[3] == 1]
    by = "This work is licensed under a Creative Commons Attribution 4.0 International License. "
    assert scan("Creative Commons Attribution 4.0 International. " + by) == [("cc-by", 9, 19, 1.0)]
    gpl = "This software is licensed under the GNU General Public License, version 3. "
    assert scan("GNU General Public License. " + gpl) == [("gpl-3.0", 7, 16, 1.0)]
    assert [s[0] for s in scan(gpl * 3 + by * 2)] == ["gpl-3.0"] * 3 + ["cc-by"] * 2


def test_whole_table(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    check(by_id(queries.licences(spark, data_dir("odd")), *COLUMNS), texts)
