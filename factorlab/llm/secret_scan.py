"""Find secrets in texts: an inverted index of trigrams picks candidates, regular expressions verify them."""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorlab.llm.batches import slices, utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: What every scan looks for.  Runs of hexadecimal digits have no fixed text, so they are searched in all texts.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Credentials that a fixed beginning gives away.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

#: A query is None (every text may match), a trigram, or ("and" | "or", queries).
MOST_STRINGS = 64


def _both(queries: list):
    queries = [q for q in queries if q is not None]
    return None if not queries else queries[0] if len(queries) == 1 else ("and", queries)


def _either(queries: list):
    return None if any(q is None for q in queries) or not queries else queries[0] if len(queries) == 1 else ("or", queries)


def _holds(strings: set[str]):
    """The query for texts that hold one of the strings."""
    return _either([_both([s[k:k + 3] for k in range(len(s) - 2)]) for s in sorted(strings)])


def _read(parsed) -> tuple[set[str] | None, object]:
    """Of a parsed expression, the only strings it matches (if they are few) or else its trigram query."""
    strings, needs, exact = {""}, [], True
    for kind, value in parsed:
        some, query = None, None
        if kind is sre.LITERAL:
            some = {chr(value).lower()}
        elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            some = {chr(v).lower() for _, v in value}
        elif kind is sre.SUBPATTERN:
            some, query = _read(value[3])
        elif kind is sre.BRANCH:
            parts = [_read(p) for p in value[1]]
            if all(s is not None for s, _ in parts):
                some = set().union(*(s for s, _ in parts))
            else:
                query = _either([q if s is None else _holds(s) for s, q in parts])
        elif kind is sre.MAX_REPEAT:
            low, high, inner = value
            some, query = _read(inner)
            if (low, high) == (0, 1) and some is not None:
                some = some | {""}
            elif (low, high) != (1, 1):
                query = None if low == 0 else query if some is None else _holds(some)
                some = None
        if some is not None and len(strings) * len(some) <= MOST_STRINGS:
            strings = {a + b for a, b in itertools.product(strings, some)}
        else:
            needs += [_holds(strings), query if some is None else _holds(some)]
            strings, exact = {""}, False
    return (strings, None) if exact else (None, _both([*needs, _holds(strings)]))


def trigram_query(pattern: str):
    """The trigrams, in lower case, that every match of a regular expression must hold."""
    strings, query = _read(sre_parser.parse(pattern))
    return query if strings is None else _holds(strings)


def trigrams(query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(trigrams, query[1]))


class Index:
    """For each trigram that the rules ask for, the sorted numbers of the texts that hold it."""

    def __init__(self, wanted: set[str]):
        self.names = sorted(wanted)
        self.numbers = np.zeros(1 << 24, "u2")
        for n, t in enumerate(self.names, 1):
            self.numbers[int.from_bytes(t.encode("latin-1"), "big")] = n

    def postings(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        # No trigram of a rule reaches over the separator.
        data = np.frombuffer(b"\xff".join(texts).lower() + b"\xff\xff", "u1").astype("u4")
        number = self.numbers[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        at = np.flatnonzero(number)
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), at, "right")
        return {t: np.unique(text[number[at] == n]) for n, t in enumerate(self.names, 1)}


def candidates(query, postings: dict[str, np.ndarray], texts: int) -> np.ndarray:
    """The numbers of the texts that may match."""
    if query is None:
        return np.arange(texts)
    if isinstance(query, str):
        return postings[query]
    found = [candidates(q, postings, texts) for q in query[1]]
    if query[0] == "or":
        return np.unique(np.concatenate(found))
    for other in found[1:]:
        found[0] = np.intersect1d(found[0], other, assume_unique=True)
    return found[0]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets in the whole texts of ``docs`` (doc_id, text).

    Returns doc_id and spans, one row per input row: an array of (kind, start, end) in code points, end
    exclusive, by start and then by the order of the rules.  Matches of one kind don't overlap; those of
    different kinds may.  Null and empty texts have no spans; other columns are not read.

    Each portion of texts gets its own index, so no posting leaves its task, however common a trigram is.
    """
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    queries = [trigram_query(r.pattern) for r in rules]

    def run(batches):
        index = Index(set().union(*map(trigrams, queries)))
        finders = [re.compile(r.pattern, re.ASCII).finditer for r in rules]
        for batch in slices(batches):
            texts = utf8(batch)
            postings = index.postings(texts)
            spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            decoded = batch.column("text").to_pylist()
            for n, (rule, query, find) in enumerate(zip(rules, queries, finders)):
                for k in candidates(query, postings, len(texts)).tolist():
                    spans[k] += [(m.start(), n, m.end()) for m in find(decoded[k] or "")
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            out = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kinds)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")
