"""Group spelling variants: words one edit apart, found through words over a few symbols."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.session import checkpoint_root

#: Words are runs of these letters; only A-Z have another case.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
RUN = r"[A-Za-zÀ-ÿ]+"
#: Longer words are looked up by their first and last letters: their neighbourhoods grow with the square of their length.
LONG, END = 32, 16


def vocabulary(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Words of all texts with their number of occurrences: (word, n)."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    return (runs.filter(F.length("run") >= least_letters)
            .groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= least_count))


def symbols_for(words: int) -> int:
    """Symbols in the reduced alphabet: enough for nine letters to tell a vocabulary of this size apart."""
    return max(4, math.ceil(words ** (1 / 9)))


def _reduced(word: Column, symbols: int) -> Column:
    """The word with each letter hashed to one of a few symbols."""
    return F.translate(word, LETTERS, "".join(chr(97 + (ord(c) * 40503 >> 7) % symbols) for c in LETTERS))


def _neighbourhood(word: Column, symbols: int) -> Column:
    """All strings over the symbols that are at most one edit from ``word``, itself included."""
    alphabet = [F.lit(chr(97 + s)) for s in range(symbols)]

    def at(k: Column) -> Column:
        head, tail, rest = F.substring(word, F.lit(1), k - 1), F.substring(word, k, F.length(word)), F.substring(
            word, k + 1, F.length(word))
        return F.array(F.concat(head, rest), *[F.concat(head, s, end) for s in alphabet for end in (rest, tail)])

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(word) + 1), at)))


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced character, each pair once.

    Words within one edit stay within one edit when letters become symbols.  So each reduced word's neighbourhood is
    joined with the reduced vocabulary, and the words behind each match are compared as they are.  If one word is in the
    neighbourhood of another, so is the other in its own; the half that comes first in order is enough.
    """
    reduced = _reduced(F.col("word"), symbols)
    sides = words.filter(F.length("word") <= LONG).select("word", "n", reduced.alias("reduced"))
    around = F.filter(_neighbourhood(F.col("reduced"), symbols), lambda v: v <= F.col("reduced"))
    left = (sides.select("word", "n", F.explode(around).alias("variant"))
            .select(F.xxhash64("variant").alias("key"), "word", "n"))
    right = sides.select(F.xxhash64("reduced").alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    once = (_reduced(F.col("word"), symbols) != _reduced(F.col("other"), symbols)) | (F.col("other") < F.col("word"))
    return (left.join(right, "key").filter(once & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "n", "other", "other_n").unionByName(_near_long_words(words)))


def _near_long_words(words: DataFrame) -> DataFrame:
    """The pairs whose longer word has more than ``LONG`` letters: one edit leaves its beginning or its end as it is."""
    size = F.length("word")
    ends = F.explode(F.array(F.struct(F.lit(True).alias("head"), F.substring("word", 1, END).alias("part")),
                             F.struct(F.lit(False).alias("head"), F.substring("word", -END, END).alias("part"))))
    sides = words.filter(size >= LONG).select("word", "n", size.alias("size"), ends.alias("end"))
    left = sides.select("word", "n", "end", F.explode(F.array("size", F.col("size") - 1)).alias("size"))
    right = sides.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "end", "size")
    once = (F.length("word") > F.length("other")) | (F.col("other") < F.col("word"))
    new = F.col("end.head") | (F.substring("word", 1, END) != F.substring("other", 1, END))
    return (left.join(right, ["end", "size"])
            .filter((size > LONG) & once & new & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "n", "other", "other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: (word, root) for each row of ``forms`` (word, form).

    A form is at least twice as frequent as its word, so there are no circles.  Each round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            return roots


def variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Name the likely correct form of each word in ``docs`` (text).

    Words are runs of Latin letters with A-Z in lower case, of at least ``least_letters`` letters and ``least_count``
    occurrences in all texts.  Near words differ by one inserted, deleted or replaced letter.  A word's form is its most
    frequent near word (of equals, the first in code-point order) if that is at least ``times`` times as frequent.
    Returns word, n, n_near, form, form_n and root, the end of the chain of forms, or the word itself.

    Null and empty texts hold no words; repeated rows count each time; other columns are not read.  An empty table
    gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    words = vocabulary(docs, least_letters, least_count).checkpoint()
    pairs = near_words(words, symbols_for(words.count()))
    both = F.explode(F.array(F.struct("word", F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("near")).alias("by")),
                             F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("near")).alias("by"))))
    near = (pairs.select(both.alias("link")).groupBy("link.word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min("link.by").alias("best")))
    enough = -F.col("best.less") >= times * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n",
                                                     F.coalesce("root", "word").alias("root"))
