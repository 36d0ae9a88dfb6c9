"""Bloom filters as small tables of 64-bit words, built and probed with DataFrame functions.

A key sets two bits of one word.  A filter has at most ``words`` rows, so it can be broadcast whatever the
size of the table behind it; when it fills up, more rows look like members and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many words, 16 bytes each: the proven size bound of the broadcast.
MAX_WORDS = 1 << 21


def words_for(rows: int) -> int:
    """Words that give each of ``rows`` keys 16 bits, within the bound."""
    return max(64, min(MAX_WORDS, rows // 4))


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words).cast("long"))


def _two_bits(key: Column) -> tuple[Column, Column]:
    """Two different bit numbers."""
    mixed = F.xxhash64(key, F.lit("bits"))
    first = F.pmod(mixed, F.lit(64))
    return first, F.pmod(first + 1 + F.pmod(F.shiftrightunsigned(mixed, 8), F.lit(63)), F.lit(64))


def build(keys: DataFrame, key: Column, words: int, at_least: int = 1) -> DataFrame:
    """The filter (word, bits) of the bits that ``at_least`` so many rows set.

    With ``at_least=2`` it holds the keys that may occur more than once.
    """
    word, (first, second) = _word(key, words), _two_bits(key)
    hits = keys.select(F.explode(F.array(word * 64 + first, word * 64 + second)).alias("position"))
    return (hits.groupBy("position").count().filter(F.col("count") >= at_least)
            .groupBy(F.shiftright("position", 6).alias("bloom_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(position & 63 as int)))").alias("bloom_bits")))


def split(rows: DataFrame, key: Column, bloom: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be in the filter, and the rows whose key is not; neither shuffles."""
    first, second = _two_bits(key)
    sets = lambda bit: F.call_function("getbit", bloom["bloom_bits"], bit.cast("int")) == 1
    held = (_word(key, words) == bloom["bloom_word"]) & sets(first) & sets(second)
    return rows.join(F.broadcast(bloom), held, "left_semi"), rows.join(F.broadcast(bloom), held, "left_anti")


def without(rows: DataFrame, name: str, dropped: DataFrame) -> DataFrame:
    """``rows`` less those whose column ``name`` is in ``dropped``; only rows that may be dropped shuffle."""
    words = words_for(dropped.count())
    maybe, rest = split(rows, rows[name], build(dropped, dropped[name], words), words)
    return rest.unionAll(maybe.join(dropped, name, "left_anti"))
