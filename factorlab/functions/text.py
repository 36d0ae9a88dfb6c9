"""Text helpers for captured process output and harvested source files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload) -> Column:
    """Lossy UTF-8 decode: each maximal invalid byte sequence becomes one U+FFFD."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.make_valid_utf8(c.cast("string"))


def newline_count(text) -> Column:
    """Number of ``\\n`` characters in a string."""
    c = F.col(text) if isinstance(text, str) else text
    return F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit("")))


def line_increment(is_chunk, text) -> Column:
    """Lines a captured record adds to its stream's count.

    A line record adds 1.  A chunk adds its newlines, or 1 when it is non-empty
    and has none, or 0 when empty.
    """
    ic = F.col(is_chunk) if isinstance(is_chunk, str) else is_chunk
    t = F.col(text) if isinstance(text, str) else text
    nl = newline_count(t)
    return (F.when(~ic, F.lit(1))
            .when(nl > 0, nl)
            .when(F.length(t) > 0, F.lit(1))
            .otherwise(F.lit(0))).cast("bigint")


# The characters Python's str.strip() removes: the Unicode white space
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_SPACE = ("\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
                 "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                 "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode(text) -> Column:
    """Trim leading and trailing Unicode white space (newlines included), in one linear pass."""
    c = F.col(text) if isinstance(text, str) else text
    return F.btrim(c, F.lit(UNICODE_SPACE))


def strip_trailing_newlines(text) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.rtrim(c, F.lit("\n"))
