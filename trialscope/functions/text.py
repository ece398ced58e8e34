"""String helpers: trimming, literal splitting, JSON text and fingerprints."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by trimming: the plain space, the no-break space, the
# Ogham space mark, the spaces U+2000 to U+200A, the narrow no-break space,
# the medium mathematical space and the ideographic space. Tabs are kept.
SPACE_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trim_spaces(c: Column) -> Column:
    """Strip the space characters of ``SPACE_CHARS`` from both ends."""
    return F.btrim(c, F.lit(SPACE_CHARS))


def split_literal(c: Column, sep: str = "|") -> Column:
    """Split on a literal separator, keeping empty tokens (Spark's split takes a regex)."""
    return F.split(c, re.escape(sep), -1)


def one_line(c: Column) -> Column:
    """Turn LF into a space and drop CR, as the raw text format requires."""
    return F.translate(c, "\n\r", " ")


def blank_to_null(c: Column) -> Column:
    """NULL for the empty string; every other value, NULL included, unchanged."""
    return F.when(c != "", c)


def non_empty(c: Column) -> Column:
    """Predicate: the value is neither NULL, ``''`` nor the empty JSON list ``'[]'``."""
    return c.isNotNull() & ~c.isin("", "[]")


def excludes_text(c: Column, needle: str) -> Column:
    """Predicate: ``c`` does not contain ``needle``, ignoring case."""
    return ~F.lower(c).contains(needle.lower())


def fingerprint(c: Column) -> Column:
    """Lower-cased name with every character other than a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


# JSON escapes of control characters: the five short forms, then \u00xx in
# lower-case hex for every other character below U+0020. Other characters,
# non-ASCII included, are written as they are.
_SHORT_ESCAPES = {"\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}
_CONTROL_ESCAPES = {
    chr(i): _SHORT_ESCAPES.get(chr(i), "\\u%04x" % i) for i in range(0x20)
}


def json_string(c: Column) -> Column:
    """A string as a JSON string literal, quoted and escaped; NULL gives ``null``.

    Backslash and quote are escaped first, then each control character, by
    literal replacement, so the text matches a standard JSON encoder that
    keeps non-ASCII characters.
    """
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for ch, esc in _CONTROL_ESCAPES.items():
        out = F.replace(out, F.lit(ch), F.lit(esc))
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), out, F.lit('"')))


def json_string_array(arr: Column) -> Column:
    """An array of strings as JSON text with ``', '`` between elements, non-ASCII kept."""
    return F.concat(
        F.lit("["), F.array_join(F.transform(arr, json_string), ", "), F.lit("]")
    )
