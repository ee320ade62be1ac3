"""Text rules used by the changelog and join jobs."""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value marker the table change feed keeps, and the text a missing value renders as.
DEFAULT_MARKER = "state _"
NULL_TEXT = "null"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_literal(value: str | Column, marker: str) -> Column:
    """Case-sensitive literal substring test ('_' is not a wildcard); false for null."""
    return F.coalesce(_col(value).contains(F.lit(marker)), F.lit(False))


def after_first_underscore(value: str | Column) -> Column:
    """Text after the first '_' (code points); the whole text if there is none; null stays null."""
    v = _col(value)
    return F.call_function("substr", v, F.instr(v, "_") + 1)


def concat_null_text(*parts: str | Column, null_text: str = NULL_TEXT) -> Column:
    """Plain concatenation where a null part renders as ``null_text``."""
    return F.concat(*[F.coalesce(_col(p), F.lit(null_text)) for p in parts])


def display_line(key: str | Column, value: str | Column, null_text: str = NULL_TEXT) -> Column:
    """'key: <key> value: <value>' with the key in decimal and nulls written as text."""
    return F.concat(F.lit("key: "), F.coalesce(_col(key).cast("string"), F.lit(null_text)),
                    F.lit(" value: "), F.coalesce(_col(value), F.lit(null_text)))


@cache
def _folded_letters() -> tuple[str, str]:
    """The lower-case letters that case folding maps to another single letter, and what to."""
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.lower() == c and c.casefold() != c and len(c.casefold()) == 1]
    return "".join(letters), "".join(c.casefold() for c in letters)


def same_ignoring_case(a: str | Column, b: str | Column) -> Column:
    """Whether two texts are equal letter by letter under simple Unicode case folding: all forms of a
    letter are equal, such as the two small sigmas, but no letter equals two."""
    letters, folded = _folded_letters()
    a, b = _col(a), _col(b)
    fold = [F.translate(F.lower(c), letters, folded) for c in (a, b)]
    return (F.char_length(a) == F.char_length(b)) & (fold[0] == fold[1])
