"""Text column expressions: white space, words, normalisation, tokens.

All patterns are Java regular expressions evaluated inside the JVM, so they
stay in whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() and str.strip() know it: ASCII tab to
# carriage return, the separators 0x1C-0x1F, NEXT LINE (U+0085) and every
# Unicode separator (category Z).  Java's \s misses most of these.  Zero-width
# space (U+200B, category Cf) is not white space.
WHITE_SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_PATTERN = f"[^{WHITE_SPACE_CLASS}]+"
OUTER_WHITE_SPACE = f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"

ASCII_PUNCTUATION = string.punctuation

# Word-count normalisation keeps ASCII letters and digits only.
NON_ALNUM = "[^a-zA-Z0-9]"
ALNUM_RUN = "[a-zA-Z0-9]+"


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip()``)."""
    return F.regexp_replace(c, OUTER_WHITE_SPACE, "")


def word_count(c: Column) -> Column:
    """Number of white-space separated words; null for null text."""
    return F.regexp_count(c, F.lit(WORD_PATTERN)).cast("int")


def words(c: Column) -> Column:
    """The white-space separated words of a text, as an array."""
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


def normalize(c: Column) -> Column:
    """Every code point outside [a-zA-Z0-9] becomes one space, then lower case."""
    return F.lower(F.regexp_replace(c, NON_ALNUM, " "))


def normalized_tokens(c: Column) -> Column:
    """Maximal runs of [a-z0-9] in the normalised text, as an array.

    They are cut from the text as it is: replacing each other character first takes most of the time.
    They hold no spaces, so they are lower-cased together, joined by spaces.
    """
    found = F.regexp_extract_all(c, F.lit(ALNUM_RUN), 0)
    return F.array_remove(F.split(F.lower(F.array_join(found, " ")), " "), "")


def count_char(c: Column, ch: str) -> Column:
    """Occurrences of one literal character in a text."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def is_upper(t: Column) -> Column:
    """True when a token is upper case: upper(t) = t and it has a cased letter."""
    return (F.upper(t) == t) & (F.lower(t) != t)


def split_lines(c: Column) -> Column:
    """Pieces between line feeds; k line feeds give k + 1 pieces."""
    return F.split(c, "\n", -1)
