"""Text expressions: tokenising, counting and readability, all JVM-side regex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: ASCII blanks and controls
# 0x1c-0x1f plus the Unicode space separators. Written so that both Java and
# RE2 regex engines read it the same way.
WHITESPACE = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
NON_WHITESPACE_RUN = WHITESPACE.replace("[", "[^", 1) + "+"
WORD_RUN = r"[\p{L}\p{N}]+"
TOKEN_RUN = r"[\p{L}\p{N}_]+"
LETTER_RUN = r"\p{L}+"
SENTENCE_RUN = r"[^.!?]*[\p{L}\p{N}][^.!?]*"
VOWEL_GROUP = r"(?i)[aeiouy]+"
UPPER_CHAR = r"\p{Lu}"


def regex_count(col: Column, pattern: str) -> Column:
    return F.regexp_count(col, F.lit(pattern))


def regex_all(col: Column, pattern: str) -> Column:
    return F.regexp_extract_all(col, F.lit(pattern), F.lit(0))


def char_count(col: Column, ch: str) -> Column:
    return (F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))).cast("int")


def word_count(col: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return regex_count(col, NON_WHITESPACE_RUN).cast("int")


def non_space_length(col: Column) -> Column:
    return F.length(F.regexp_replace(col, F.lit(WHITESPACE), F.lit("")))


def syllables(words: Column) -> Column:
    """Sum over words of max(1, vowel groups)."""
    return F.aggregate(words, F.lit(0).cast("bigint"),
                       lambda acc, w: acc + F.greatest(F.lit(1), regex_count(w, VOWEL_GROUP)).cast("bigint"))


def whitespace_tokens(col: Column) -> Column:
    return regex_all(col, NON_WHITESPACE_RUN)
