"""White space as chat texts and model replies define it.

Java's ``\\s`` misses the no-break space and other separators, and Spark's ``trim`` removes only
spaces, so white space is spelled out as an explicit character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters, as a Java regex class body: tab to carriage return, the four
# information separators and space, next line, no-break space, ogham space mark, the en quad to
# hair space block, line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITESPACE = (
    r"\x09-\x0D\x1C-\x20\x{85}\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def strip_blank(col: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(col, F.lit(rf"\A[{WHITESPACE}]+|[{WHITESPACE}]+\z"), F.lit(""))


def has_visible(col: Column) -> Column:
    """True when the text holds at least one character that is not white space."""
    return F.coalesce(col.rlike(rf"[^{WHITESPACE}]"), F.lit(False))


def distinct_words(text: Column) -> Column:
    """The different words of a text in lower case: runs of letters, combining marks and numbers."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))
