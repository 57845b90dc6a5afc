"""String helpers that handle all Unicode whitespace, since Spark's ``trim`` only removes spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Character classes for Java regular expressions. Only a line feed ends a line.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
INLINE_SPACE = rf"[{SPACE}&&[^\n]]"
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_and_drop_blanks(segments: Column) -> Column:
    """Strip each string in an array and drop those that are blank or null."""
    return F.filter(F.transform(segments, strip), lambda segment: segment != "")


def count_non_blank_segments(text: Column, separator: str) -> Column:
    """Split ``text`` on the regex ``separator`` and count the non-blank segments."""
    return F.size(
        F.filter(F.split(text, separator), lambda segment: segment.rlike(NON_SPACE))
    )
