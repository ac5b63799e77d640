"""Text helpers for artist names and credit strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() holds: the ASCII controls
# tab, line feed, vertical tab, form feed, carriage return, the separators
# 0x1c-0x1f, space, next line, no-break space, ogham space mark, the spaces
# U+2000-U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's strip()."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing ASCII spaces only; tabs and others stay."""
    return F.trim(col)


def split_commas(col: Column) -> Column:
    """Split on every comma, keeping empty pieces ('' gives [''])."""
    return F.split(col, ",", -1)
