"""Text column expressions with the semantics back-office users expect.

All of them are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.isspace`` sees it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def blank_to_null(c: Column) -> Column:
    """Strip, then turn an empty string into null."""
    s = strip(c)
    return F.when(s != "", s)


def title_case(c: Column) -> Column:
    """Upper-case each letter after a non-letter and lower-case the rest.

    ``b&q farm-foods`` gives ``B&Q Farm-Foods`` and ``500gr`` gives ``500Gr``; plain
    ``initcap`` only splits on spaces.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(c.isNotNull(), F.array_join(F.transform(runs, lambda w: F.initcap(w)), ""))


def match_key(c: Column) -> Column:
    """The loose supplier match: lower-case after trimming spaces only."""
    return F.lower(F.trim(c))


def strip_lower_key(c: Column) -> Column:
    """Lower-case after stripping all Unicode white space."""
    return F.lower(strip(c))
