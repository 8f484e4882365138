"""Column expressions that turn a comma-separated ``categories`` text into tags.

Tags are compared exactly: case, trailing spaces and the empty token are part
of a tag.  Only leading white space is removed, with Unicode white space
(tabs, no-break spaces) counted as white space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tag every restaurant carries; it says nothing about taste, so it is dropped.
STOP_TAGS = ("Restaurants",)

# Java regex: leading white space, Unicode-aware so U+00A0 and tabs count.
_LEADING_SPACE = r"(?U)^\s+"


def tag_tokens(categories: Column, sep: str = ",") -> Column:
    """All tokens of ``categories`` split on ``sep`` with leading white space removed.

    Repeats and empty tokens are kept; NULL text gives a NULL array.
    """
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return F.transform(
        F.split(categories, pattern, -1),
        lambda t: F.regexp_replace(t, _LEADING_SPACE, ""),
    )


def tag_set(categories: Column, stop_tags: Sequence[str] = STOP_TAGS, sep: str = ",") -> Column:
    """Distinct tokens of ``categories`` without the stop tags, in first-seen order."""
    tokens = F.array_distinct(tag_tokens(categories, sep))
    if not stop_tags:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(*stop_tags))
