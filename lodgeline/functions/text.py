"""Text expressions: search tokens and query-text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, Unicode digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Unicode white space, for query-text normalisation.
WHITESPACE_RUN = r"(?U)\s+"
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def tokens(text: Column) -> Column:
    """Search tokens of ``text``: lower-cased, split on anything but letters, digits and _.

    No stemming and no stop words; null text gives null (no tokens).
    """
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0))


def has_token(text: Column) -> Column:
    """Whether ``text`` has a search token; stops at the first one."""
    return F.lower(text).rlike(TOKEN_PATTERN)


def normalise_query(text: Column) -> Column:
    """Lower-cased, trimmed, inner white-space runs collapsed; '' becomes null."""
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, EDGE_WHITESPACE, "")
    collapsed = F.regexp_replace(trimmed, WHITESPACE_RUN, " ")
    return F.nullif(collapsed, F.lit(""))
