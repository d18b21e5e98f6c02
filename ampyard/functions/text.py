"""Normalize manually entered labels."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    initcap,
    lit,
    lower,
    regexp_replace,
    try_element_at,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_label(column: str) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(column, lit(WHITE_SPACE))


def title_case(label: Column) -> Column:
    """Capitalize every run of letters: 'AD-HOC QR' becomes 'Ad-Hoc Qr'.

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted before each run.
    """
    spaced = regexp_replace(label, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


@cache
def canonical_label(column: str, spellings: tuple[str, ...]) -> Column:
    """Trim a label and map it case-insensitively to one of `spellings`, falling back to title case.

    Most rows contain a known label without padding, so the first lookup short-circuits the costlier steps.
    """
    lookup = create_map(
        *(lit(text) for spelling in spellings for text in (spelling.lower(), spelling))
    )
    trimmed = trim_label(column)
    return coalesce(
        try_element_at(lookup, lower(column)),
        try_element_at(lookup, lower(trimmed)),
        title_case(trimmed),
    )
