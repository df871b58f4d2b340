"""Parse delimited lines, titles and genre strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = "|"

# A title is a name, one space, and a parenthesised suffix of digits, spaces and hyphens.
TITLE_FORMAT = r"(.*) \(([0-9 \-]*)\)"

_PADDING = r"\p{IsWhite_Space}*+"
_PADDED_TITLE = rf"\A{_PADDING}{TITLE_FORMAT}{_PADDING}\z"


def split_fixed(text: Column, separator: str, n_fields: int) -> list[Column]:
    """Split ``text`` into exactly ``n_fields``. The last field holds the remainder; missing fields are empty."""
    fields = F.split(text, re.escape(separator), n_fields)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(n_fields)]


def parse_title(title: Column) -> tuple[Column, Column]:
    """Extract a title's name and year text, ignoring surrounding Unicode whitespace. Both are null if malformed."""
    matches = title.rlike(_PADDED_TITLE)
    name, year_text = (
        F.when(matches, F.regexp_extract(title, _PADDED_TITLE, group))
        for group in (1, 2)
    )
    return name, year_text


def release_year(title: Column) -> Column:
    """Extract a title's trailing year, or the first year of a range. Return null if there is none."""
    year_text = F.regexp_extract(title, _PADDED_TITLE, 2)
    is_range = F.length(year_text) > 4
    return (
        F.when(is_range, F.substring_index(year_text, "-", 1))
        .otherwise(year_text)
        .try_cast("int")
    )


def split_tags(genres: Column) -> Column:
    """Split a genre string into raw tags, including empty and duplicate tags."""
    return F.split(genres, re.escape(TAG_SEPARATOR))


def distinct_tags(genres: Column) -> Column:
    """Return the distinct non-empty tags in a genre string."""
    return F.array_distinct(F.array_remove(split_tags(genres), ""))
