"""Name labels shown in the member list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a text (Java's White_Space class).
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(name: Column | str) -> Column:
    """Drop white space of any kind at both ends; keep inner spacing."""
    return F.regexp_replace(_col(name), _EDGE_WHITE_SPACE, "")


def _words(name: Column | str) -> Column:
    # Words are split on the space character only; runs of spaces give
    # empty pieces, which are dropped.  Tabs inside a name do not split.
    return F.filter(F.split(trim_white_space(name), " "), lambda piece: piece != "")


def name_initials(name: Column | str, words: int = 3) -> Column:
    """First code point of each of the first ``words`` words, case kept.

    '' when the name has no word, null for a null name.
    """
    firsts = F.transform(F.slice(_words(name), 1, words), lambda w: F.substring(w, 1, 1))
    return F.array_join(firsts, "")


def first_initial(name: Column | str) -> Column:
    """The one-letter fallback avatar: first code point of the first word."""
    return name_initials(name, 1)


# Reference SQL (DuckDB): initials of every distinct member name.
NAME_INITIALS_SQL = r"""
SELECT member_name,
       CASE WHEN member_name IS NULL THEN NULL ELSE array_to_string(list_transform(list_slice(
         list_filter(string_split(regexp_replace(member_name, '^\s+|\s+$', '', 'g'), ' '),
                     lambda p: p <> ''), 1, 3), lambda p: substring(p, 1, 1)), '') END AS initials
FROM (SELECT DISTINCT member.member_name AS member_name FROM rsvps)
"""
