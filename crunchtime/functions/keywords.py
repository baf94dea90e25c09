"""Keyword tests over the two play descriptions.

Each test is a case-insensitive substring search: the description is upper
cased and searched for an upper-case keyword, anywhere, even inside another
word. So 'Fast Break' counts as an assist ('AST'), a 'Shot Clock' turnover as a
shot and a surname such as 'Missez' as a miss; that is how the scoring method
reads the feed. A null description matches nothing, a test is true when either
side matches, and it is never null.

The builders take the upper-cased descriptions, so a caller upper-cases once
per row and shares the result between all tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords searched in upper-cased descriptions.
THREE_POINT = "3PT"
TWO_POINT_WORDS = ("DUNK", "LAYUP", "SHOT")
MISS = "MISS"
FREE_THROW = "FREE THROW"
REBOUND = "REBOUND"
TURNOVER = "TURNOVER"
ASSIST = "AST"
STEAL = "STEAL"
BLOCK = "BLOCK"


def side_has(side_upper: Column, keyword: str) -> Column:
    """True when one upper-cased description contains the keyword; never null."""
    return F.coalesce(side_upper.contains(keyword), F.lit(False))


def mentions(home_upper: Column, visitor_upper: Column, keyword: str) -> Column:
    return side_has(home_upper, keyword) | side_has(visitor_upper, keyword)


def is_three_pointer(home_upper: Column, visitor_upper: Column) -> Column:
    return mentions(home_upper, visitor_upper, THREE_POINT)


def _side_two_pointer(side_upper: Column) -> Column:
    any_word = None
    for word in TWO_POINT_WORDS:
        hit = side_has(side_upper, word)
        any_word = hit if any_word is None else any_word | hit
    return ~side_has(side_upper, THREE_POINT) & any_word


def is_two_pointer(home_upper: Column, visitor_upper: Column) -> Column:
    """A side without '3PT' that mentions a dunk, layup or shot; each side alone."""
    return _side_two_pointer(home_upper) | _side_two_pointer(visitor_upper)


def is_missed(home_upper: Column, visitor_upper: Column) -> Column:
    return mentions(home_upper, visitor_upper, MISS)


def is_free_throw(home_upper: Column, visitor_upper: Column) -> Column:
    return mentions(home_upper, visitor_upper, FREE_THROW)


def is_rebound(home_upper: Column, visitor_upper: Column) -> Column:
    return mentions(home_upper, visitor_upper, REBOUND)


def is_turnover(home_upper: Column, visitor_upper: Column) -> Column:
    return mentions(home_upper, visitor_upper, TURNOVER)


def is_assist(home_upper: Column, visitor_upper: Column) -> Column:
    return mentions(home_upper, visitor_upper, ASSIST)


def is_steal(home_upper: Column, visitor_upper: Column) -> Column:
    return mentions(home_upper, visitor_upper, STEAL)


def is_block(home_upper: Column, visitor_upper: Column) -> Column:
    return mentions(home_upper, visitor_upper, BLOCK)


# Flag column name -> test, in the order the flags are reported.
FLAG_TESTS = {
    "IS_THREE_POINTER": is_three_pointer,
    "IS_TWO_POINTER": is_two_pointer,
    "IS_MISSED": is_missed,
    "IS_FREE_THROW": is_free_throw,
    "IS_REBOUND": is_rebound,
    "IS_TURNOVER": is_turnover,
    "IS_ASSIST": is_assist,
    "IS_STEAL": is_steal,
    "IS_BLOCK": is_block,
}
