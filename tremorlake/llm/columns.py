"""Column expressions over texts that the native operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` needs it for every array element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP), "")


def has_word(text: Column) -> Column:
    """Whether a text has a word; reads no further than its first one."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def without(text: Column, characters: str) -> Column:
    """A text less all occurrences of some characters."""
    return F.translate(text, characters, "")


def windows(word_array: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` neighbouring words; none if there are fewer words."""
    def runs(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, n))))

    return let(F.transform(word_array, lambda w: F.xxhash64(w)), runs)
