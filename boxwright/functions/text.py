"""Column expressions over names, paths and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(path: Column) -> Column:
    """The file name: text after the last ``/``."""
    return F.element_at(F.split(path, "/"), -1)


def drop_extension(name: Column) -> Column:
    """A file name without its final ``.ext`` (unchanged when it has no dot)."""
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def extension(name: Column) -> Column:
    """Text after the last dot of a file name, empty when it has none."""
    return F.regexp_extract(name, r"\.([^.]*)$", 1)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (blank, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def rstrip_ws(text: Column) -> Column:
    """Remove trailing white space (blank, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(text, r"\s+$", "")


def signed_int(text: Column) -> Column:
    """Trimmed text as int when it is an optionally signed decimal integer that fits."""
    t = strip_ws(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def digits_int(text: Column) -> Column:
    """Text as int when it is one or more ASCII digits that fit; anything else is null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def six_decimals(value: Column) -> Column:
    """Fixed six-decimal text, rounded half-even from the double's exact binary value.

    ``format_number`` rounds the exact binary value (``0.0078125`` gives
    ``0.007812``); its thousands separators are removed for values >= 1000.
    """
    return F.regexp_replace(F.format_number(value, 6), ",", "")


def supercategory_from_name(name: Column) -> Column:
    """Text inside the last ``(...)`` of a class name, ignoring trailing white
    space after it; the whole name when there is no such pair."""
    inner = F.regexp_extract(name, r"\(([^()]*)\)\s*$", 1)
    has_pair = name.rlike(r"\([^()]*\)\s*$")
    return F.when(has_pair, inner).otherwise(name)


def strip_parentheses(text: Column) -> Column:
    """Remove every ``(`` and ``)``."""
    return F.translate(text, "()", "")
