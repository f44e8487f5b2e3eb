"""Column expressions for the text and date rules of attribution and merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightledger import OWNED_PROVIDER

# Plain decimal text of a non-negative integer: ASCII digits, no sign or blank,
# no leading zero unless the text is "0". Patterns end in \z, not $, which in
# Java regular expressions also matches before a trailing line break.
PLAIN_DECIMAL = r"^(0|[1-9][0-9]*)\z"
# The same form with an optional minus sign, which is how a negative id renders.
SIGNED_DECIMAL = r"^(0|-?[1-9][0-9]*)\z"


def flight_from_code(code: Column) -> Column:
    """A line-item code without its first three characters ('' when shorter).

    The prefix is not checked: 'LI-1000042' and 'XX-1000042' name one flight.
    """
    return F.substring(code, 4, 2147483647)


def id_text(col: Column) -> Column:
    """An integer id rendered as plain decimal text."""
    return col.cast("string")


def placement_id_of(vendor_id: Column) -> Column:
    """The integer whose decimal text equals ``vendor_id`` exactly, else null.

    Placement ids compare as text, so '0123', '123 ' and 'abc' match nothing.
    Joining on the integer is the same test as comparing the texts, and lets
    the join hash a bigint instead of a rendered string.
    """
    return F.when(vendor_id.rlike(SIGNED_DECIMAL), vendor_id.try_cast("bigint"))


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def is_active(is_deleted: Column) -> Column:
    """A mapping is in force only when its flag is false; null counts as not in force."""
    return F.coalesce(~is_deleted, F.lit(False))


def covers(day: Column, start: Column, end: Column) -> Column:
    """Closed-range test; a null bound never holds and a reversed range covers nothing."""
    return (start <= day) & (day <= end)


def is_owned(provider: Column, owned: str = OWNED_PROVIDER) -> Column:
    """Rows a refresh may change: provider exactly equal to ``owned``, never null."""
    return F.coalesce(provider == F.lit(owned), F.lit(False))


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition equating ``columns`` of two frames, null equal to null.

    ``<=>`` alone stays a hashable equi-join key; Spark rewrites it to a
    coalesced key plus a null marker.
    """
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
