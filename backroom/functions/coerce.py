"""Turning typed form text into numbers, and audit time stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from backroom.functions.text import strip_ws
from backroom.functions.times import truncate_to_second

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def whole_number(c: Column | str) -> Column:
    """The signed 64-bit integer a text denotes, else NULL.

    Accepted: surrounding white space, an optional sign, decimal digits.
    "12.5", "1,200", "abc", "" and values beyond 64 bits give NULL; the
    store would have silently truncated or rejected them.
    """
    t = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("long"))


def bad_type(text: Column | str, number: Column | str) -> Column:
    """True when text is present but did not read as a number."""
    text = F.col(text) if isinstance(text, str) else text
    number = F.col(number) if isinstance(number, str) else number
    return text.isNotNull() & number.isNull()


def audit_timestamp(now: dt.datetime | str | Column) -> Column:
    """`now` truncated to the whole second as a naive local timestamp."""
    if isinstance(now, Column):
        return truncate_to_second(now)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    text = now.replace(tzinfo=None, microsecond=0).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")

