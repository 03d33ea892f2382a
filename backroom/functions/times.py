"""Naive local timestamps, handled without the session time zone.

The shop stores naive local times (`timestamp_ntz`). Watermarks and windows
need instants (`timestamp`); converting through the session zone would shift
wall-clock times that fall into a daylight-saving gap of that zone. These
functions read the wall clock as UTC from its parts, so results are the same
under any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_to_instant(c: Column | str) -> Column:
    """The instant whose UTC wall clock is the naive time `c`."""
    c = _c(c)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def instant_to_ntz(c: Column | str) -> Column:
    """The naive time reading of an instant's UTC wall clock (inverse of `ntz_to_instant`)."""
    micros = F.unix_micros(_c(c))
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    rest = micros - days.cast("long") * F.lit(_DAY_MICROS)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    secs = (rest % F.lit(60_000_000)).cast("decimal(16,6)") / F.lit(1_000_000)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                (rest / F.lit(3_600_000_000)).cast("int"),
                                ((rest / F.lit(60_000_000)) % F.lit(60)).cast("int"), secs)


def truncate_to_second(c: Column | str) -> Column:
    """A naive timestamp cut to the whole second."""
    c = _c(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to the naive time `c`, by the wall clock."""
    return F.unix_micros(ntz_to_instant(c))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds of wall-clock time from `start` to `end` (naive timestamps)."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000)).cast("long")
