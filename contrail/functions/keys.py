"""Row keys of the airline tables.

Keys are plain concatenations with no separator, so a key is only a
lookup handle: grouping always uses the component columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(year="Year", month="Month", day="DayofMonth") -> Column:
    """``YYYYMMDD``: year as four digits, month and day as two.

    The date is not validated and a wide part is never truncated, so
    month 123 gives seven characters rather than a wrong date.  Parts of the
    usual width are joined as one number, which costs far less per row than
    formatting each.
    """
    y, m, d = _c(year), _c(month), _c(day)
    usual = y.between(1000, 9999) & m.between(0, 99) & d.between(0, 99)
    return (F.when(usual, (y * 10000 + m * 100 + d).cast("string"))
            .otherwise(F.format_string("%04d%02d%02d", y, m, d)))


def month_key(day: Column | str = "day_key") -> Column:
    """``YYYYMM``: the first six characters of a day key."""
    return F.substring(_c(day), 1, 6)


def flight_id(carrier="UniqueCarrier", number="FlightNum", origin="Origin",
              dest="Dest") -> Column:
    """Carrier, flight number in decimal, origin and destination, joined.

    Null when any part is null (``concat`` does not skip nulls).
    """
    return F.concat(_c(carrier), _c(number).cast("string"), _c(origin), _c(dest))


def flight_key(day: Column | str = "day_key", fid: Column | str = "flight_id") -> Column:
    """The draft single key: the day key followed by the flight id."""
    return F.concat(_c(day), _c(fid))


def route_key(origin="Origin", dest="Dest") -> Column:
    """Origin followed by destination; ``ONTLAS`` and ``LASONT`` differ."""
    return F.concat(_c(origin), _c(dest))


def zero_pad(n, width: int = 5) -> Column:
    """A number as text, zero-padded to ``width`` digits and never cut.

    Padded ranks sort as text in numeric order.  Null stays null.
    """
    c = _c(n)
    return F.when(c.isNotNull(), F.format_string(f"%0{width}d", c.cast("long")))
