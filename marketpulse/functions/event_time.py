"""Event-time text on the wire, and the instant it names.

Accepted text: ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``hh:mm:ss``, an optional fraction of 1 to 6 digits and an optional ``Z`` or
``+hh:mm``/``-hh:mm`` offset.  Zoneless text is UTC and a date alone is
midnight.  The text must also name a real calendar instant, so
``2026-02-30`` is refused.  Compact and week forms are refused too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted event_time: date, then optional time, fraction and zone.
ISO_EVENT_TIME = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?\z"

# Shape of text that carries its own zone: Z or a numeric offset at the end.
ZONED_TEXT = r"(Z|[+-]\d{2}:\d{2})\z"

_DATE_LENGTH = len("YYYY-MM-DD")
_OFFSET_LENGTH = len("+hh:mm")


def parse_event_time(text: Column) -> Column:
    """The UTC instant named by ``text``, or null when it is not accepted.

    One match decides on the shape.  The text is then cast with ``Z`` in place
    of its zone, so the session time zone never changes the result; the cast
    knows the calendar, and impossible dates give null.  The offset is
    subtracted afterwards, because Spark's own zones end at 18 hours.
    """
    date_only = F.length(text) == _DATE_LENGTH
    offset = F.right(text, F.lit(_OFFSET_LENGTH))
    shifted = ~date_only & (offset.startswith("+") | offset.startswith("-"))
    without_offset = F.left(text, F.length(text) - _OFFSET_LENGTH)
    local = (
        F.when(date_only, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.endswith("Z"), text)
        .when(shifted, F.concat(without_offset, F.lit("Z")))
        .otherwise(F.concat(text, F.lit("Z")))
    )
    minutes = F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")
    ahead = F.when(shifted, F.when(offset.startswith("-"), -minutes).otherwise(minutes)).otherwise(F.lit(0))
    instant = F.timestamp_micros(F.unix_micros(local.try_cast("timestamp")) - ahead.cast("bigint") * 60_000_000)
    return F.when(text.rlike(ISO_EVENT_TIME), instant)


def is_zoned_text(text: Column) -> Column:
    """True when event-time text ends in Z or a numeric offset."""
    return text.rlike(ZONED_TEXT)


def format_event_time(instant: Column) -> Column:
    """UTC wire text: ``YYYY-MM-DDTHH:MM:SS``, ``.ffffff`` only when the
    microseconds are not zero, then ``Z``.  Needs a UTC session zone."""
    micros = F.pmod(F.unix_micros(instant), F.lit(1_000_000))
    return F.concat(
        F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.date_format(instant, "SSSSSS"))).otherwise(F.lit("")),
        F.lit("Z"),
    )
