"""Time parsing, zone shifting and display labels.

Every expression here works on TIMESTAMP_NTZ values holding UTC wall-clock
time, so no result depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone the dashboard's documentation uses for filtering and display.
DISPLAY_ZONE = "Australia/Melbourne"
#: Zone the original handler hard-codes for display (no daylight saving).
COMPAT_DISPLAY_ZONE = "Australia/Brisbane"

#: Exact layout of a loaded creation time: ``2020-01-02T15:34:12Z``.
_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z$"

#: English month abbreviations, January first, used by the date label.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: Column | str) -> Column:
    """UTC time named by text of exactly ``yyyy-MM-ddTHH:mm:ssZ``, else null.

    Padding, zone offsets, fractions, other layouts and impossible dates
    or times all give null.  The fields are taken from the checked text and
    assembled with ``try_make_timestamp_ntz``, which never consults the
    session zone.
    """
    t = _col(text)
    shaped = (F.length(t) == 20) & t.rlike(_UTC_TEXT)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    made = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(shaped, made)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_text(ts: Column | str) -> Column:
    """Inverse of :func:`parse_utc_time`: the ``yyyy-MM-ddTHH:mm:ssZ`` text.

    Assembled from calendar fields, so no session zone can shift it.
    """
    t = _col(ts)
    return F.concat(F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"), _two(F.month(t)), F.lit("-"),
                    _two(F.dayofmonth(t)), F.lit("T"), _two(F.hour(t)), F.lit(":"), _two(F.minute(t)), F.lit(":"),
                    _two(F.second(t)), F.lit("Z"))


def local_time(ts: Column | str, zone: str = DISPLAY_ZONE) -> Column:
    """Wall-clock time in ``zone`` for a UTC wall-clock timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def local_midnight_utc(day: str, zone: str = DISPLAY_ZONE, days_after: int = 0) -> Column:
    """UTC time of local midnight beginning ``day`` (+``days_after``) in ``zone``.

    A constant expression: Catalyst folds it, so a comparison against it is
    an ordinary literal bound.
    """
    local = F.date_add(F.lit(day).cast("date"), days_after).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def date_label(ts: Column | str) -> Column:
    """``Jan 3, 1:34 AM``: English month, no year, no leading zeros, 12-hour clock.

    Built from calendar fields rather than ``date_format`` so the label
    depends on neither the session zone nor the JVM locale.
    """
    t = _col(ts)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    hour = F.hour(t)
    hour12 = ((hour + F.lit(11)) % 12) + 1
    return F.concat(
        F.element_at(months, F.month(t)), F.lit(" "),
        F.dayofmonth(t).cast("string"), F.lit(", "),
        hour12.cast("string"), F.lit(":"),
        F.lpad(F.minute(t).cast("string"), 2, "0"), F.lit(" "),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp."""
    t = _col(ts)
    return F.concat(F.year(t).cast("string"), F.lit("-"), F.lpad(F.month(t).cast("string"), 2, "0"))
