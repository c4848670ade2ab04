"""Date and timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 as Python's datetime.fromisoformat reads it in practice: a date, an
# optional time (hours, minutes, seconds, fraction) after T or a space, and an
# optional Z or +hh:mm offset.
ISO_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)?)"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def iso_local(text: Column) -> Column:
    """Wall-clock part of an ISO timestamp as ``timestamp_ntz``; the offset is dropped, not applied.

    ``try_cast`` keeps a malformed value such as 2026-02-30 from failing the job.
    """
    local = F.regexp_extract(text, ISO_TIMESTAMP, 1)
    return F.when(text.rlike(ISO_TIMESTAMP), local).try_cast("timestamp_ntz")


def offset_seconds(text: Column) -> Column:
    """Seconds east of UTC in an ISO timestamp; 0 for Z or no offset."""
    off = F.regexp_extract(text, ISO_TIMESTAMP, 2)
    sign = F.when(off.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(off, 2, 2)
    minutes = F.regexp_extract(off, r"^[+-]\d{2}:?(\d{2})$", 1)
    secs = hours.try_cast("int") * 3600 + F.coalesce(F.nullif(minutes, F.lit("")).try_cast("int"), F.lit(0)) * 60
    return F.when(off.rlike(r"^[+-]"), sign * secs).otherwise(F.lit(0))


def iso_utc(text: Column) -> Column:
    """An ISO timestamp converted to UTC wall-clock time (``timestamp_ntz``)."""
    local = iso_local(text)
    return F.timestamp_add("SECOND", -offset_seconds(text), local)


def iso_date(text: Column) -> Column:
    """A strict ``yyyy-mm-dd`` date; null when the text has another shape or is not a real date."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def first_of_month(d: Column) -> Column:
    return F.trunc(d, "month")
